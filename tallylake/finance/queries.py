"""Predefined worksheet queries over a data directory. Queries that write tables use a scratch lakehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.finance import profitability, subscriptions, validation
from tallylake.operators.shaping import conform_column
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing
from tallylake.sources.tables import read_table, table_path


def _read_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def _load_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = profitability.parse_profitability_rows(
        _read_sheet_cells(spark, data_dir)
    )
    return profitability.with_parent_name(
        parsed_df, read_table(spark, data_dir, "dim_customer")
    )


def _read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, "landing_files"), "*.xlsx")


def _read_all_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and landing-zone workbooks. Paths can collide, so each is keyed as `<file id>:<path>`."""
    stored_df = read_table(spark, data_dir, "rate_workbooks")
    landing_df = _read_workbook_files(spark, data_dir).filter(
        F.col("workbook").isNotNull()
    )
    prefixed_df = stored_df.select(
        F.concat_ws(":", "file_id", "path").alias("path"), "workbook"
    )
    return prefixed_df.union(
        landing_df.select(F.concat(F.lit(":"), "path").alias("path"), "workbook")
    )


def _strip_file_id(col_name: str) -> Column:
    return F.regexp_replace(col_name, "^[^:]*:", "").alias("path")


def profitability_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profitability worksheets into a typed fact table, enriched with each business's parent company."""
    return profitability.TABLE.store(
        Lakehouse.scratch(spark), _load_profitability(spark, data_dir)
    )


def profitability_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profitability by parent company and quarter, with a total per quarter."""
    return profitability.aggregate_by_parent(
        profitability.TABLE.accepted(_load_profitability(spark, data_dir))
    )


def profitability_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each business's month-over-month change in net commission into volume and rate effects."""
    return profitability.variance(
        profitability.parse_profitability_rows(_read_sheet_cells(spark, data_dir))
    )


def subscriptions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscription worksheets into a table of month-end recurring revenue."""
    parsed_df = subscriptions.subscription_rows(_read_sheet_cells(spark, data_dir))
    return subscriptions.TABLE.store(Lakehouse.scratch(spark), parsed_df)


def subscription_sheet_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month column of the subscription worksheets against the sheet's Total row."""
    return subscriptions.reconcile_totals(_read_sheet_cells(spark, data_dir))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check finance workbooks for corruption, missing or conflicting headers, error cells and uncalculated formulas."""
    findings_df = validation.validate_workbooks(
        Lakehouse.scratch(spark), _read_all_workbooks(spark, data_dir)
    )
    file_id = F.substring_index("path", ":", 1).try_cast("bigint").alias("file_id")
    return findings_df.select(file_id, _strip_file_id("path"), *findings_df.columns[1:])
