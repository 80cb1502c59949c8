"""Predefined data quality checks over a data directory. Checks that write tables use a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.areas import AREAS
from tallylake.quality import counts, files, records
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.tables import read_table


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the raw tables, and whether the duplicates conflict."""
    return records.find_raw_key_violations(
        {area: read_table(spark, data_dir, f"{area.name}_raw") for area in AREAS}
    )


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw transactions into valid and quarantined rows; return the latter with failure reasons."""
    quarantined = records.quarantine(
        Lakehouse.scratch(spark), read_table(spark, data_dir, "transaction_raw")
    )
    return quarantined.select("record_id", "id", "source_file", "reasons")


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the file name and JSON structure of every landed export, and store the results."""
    validation_results = files.file_verdicts(
        read_table(spark, data_dir, "landing_files")
    )
    return Lakehouse.scratch(spark).replace(
        files.FILE_FINDINGS_TABLE, validation_results
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and retyped JSON fields per area and load date."""
    return files.schema_drift(read_table(spark, data_dir, "landing_files"))


def renamed_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renamed export fields and the amounts missing from silver as a result."""
    return files.renamed_fields(read_table(spark, data_dir, "landing_files"))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting calendar with daily row counts per fact table, plus any fact dates outside it."""
    fact_dates = {
        "transactions": read_table(spark, data_dir, "posted_transactions").select(
            "activity_date"
        ),
        "subscription_rows": read_table(spark, data_dir, "subscription_facts").select(
            "revenue_date"
        ),
        "commission_rows": read_table(spark, data_dir, "commission_facts").select(
            "payment_date"
        ),
    }
    return counts.calendar_coverage(fact_dates)


def reconcile_landed_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed file's record count with the count reported by the loader."""
    return counts.reconcile_file_counts(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "load_runs"),
    )


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction row counts from raw to silver, per ingestion date and load type."""
    return counts.count_raw_row_outcomes(
        read_table(spark, data_dir, "transaction_raw"),
        read_table(spark, data_dir, "posted_transactions"),
    )


def orphan_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants missing from master data, with their unattributed settlement totals."""
    return counts.orphan_merchants(
        read_table(spark, data_dir, "posted_transactions"),
        read_table(spark, data_dir, "entity_raw"),
    )
