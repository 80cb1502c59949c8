"""Predefined payment queries over a data directory. Queries that write tables use a scratch lakehouse."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.areas import MERCHANT_FEE, TRANSACTION
from tallylake.functions.dates import start_of_day
from tallylake.payments import analysis, estimates, gold, history, silver, warehouse
from tallylake.payments.inputs import load_current_fees, merchants, pending, posted
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.tables import AS_OF, read_table


def silver_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending raw transactions into a stored copy of the posted transactions."""
    lake = Lakehouse.scratch(spark)
    silver.upsert_typed_rows(lake, TRANSACTION, posted(spark, data_dir))
    return silver.merge_raw(lake, TRANSACTION, pending(spark, data_dir))


def silver_merchant_fee_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver fee table from two loads: the rows ingested before 2025, then the rest."""
    lake = Lakehouse.scratch(spark)
    raw = read_table(spark, data_dir, "merchant_fee_raw")
    before_cutoff = F.col("ingestion_ts") < start_of_day(dt.date(2025, 1, 1))
    silver.merge_raw(lake, MERCHANT_FEE, raw.filter(before_cutoff))
    return silver.merge_raw(lake, MERCHANT_FEE, raw.filter(~before_cutoff))


def silver_entity_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the merchant master table with the latest version of each entity."""
    return silver.overwrite_entities(
        Lakehouse.scratch(spark), read_table(spark, data_dir, "entity_raw")
    )


def gold_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the transaction fact table, with the cost margin of each transaction."""
    return Lakehouse.scratch(spark).replace(
        gold.FACT_TRANSACTIONS, gold.fact_transactions(posted(spark, data_dir))
    )


def gold_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merchant dimension for the merchants that appear in transactions."""
    dimension = gold.dim_merchant(posted(spark, data_dir), merchants(spark, data_dir))
    return Lakehouse.scratch(spark).replace(gold.DIM_MERCHANT, dimension)


def gold_dim_fee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fee profile dimension: charged fees, billed fees and costs per merchant."""
    dimension = gold.dim_fee_profile(
        posted(spark, data_dir), load_current_fees(spark, data_dir)
    )
    return Lakehouse.scratch(spark).replace(gold.DIM_FEE_PROFILE, dimension)


def gold_payments_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lightweight dashboard summary: settlement, interchange and cost margin per merchant and day."""
    summary = gold.settlement_summary(posted(spark, data_dir)).drop("transaction_count")
    return Lakehouse.scratch(spark).replace(gold.SUMMARY_DAILY, summary)


def warehouse_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and merchant dimension, then derive the warehouse daily summary from them."""
    lake = Lakehouse.scratch(spark)
    fact, dimension = gold.rebuild_star_schema(
        lake, posted(spark, data_dir), merchants(spark, data_dir)
    )
    return warehouse.write_daily_summary(lake, fact, dimension, AS_OF).drop(
        *MONTH_PARTITION_COLUMNS
    )


def _lake_with_daily_summary(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse containing the daily summary of the posted transactions."""
    lake = Lakehouse.scratch(spark)
    warehouse.write_daily_summary(
        lake, posted(spark, data_dir), merchants(spark, data_dir), AS_OF
    )
    return lake


def warehouse_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily summary by month."""
    return warehouse.write_monthly_summary(
        _lake_with_daily_summary(spark, data_dir)
    ).drop(*MONTH_PARTITION_COLUMNS)


def payments_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report feed: the daily summary from 2024 up to, but excluding, the run date."""
    return warehouse.write_report_feed(
        _lake_with_daily_summary(spark, data_dir), warehouse.FEED_START, AS_OF.date()
    )


def payments_summary_with_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each merchant's monthly settlement, charged fees and billed fees, partitioned by month."""
    summary = warehouse.summary_with_fees(
        posted(spark, data_dir),
        load_current_fees(spark, data_dir),
        merchants(spark, data_dir),
    )
    by_month = silver.with_year_month(summary, "activity_month")
    return (
        Lakehouse.scratch(spark)
        .replace(warehouse.SUMMARY_WITH_FEES, by_month, MONTH_PARTITION_COLUMNS)
        .drop(*MONTH_PARTITION_COLUMNS)
    )


def settlement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute settlement, interchange percentage and cost margin over a cube of month, division and industry."""
    return analysis.kpi_cube(posted(spark, data_dir), merchants(spark, data_dir))


def daily_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute settlement per division for every day of 2024, with rolling and period-to-date totals."""
    return analysis.daily_trend(
        posted(spark, data_dir),
        merchants(spark, data_dir),
        dt.date(2024, 1, 1),
        dt.date(2024, 12, 31),
    )


def merchant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's monthly settlement, with month-over-month and year-over-year growth."""
    return analysis.monthly_growth(posted(spark, data_dir))


def top_merchants_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by settlement in each division and quarter, including ties."""
    return analysis.top_merchants(posted(spark, data_dir), merchants(spark, data_dir))


def silver_month_start_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals as of the first of each month from February to July 2025."""
    return history.monthly_figures_as_of(
        pending(spark, data_dir), [dt.date(2025, month, 1) for month in range(2, 8)]
    )


def transaction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loaded transaction to the source file and record of its current values."""
    return history.build_lineage(pending(spark, data_dir), posted(spark, data_dir))


def correction_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how merging the pending loads restates each merchant's reported monthly totals."""
    return history.compute_restatement(
        pending(spark, data_dir), posted(spark, data_dir)
    )


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged transactions in each nightly merge."""
    return history.change_counts(pending(spark, data_dir), posted(spark, data_dir))


def merchant_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 merchant attribute history, which the overwritten entity table does not retain."""
    versions = history.attribute_history(read_table(spark, data_dir, "entity_raw"))
    return Lakehouse.scratch(spark).replace(history.ENTITY_HISTORY, versions)


def approx_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active merchants per day and per trailing 30 days, from stored daily sketches."""
    sketches = estimates.daily_merchant_sketches(posted(spark, data_dir))
    return estimates.active_merchants(
        Lakehouse.scratch(spark).replace(estimates.MERCHANT_SKETCHES, sketches)
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per industry and month."""
    return estimates.ticket_percentiles(
        posted(spark, data_dir), merchants(spark, data_dir)
    )
