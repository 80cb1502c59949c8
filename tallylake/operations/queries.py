"""Predefined monitoring and retention queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallylake.operations import monitoring, retention
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.tables import AS_OF, read_table


def missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's missing daily uploads from January 2024 to June 2025, with the outage each belongs to."""
    return monitoring.missing_days(
        read_table(spark, data_dir, "landing_files"),
        dt.date(2024, 1, 1),
        dt.date(2025, 6, 30),
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly load volume, failures, growth and duration against the ten-minute target."""
    return monitoring.monthly_load_metrics(read_table(spark, data_dir, "load_runs"))


def failed_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file whose load failed, return whether a retry succeeded and the time to recovery."""
    return monitoring.failure_recovery(read_table(spark, data_dir, "load_runs"))


def ingestion_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's raw transaction volume with the same weekday in previous weeks."""
    return monitoring.volume_anomalies(read_table(spark, data_dir, "transaction_raw"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the first-arrival lag of transactions, to help size the refresh window."""
    return monitoring.arrival_lags(read_table(spark, data_dir, "transaction_raw"))


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lifecycle action for each landed file (keep, cool, archive or delete) to the retention plan table."""
    plan = retention.plan(
        read_table(spark, data_dir, "landing_files"),
        AS_OF,
        retention.build_policy_document(),
    )
    return Lakehouse.scratch(spark).replace(retention.RETENTION_PLAN_TABLE, plan)


def retention_storage_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the file count and bytes per storage tier on the first of each month of the coming year."""
    month_indices = [AS_OF.year * 12 + AS_OF.month - 1 + offset for offset in range(13)]
    forecast_dates = [
        dt.date(month // 12, month % 12 + 1, 1) for month in month_indices
    ]
    return retention.forecast_storage(
        read_table(spark, data_dir, "landing_files"), forecast_dates
    )


def retention_unloaded_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that were never loaded and that the lifecycle policy will delete within 30 days."""
    return retention.find_unloaded_files_at_risk(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "load_runs"),
        AS_OF,
    )
