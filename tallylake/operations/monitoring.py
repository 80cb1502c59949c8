"""Monitoring of feed arrivals and load health."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.areas import AREA_NAMES
from tallylake.functions.dates import (
    month_end_from_index,
    month_index,
    month_start,
    parse_date,
    seconds_between,
    utc_date,
)
from tallylake.functions.money import ratio_or_null
from tallylake.ingest.exports import filter_loadable_files
from tallylake.operators.calendar import date_spine, fill_gaps
from tallylake.operators.joins import join_skewed
from tallylake.operators.ranking import with_percentiles
from tallylake.operators.versions import drop_null_keys, first_per_key

# A load should take less than ten minutes.
TARGET_DURATION_S = 600

BASELINE_WEEKS = 4


def daily_uploads(files: DataFrame, areas: Sequence[str] = AREA_NAMES) -> DataFrame:
    """Return the `area` and `modified_at` of each daily feed file. Also supports streaming DataFrames."""
    daily_files = filter_loadable_files(files, areas).filter(
        F.col("load_type") == "daily"
    )
    return daily_files.select(F.col("source_area").alias("area"), "modified_at")


def missing_days(
    files: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    areas: Sequence[str] = AREA_NAMES,
) -> DataFrame:
    """Return each area's days in the date range with no daily upload, with the start and length of the outage."""
    expected = date_spine(
        files.sparkSession, start_date, end_date, "load_date"
    ).withColumn("area", F.explode(F.lit(list(areas))))
    delivered = (
        daily_uploads(files, areas)
        .select("area", utc_date("modified_at").alias("load_date"))
        .distinct()
    )
    missing = expected.join(delivered, ["area", "load_date"], "left_anti")
    outage_key = F.date_sub(
        "load_date",
        F.row_number().over(Window.partitionBy("area").orderBy("load_date")),
    )
    outage_window = Window.partitionBy("area", "run")
    return missing.withColumn("run", outage_key).select(
        "area",
        "load_date",
        F.min("load_date").over(outage_window).alias("outage_start"),
        F.count("*").over(outage_window).cast("int").alias("outage_days"),
    )


def monthly_load_metrics(
    runs: DataFrame, target_s: int = TARGET_DURATION_S
) -> DataFrame:
    """Return gap-filled monthly metrics per area: run and failure counts, and successful runs' volume and duration."""
    succeeded = F.col("status") == "succeeded"
    month = month_index(utc_date("started_at"))
    duration = F.col("duration_s")
    frequency = F.col("frequency")
    histogram = runs.groupBy(
        "area", month.alias("month"), F.when(succeeded, duration).alias("duration_s")
    ).agg(
        F.count("*").alias("frequency"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum(F.when(succeeded, F.col("row_count"))).alias("loaded"),
    )
    count_exprs = {
        "run_count": F.sum(frequency),
        "failed_runs": F.sum("failed"),
        "rows_loaded": F.sum("loaded"),
        "slow_runs": F.sum(F.when(duration >= target_s, frequency)),
    }
    avg_duration = ratio_or_null(
        F.sum(duration.cast("double") * frequency),
        F.sum(F.when(duration.isNotNull(), frequency)),
    )
    monthly = (
        with_percentiles(histogram, ["area", "month"], "duration_s", {"p95": 95})
        .groupBy("area", "month")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            avg_duration.alias("avg_duration_s"),
            F.max("p95").alias("p95_duration_s"),
        )
        .withColumn(
            "span",
            runs.select(
                F.struct(F.min(month).alias("first"), F.max(month).alias("last"))
            ).scalar(),
        )
    )
    filled = fill_gaps(
        monthly, ["area"], "month", F.col("span.first"), F.col("span.last")
    ).fillna(0, list(count_exprs))
    prev_rows_loaded = F.lag("rows_loaded").over(
        Window.partitionBy("area").orderBy("month")
    )
    return filled.select(
        "area",
        month_start(month_end_from_index("month")).alias("load_month"),
        *count_exprs,
        "avg_duration_s",
        "p95_duration_s",
        (F.try_divide("rows_loaded", prev_rows_loaded) - 1).alias("row_growth"),
    )


def failure_recovery(runs: DataFrame) -> DataFrame:
    """For each path with a failed run, return when a retry first succeeded and whether another is needed.

    Uses only aggregations, so a heavily retried path (a skewed key) is never sorted in a single task.
    """
    run_order = F.struct("started_at", "run_id")
    failed = F.col("status") == "failed"
    succeeded = F.col("status") == "succeeded"
    failed_paths = (
        runs.groupBy("path")
        .agg(
            F.min(F.when(failed, run_order)).alias("first_failure"),
            F.count("*").alias("attempts"),
            F.count_if(failed).alias("failures"),
            F.max_by("status", run_order).alias("last_status"),
            F.coalesce(
                F.max(F.when(failed, run_order)) > F.max(F.when(succeeded, run_order)),
                F.lit(True),
            ).alias("needs_retry"),
        )
        .filter(F.col("failures") > 0)
    )
    recoveries = (
        join_skewed(
            runs.filter(succeeded),
            failed_paths.select("path", "first_failure"),
            ["path"],
            "inner",
        )
        .filter(run_order > F.col("first_failure"))
        .groupBy("first_failure")
        .agg(F.min("started_at").alias("recovered_at"))
    )
    return failed_paths.join(recoveries, "first_failure", "left").select(
        "path",
        F.col("first_failure.started_at").alias("first_failed_at"),
        "attempts",
        "failures",
        "recovered_at",
        seconds_between("first_failure.started_at", "recovered_at").alias("recovery_s"),
        "last_status",
        "needs_retry",
    )


def volume_anomalies(raw: DataFrame) -> DataFrame:
    """Compare each day's raw row count with the median for the same weekday over the previous four weeks.

    A day is `low` below half of that baseline and `high` above twice the baseline.
    """
    daily_counts = raw.groupBy(utc_date("ingestion_ts").alias("ingestion_date")).agg(
        F.count("*").alias("row_count")
    )
    weekday_window = Window.partitionBy(F.dayofweek("ingestion_date")).orderBy(
        "ingestion_date"
    )
    prior_counts = F.sort_array(
        F.collect_list("row_count").over(
            weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
        )
    )
    middle_values = [
        F.get(prior_counts, idx)
        for idx in ((BASELINE_WEEKS - 1) // 2, BASELINE_WEEKS // 2)
    ]
    count = F.col("row_count")
    baseline = F.col("baseline")
    volume_status = (
        F.when(baseline.isNull(), "unknown")
        .when(count < baseline / 2, "low")
        .when(count > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        fill_gaps(daily_counts, [], "ingestion_date")
        .fillna(0, ["row_count"])
        .withColumn(
            "baseline",
            F.when(
                F.size(prior_counts) == BASELINE_WEEKS,
                (middle_values[0] + middle_values[1]) / 2,
            ),
        )
        .withColumn("verdict", volume_status)
    )


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Summarize the lag in days from a transaction's activity date to its first ingestion, by month and load type."""
    first_arrivals = first_per_key(
        drop_null_keys(raw, ["id"]), ["id"], [F.col("ingestion_ts"), F.col("record_id")]
    )
    ingestion_date = utc_date("ingestion_ts")
    lag = F.datediff(ingestion_date, parse_date(F.col("activity_date")))
    group_cols = ["ingestion_month", "load_type"]
    histogram = (
        first_arrivals.groupBy(
            month_start(ingestion_date).alias("ingestion_month"),
            "load_type",
            lag.alias("lag"),
        )
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("lag").isNotNull())
    )
    percentiles = {"median_lag_days": 50, "p99_lag_days": 99}
    return (
        with_percentiles(histogram, group_cols, "lag", percentiles)
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("transaction_count"),
            F.sum(F.when(F.col("lag") > 1, F.col("frequency")).otherwise(0)).alias(
                "late_count"
            ),
            *[F.max(name).alias(name) for name in percentiles],
            F.max("lag").alias("max_lag_days"),
        )
    )
