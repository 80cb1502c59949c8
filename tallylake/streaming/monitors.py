"""Streaming monitors for the upload endpoint, the feeds and the loader."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.dates import (
    month_partition,
    month_start,
    add_seconds,
    run_timestamp,
    seconds_between,
    utc_date,
)
from tallylake.ingest.exports import filter_loadable_files
from tallylake.ingest.uploads import validate_requests
from tallylake.operations.monitoring import daily_uploads
from tallylake.session import materialized
from tallylake.sources.lakehouse import (
    Lakehouse,
    build_partition_filter,
    get_partitions,
)
from tallylake.sources.merge import MergedTable
from tallylake.streaming.runner import maintain_table, start

UPLOAD_COUNTS_TABLE = "monitoring.upload_counts"
FEED_PERIODS_TABLE = "monitoring.feed_periods"
FEED_GAPS_TABLE = "monitoring.feed_gaps"
FAILURE_ALERTS_TABLE = "monitoring.failure_alerts"
HEAVY_MERCHANTS_TABLE = "monitoring.heavy_merchants"
PICKUPS_TABLE = "monitoring.file_pickups"
SUCCESSFUL_RUNS_TABLE = "monitoring.successful_runs"

FEED_GAP_LIMIT_S = 26 * 3600
PICKUP_LIMIT_S = 2 * 3600

# Maximum merchants tracked by each monthly sketch. Its count error is below 0.1% of the month's rows.
_MAX_TRACKED_MERCHANTS = 3000


def count_uploads(
    lake: Lakehouse, requests: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain request and byte counts per day and outcome in `UPLOAD_COUNTS_TABLE`."""
    counts = (
        validate_requests(requests)
        .groupBy(utc_date("received_at").alias("request_date"), "reason", "status")
        .agg(
            F.count("*").alias("request_count"),
            F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return maintain_table(lake, UPLOAD_COUNTS_TABLE, counts, checkpoint, every)


def alert_on_silence(
    lake: Lakehouse,
    files: DataFrame,
    checkpoint: str,
    every: str | None = None,
    limit_s: int = FEED_GAP_LIMIT_S,
    now: dt.datetime | None = None,
) -> StreamingQuery:
    """Track gaps longer than `limit_s` in each area's daily feed in `FEED_GAPS_TABLE`.

    Such a gap can't fit inside a tumbling window of `limit_s`, so the state holds only each window's
    first and last upload. A late file updates its window, which can split or retract a gap.

    No batch is triggered when all feeds are idle, so gaps are also evaluated at startup. For a
    long-running query, schedule `refresh_feed_gaps` alongside it.
    """
    periods = (
        daily_uploads(files)
        .groupBy("area", F.window("modified_at", f"{limit_s} seconds"))
        .agg(
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
        )
    )
    refresh_gaps = partial(refresh_feed_gaps, lake, limit_s, now)
    return maintain_table(
        lake, FEED_PERIODS_TABLE, periods, checkpoint, every, follow_up=refresh_gaps
    )


def refresh_feed_gaps(
    lake: Lakehouse, limit_s: int = FEED_GAP_LIMIT_S, now: dt.datetime | None = None
) -> DataFrame:
    """Rebuild `FEED_GAPS_TABLE` from the stored periods. A gap still open at `now` has a null `resumed_at`."""
    next_upload = F.lead("first_at").over(
        Window.partitionBy("area").orderBy("first_at")
    )
    idle_intervals = lake.read(FEED_PERIODS_TABLE).select(
        "area", F.col("last_at").alias("silent_since"), next_upload.alias("resumed_at")
    )
    gap_end = F.coalesce("resumed_at", F.lit(run_timestamp(now)))
    gaps = idle_intervals.filter(gap_end > add_seconds("silent_since", limit_s))
    return lake.replace(
        FEED_GAPS_TABLE,
        gaps.withColumn("silent_s", seconds_between("silent_since", gap_end)),
    )


def alert_on_failures(
    lake: Lakehouse,
    runs: DataFrame,
    checkpoint: str,
    every: str | None = None,
    limit: float = 0.25,
) -> StreamingQuery:
    """Track 24-hour windows, sliding by six hours, whose failure rate reaches `limit` in `FAILURE_ALERTS_TABLE`."""
    window_counts = runs.groupBy(
        "area", F.window("started_at", "24 hours", "6 hours")
    ).agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
    )

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        rate = (F.col("failed_runs") / F.col("run_count")).alias("failure_rate")
        rates = batch_df.select(
            "area",
            F.col("window.start").alias("window_start"),
            "run_count",
            "failed_runs",
            rate,
        )
        return rates.filter(F.col("failure_rate") >= limit)

    return maintain_table(
        lake, FAILURE_ALERTS_TABLE, window_counts, checkpoint, every, build_alerts
    )


def track_heavy_merchants(
    lake: Lakehouse, raw: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Track merchants with about 1% or more of a month's raw rows in `HEAVY_MERCHANTS_TABLE`.

    The state is one frequent-items sketch per month, whose size is independent of merchant cardinality.
    The threshold is 0.75%, so estimation error can neither exclude a merchant at 1% nor include one at 0.5%.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("merchant_id"), F.lit(200), F.lit(_MAX_TRACKED_MERCHANTS)
    )
    monthly_top_k = (
        raw.filter(F.col("merchant_id").isNotNull())
        .groupBy(month_start(utc_date("ingestion_ts")).alias("ingestion_month"))
        .agg(top_k.alias("top"), F.count("*").alias("month_rows"))
    )

    def select_heavy_hitters(batch_df: DataFrame) -> DataFrame:
        merchants = batch_df.select(
            "ingestion_month",
            F.inline("top").alias("merchant_id", "estimated_rows"),
            "month_rows",
        )
        return merchants.filter(F.col("estimated_rows") >= F.col("month_rows") * 0.0075)

    return maintain_table(
        lake,
        HEAVY_MERCHANTS_TABLE,
        monthly_top_k,
        checkpoint,
        every,
        select_heavy_hitters,
    )


def match_pickups(
    lake: Lakehouse,
    files: DataFrame,
    runs: DataFrame,
    checkpoint: str,
    every: str | None = None,
    limit_s: int = PICKUP_LIMIT_S,
) -> StreamingQuery:
    """Upsert each loadable file into `PICKUPS_TABLE` with its first successful run within `limit_s`, if any.

    Either side may arrive first. An outer stream-stream join would need a watermark and drop late
    rows, so both sides are stored in tables partitioned by month. Each batch rematches only the
    affected files and reads only the partitions within `limit_s` of its own rows.
    """
    arrivals = filter_loadable_files(files).select("path", "modified_at")
    successful_runs = runs.filter(F.col("status") == "succeeded").select(
        "path", "run_id", "started_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, lake.spark) as events:
            new_runs = events.filter(F.col("run_id").isNotNull()).select(
                *successful_runs.columns
            )
            runs_to_append = with_month_partition(new_runs, "started_at").withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            lake.extend(
                SUCCESSFUL_RUNS_TABLE, runs_to_append, ["year_month", "batch_id"]
            )
            stored_files = pickups.read().filter(
                build_month_filter(new_runs, "started_at", -limit_s)
            )
            stored_files = stored_files.join(
                new_runs.select("path").distinct(), "path", "left_semi"
            ).select(*arrivals.columns)
            affected_files = (
                events.filter(F.col("run_id").isNull())
                .select(*arrivals.columns)
                .union(stored_files)
            )
            with materialized(
                affected_files.groupBy("path").agg(
                    F.max("modified_at").alias("modified_at")
                )
            ) as latest_files:
                run_history = lake.read(SUCCESSFUL_RUNS_TABLE).filter(
                    build_month_filter(latest_files, "modified_at", limit_s)
                )
                pickups.publish(
                    pickups.draft(
                        with_month_partition(
                            _match_first_runs(latest_files, run_history, limit_s),
                            "modified_at",
                        )
                    )
                )

    def with_month_partition(df: DataFrame, timestamp_col: Column | str) -> DataFrame:
        return df.withColumn("year_month", month_partition(utc_date(timestamp_col)))

    def build_month_filter(df: DataFrame, timestamp_col: str, offset_s: int) -> Column:
        """Build a partition filter for the months from each row's timestamp to that timestamp plus `offset_s`."""
        days = F.sequence(
            utc_date(timestamp_col), utc_date(add_seconds(timestamp_col, offset_s))
        )
        months = df.select(F.explode(days).alias("day")).select(
            month_partition("day").alias("year_month")
        )
        return build_partition_filter(
            ["year_month"], get_partitions(months, ["year_month"])
        )

    pickups = get_pickup_table(lake)
    schema = "path string, modified_at timestamp, run_id bigint, wait_s bigint, on_time boolean, year_month string"
    pickups.ensure(schema)
    return start(
        arrivals.unionByName(successful_runs, allowMissingColumns=True),
        process_batch,
        checkpoint,
        every,
    )


def get_pickup_table(lake: Lakehouse) -> MergedTable:
    return MergedTable(lake, PICKUPS_TABLE, ("path",), ("year_month",))


def _match_first_runs(files: DataFrame, runs: DataFrame, limit_s: int) -> DataFrame:
    """Match each file to its first run within `limit_s`, if any.

    The join key includes a time bucket as well as the path, to reduce skew from frequently retried files.
    """
    time_bucket = F.floor(F.unix_seconds("modified_at") / limit_s)
    bucketed_files = files.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    bucketed_runs = runs.withColumn(
        "slot", F.floor(F.unix_seconds("started_at") / limit_s)
    )
    is_on_time = F.col("started_at").between(
        F.col("modified_at"), add_seconds("modified_at", limit_s)
    )
    first_run = F.min(F.when(is_on_time, F.struct("started_at", "run_id"))).alias(
        "first"
    )
    all_files = files.select("path", "modified_at")
    candidates = bucketed_files.join(bucketed_runs, ["path", "slot"]).unionByName(
        all_files, allowMissingColumns=True
    )
    return (
        candidates.groupBy("path", "modified_at")
        .agg(first_run)
        .select(
            "path",
            "modified_at",
            F.col("first.run_id"),
            seconds_between("modified_at", "first.started_at").alias("wait_s"),
            F.col("first").isNotNull().alias("on_time"),
        )
    )
