"""Partial refresh of a stored summary: either the merchant-days affected by changes or a fixed recent window."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION
from tallylake.functions.dates import UNDATED_PARTITION
from tallylake.operators.deltas import group_key
from tallylake.operators.joins import join_null_safe
from tallylake.operators.shaping import filter_date_window
from tallylake.payments import silver
from tallylake.payments.gold import MERCHANT_DAY, settlement_summary
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS, with_year_month
from tallylake.session import WriteMetrics, materialized
from tallylake.sources.lakehouse import (
    Lakehouse,
    Partition,
    build_partition_filter,
    get_partitions,
)
from tallylake.sources.merge import MergedTable

DAILY_TOTALS = "gold.settlement_daily"
WINDOWED_FEED = "reporting.settlement_feed"

Days = Collection[dt.date | None]

_EPOCH = dt.date(1970, 1, 1)


def daily_totals_table(lake: Lakehouse) -> MergedTable:
    return MergedTable(
        lake, DAILY_TOTALS, ("group_key",), MONTH_PARTITION_COLUMNS, ("group_key",)
    )


def rebuild_daily_totals(lake: Lakehouse) -> DataFrame:
    """Rebuild the settlement summary from all silver transactions, partitioned by month."""
    summary = daily_totals_table(lake)
    transactions = silver.table(lake, TRANSACTION)
    totals = _with_group_key_and_month(settlement_summary(transactions.read()))
    summary.ensure(totals.schema)
    summary.publish(summary.draft_whole(totals, size=transactions.size()))
    return summary.read()


def merge_and_refresh_days(lake: Lakehouse, raw: DataFrame) -> Days:
    """Merge a load into silver, refresh `DAILY_TOTALS`, and return the affected days.

    These are the old and new activity dates of changed transactions; None represents a null date. Only
    the affected merchant-days are recomputed and written. The summary is refreshed from the staged
    merge before silver is published, so that a rerun after a failure can still find the
    transactions' old dates.
    """
    table = silver.table(lake, TRANSACTION)
    activity_date = F.col("activity_date")
    staged = table.draft(
        with_year_month(silver.current_records(raw, TRANSACTION)), check_key=False
    )
    metrics = WriteMetrics(
        days=F.collect_set(F.unix_date(activity_date)),
        undated=F.count_if(activity_date.isNull()),
    )
    with materialized(
        metrics(table.signed_changes(staged).select(*MERCHANT_DAY).distinct())
    ) as affected_keys:
        days = [
            _EPOCH + dt.timedelta(epoch_day) for epoch_day in metrics["days"] or ()
        ] + [None] * bool(metrics["undated"])
        merged_df = table.after(staged).filter(
            build_partition_filter(MONTH_PARTITION_COLUMNS, _month_partitions(days))
            & activity_date_in(days)
        )
        updated_totals = join_null_safe(
            affected_keys, settlement_summary(merged_df), MERCHANT_DAY
        )
        _upsert_totals(
            daily_totals_table(lake),
            updated_totals.withColumn("deleted", F.col("transaction_count").isNull()),
        )
    table.publish(staged)
    return days


def refresh_feed_window(
    lake: Lakehouse, transactions: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Recompute the feed from `start` (inclusive) to `end` (exclusive), and return the full stored feed.

    Rows outside the window keep their values, even if their source transactions have since been corrected.
    """
    totals = settlement_summary(
        filter_date_window(transactions, "activity_date", start, end)
    )
    days = [start + dt.timedelta(days=offset) for offset in range((end - start).days)]
    _overwrite_days(
        lake,
        WINDOWED_FEED,
        totals.select(*MERCHANT_DAY, "transaction_count", "settlement_total"),
        days,
    )
    return lake.read(WINDOWED_FEED)


def activity_date_in(days: Days) -> Column:
    """Return a predicate that checks whether `activity_date` is in `days`. It never evaluates to null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day is not None)
    matches_date = (
        F.expr(f"activity_date IN ({date_literals})") if date_literals else F.lit(False)
    )
    return F.when(F.col("activity_date").isNull(), None in days).otherwise(matches_date)


def _with_group_key_and_month(totals: DataFrame) -> DataFrame:
    return with_year_month(totals.withColumn("group_key", group_key(*MERCHANT_DAY)))


def _upsert_totals(summary: MergedTable, totals: DataFrame) -> None:
    """Upsert and delete merchant-days, then drop any month partitions left empty."""
    metrics = WriteMetrics(
        shrunk=F.collect_set(F.when(F.col("deleted"), F.col("year_month")))
    )
    summary.publish(
        summary.draft(
            _with_group_key_and_month(totals), last_step=metrics, check_key=False
        )
    )
    if months_with_deletes := {(month,) for month in metrics["shrunk"] or ()}:
        non_empty_months = get_partitions(
            summary.read().filter(
                build_partition_filter(MONTH_PARTITION_COLUMNS, months_with_deletes)
            ),
            MONTH_PARTITION_COLUMNS,
        )
        summary.lake.detach(
            summary.base,
            MONTH_PARTITION_COLUMNS,
            months_with_deletes - set(non_empty_months),
        )


def _month_partitions(days: Days) -> set[Partition]:
    return {
        (UNDATED_PARTITION if day is None else day.isoformat()[:7],) for day in days
    }


def _overwrite_days(
    lake: Lakehouse, table: str, updated_totals: DataFrame, days: Days
) -> None:
    """Overwrite only the month partitions containing `days`, preserving their other days. Empty partitions are dropped."""
    months = _month_partitions(days)
    df = with_year_month(updated_totals)
    if lake.exists(table):
        df = df.unionByName(
            lake.read(table).filter(
                build_partition_filter(MONTH_PARTITION_COLUMNS, months)
                & ~activity_date_in(days)
            )
        )
    lake.replace(table, df, MONTH_PARTITION_COLUMNS, months)
