"""Reconcile the incrementally refreshed layers downstream of silver against a full rebuild.

Both sides are aggregated to a row count and a sum of row hashes per month, so a consistent lakehouse is
verified without a join and without shuffling the fact table. Only mismatched months are compared row by row.
Stored rows are hashed at scan time, so resolving their current versions shuffles only keys and hashes.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.areas import Area
from tallylake.payments import gold, silver, warehouse
from tallylake.payments.silver import with_year_month
from tallylake.plans import layers
from tallylake.session import materialize, materialized
from tallylake.sources.lakehouse import (
    Lakehouse,
    build_partition_filter,
    get_partitions,
)

_AUDIT_KEY = ("layer", "year_month")

# Excluded from the comparison because write timestamps do not affect a row's correctness.
_WRITE_TIMESTAMP_COLUMNS = ("created_at", "last_updated")


def audit_layers(
    lake: Lakehouse,
    area: Area,
    merchants: DataFrame,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Report `stored_rows`, `rebuilt_rows`, `missing_rows`, `surplus_rows` and `agrees` per `layer` and `year_month`.

    A row with an incorrect value counts as both missing and surplus. Rows with a null date and the entire
    merchant dimension are reported under `undated`. If `months` is given (e.g. `2024-01`), only those months
    are read and the dimension is skipped, since it depends on all months. The audit fails if the layers have
    not caught up with the latest merge. It is read-only; use `layers.rebuild` to repair discrepancies.
    """
    start, end = layers.feed_window(lake, area)
    month_filter = (
        F.lit(True) if months is None else F.col("year_month").isin(list(months))
    )
    transactions = silver.table(lake, area).state().filter(month_filter)
    with materialized(
        warehouse.summary_daily(transactions, merchants).drop(*warehouse.RATIO_COLUMNS)
    ) as totals:
        daily = totals.select("*", *warehouse.payment_ratios())
        rebuilt = {
            gold.FACT_TRANSACTIONS: with_year_month(
                gold.fact_transactions(transactions)
            ),
            warehouse.SUMMARY_DAILY: with_year_month(daily),
            warehouse.SUMMARY_MONTHLY: with_year_month(
                warehouse.summary_monthly(daily), "activity_month"
            ),
            warehouse.REPORT_FEED: warehouse.report_feed(daily, start, end),
        }
        if months is None:
            rebuilt[gold.DIM_MERCHANT] = gold.dim_merchant(daily, merchants).withColumn(
                "year_month", F.lit("undated")
            )
        tables = {table.name: table for table in layers.tables(lake)}
        layer_hashes = []
        for name, rebuilt_df in rebuilt.items():
            add_row_hash = partial(
                _with_row_hash,
                compared=rebuilt_df.drop(*_WRITE_TIMESTAMP_COLUMNS).schema,
            )
            layer_hashes.append(
                _signed_hashes(
                    name,
                    tables[name].state(add_row_hash).filter(month_filter),
                    add_row_hash(rebuilt_df),
                )
            )
        return materialize(_compare_hashes(reduce(DataFrame.union, layer_hashes)))


def _with_row_hash(rows: DataFrame, compared: StructType) -> DataFrame:
    values = [F.col(field.name).cast(field.dataType) for field in compared]
    return rows.withColumn(
        "row_hash", F.xxhash64(*values, *[value.isNull() for value in values])
    )


def _signed_hashes(layer: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Union the row hashes of both sides, with `sign` set to 1 for stored rows and -1 for rebuilt rows."""
    columns = [F.lit(layer).alias("layer"), "year_month", "row_hash"]
    return stored.select(*columns, F.lit(1).alias("sign")).union(
        rebuilt.select(*columns, F.lit(-1))
    )


def _compare_hashes(hashes: DataFrame) -> DataFrame:
    sign, excess = F.col("sign"), F.col("excess")
    checksums_match = (F.sum(sign) == 0) & (
        F.sum(sign * F.col("row_hash").cast("decimal(19,0)")) == 0
    )
    row_counts = [
        F.count_if(sign > 0).alias("stored_rows"),
        F.count_if(sign < 0).alias("rebuilt_rows"),
    ]
    partition_stats = materialize(
        hashes.groupBy(*_AUDIT_KEY).agg(*row_counts, checksums_match.alias("agrees"))
    )
    mismatched_partitions = hashes.filter(
        build_partition_filter(
            _AUDIT_KEY,
            get_partitions(partition_stats.filter(~F.col("agrees")), _AUDIT_KEY),
        )
    )
    row_diffs = mismatched_partitions.groupBy(*_AUDIT_KEY, "row_hash").agg(
        F.sum(sign).alias("excess")
    )
    diff_columns = {
        "missing_rows": F.when(excess < 0, -excess),
        "surplus_rows": F.when(excess > 0, excess),
    }
    diff_counts = row_diffs.groupBy(*_AUDIT_KEY).agg(
        *[F.sum(count).alias(name) for name, count in diff_columns.items()]
    )
    report = partition_stats.join(diff_counts, list(_AUDIT_KEY), "left").fillna(
        0, list(diff_columns)
    )
    return report.select(
        *_AUDIT_KEY, "stored_rows", "rebuilt_rows", *diff_columns, "agrees"
    )
