"""Point-in-time snapshots, lineage and restatements derived from the raw history.

Keys that are delivered repeatedly are first deduplicated map-side to one row per run or snapshot,
which bounds the size of each window partition by the number of runs or snapshots.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.areas import ENTITY, TRANSACTION, Area
from tallylake.functions.dates import start_of_day, month_start
from tallylake.functions.money import TOTAL, coalesce_zero, total
from tallylake.operators.versions import drop_null_keys, latest_per_key
from tallylake.payments import silver

ENTITY_HISTORY = "silver.entity_history"


def _latest_per_key_and_run(raw: DataFrame, area: Area) -> DataFrame:
    """Deduplicate raw records to one typed row per key and ingestion run."""
    keyed = drop_null_keys(raw, [area.raw_key])
    deduplicated = latest_per_key(
        keyed, [area.raw_key, "ingestion_ts"], [silver.load_rank(), "record_id"]
    )
    return deduplicated.select(*silver.typed_columns(area), "ingestion_ts")


def monthly_figures_as_of(
    raw: DataFrame, snapshot_dates: Sequence[dt.date]
) -> DataFrame:
    """Return silver's transaction count and settlement per activity month as of the start of each date.

    Each transaction version is valid for a range of snapshots. Versions are aggregated by that
    range first, so only the aggregates are exploded to one row per snapshot.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    ingested = drop_null_keys(raw, ["id"]).filter(
        F.col("ingestion_ts") < start_of_day(snapshot_dates[-1])
    )
    start_index = F.coalesce(
        *[
            F.when(F.col("ingestion_ts") < start_of_day(day), i)
            for i, day in enumerate(snapshot_dates)
        ]
    )
    versions = latest_per_key(
        ingested.withColumn("since", start_index),
        ["id", "since"],
        silver.arrival_order(),
    )
    typed = versions.select(*silver.typed_columns(TRANSACTION), "since")
    end_index = F.lead("since", 1, len(snapshot_dates)).over(
        Window.partitionBy("transaction_id").orderBy("since")
    )
    range_totals = (
        typed.withColumn("until", end_index)
        .groupBy("since", "until", month_start("activity_date").alias("activity_month"))
        .agg(
            F.count("*").alias("transaction_count"),
            total("settlement_amount").alias("settlement_total"),
        )
    )
    dates_in_range = F.slice(
        F.lit(snapshot_dates), F.col("since") + 1, F.col("until") - F.col("since")
    )
    return (
        range_totals.withColumn("as_of", F.explode(dates_in_range))
        .groupBy("as_of", "activity_month")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            total("settlement_total").alias("settlement_total"),
        )
    )


def build_lineage(raw: DataFrame, posted: DataFrame) -> DataFrame:
    """Return the latest raw record and all source files for each loaded transaction."""
    latest = F.struct(*silver.arrival_order(), "source_file", "load_type")
    deliveries = (
        drop_null_keys(raw, ["id"])
        .groupBy(F.col("id").alias("transaction_id"))
        .agg(
            F.max(latest).alias("latest"),
            F.count("*").alias("delivery_count"),
            F.count_if(F.col("load_type") == "corrections").alias("correction_count"),
            F.sort_array(F.collect_set("source_file")).alias("source_files"),
            F.min("ingestion_ts").alias("first_ingested_at"),
        )
    )
    return with_exists_flag(deliveries, posted, "replaces_posted").select(
        "transaction_id",
        *[
            F.col(f"latest.{name}")
            for name in ("record_id", "source_file", "load_type", "ingestion_ts")
        ],
        *deliveries.columns[2:],
        "replaces_posted",
    )


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Flag rows whose `transaction_id` exists in `lookup_df`, which must be unique on that key."""
    flags = lookup_df.select("transaction_id", F.lit(True).alias(flag_column))
    return df.join(flags, "transaction_id", "left").fillna(False, [flag_column])


def compute_restatement(raw: DataFrame, posted: DataFrame) -> DataFrame:
    """Return the merchant months whose count or settlement changes when `raw` is merged into `posted`."""
    changes = silver.current_records(raw, TRANSACTION)
    columns = [
        "merchant_id",
        month_start("activity_date").alias("activity_month"),
        "settlement_amount",
    ]
    before, after = F.col("before"), F.col("after")
    existing = with_exists_flag(
        posted, raw.select(F.col("id").alias("transaction_id")).distinct(), "replaced"
    )
    combined = existing.select(
        *columns, F.lit(True).alias("before"), (~F.col("replaced")).alias("after")
    ).union(changes.select(*columns, F.lit(False), F.lit(True)))
    comparison = combined.groupBy("merchant_id", "activity_month").agg(
        F.count_if(before).alias("count_before"),
        F.count_if(after).alias("count_after"),
        coalesce_zero(total(F.when(before, F.col("settlement_amount")))).alias(
            "settlement_before"
        ),
        coalesce_zero(total(F.when(after, F.col("settlement_amount")))).alias(
            "settlement_after"
        ),
    )
    settlement_change = (F.col("settlement_after") - F.col("settlement_before")).cast(
        TOTAL
    )
    return comparison.withColumn("settlement_change", settlement_change).filter(
        (F.col("count_before") != F.col("count_after"))
        | (F.col("settlement_change") != 0)
    )


def change_counts(raw: DataFrame, posted: DataFrame) -> DataFrame:
    """Count inserted, changed and unchanged transactions per run, with the resulting silver row count.

    The merges are not replayed. Each row is compared with the previous run's row for the same key,
    falling back to the posted row. The running total is computed over just one row per run.
    """
    values = F.struct(*TRANSACTION.fields)
    incoming = _latest_per_key_and_run(raw, TRANSACTION).select(
        "transaction_id", "ingestion_ts", values.alias("new")
    )
    previous_values = F.lag("new").over(
        Window.partitionBy("transaction_id").orderBy("ingestion_ts")
    )
    comparison = (
        incoming.withColumn("earlier", previous_values)
        .join(
            posted.select("transaction_id", values.alias("posted")),
            "transaction_id",
            "left",
        )
        .withColumn("old", F.coalesce("earlier", "posted"))
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    null_key_rows = raw.filter(F.col("id").isNull()).select(
        "ingestion_ts", F.lit("dropped")
    )
    counts = (
        comparison.select("ingestion_ts", outcome.alias("outcome"))
        .union(null_key_rows)
        .groupBy("ingestion_ts")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("inserted", "changed", "unchanged")
            ]
        )
    )
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("ingestion_ts"))
    return counts.withColumn("silver_rows", cumulative_inserts).withColumn(
        "silver_rows", F.col("silver_rows") + posted.select(F.count("*")).scalar()
    )


def attribute_history(entity_raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of merchant attributes, with one numbered version per change."""
    entity_window = Window.partitionBy("entity_id").orderBy("ingestion_ts")
    attributes = F.struct(*ENTITY.texts)
    changes = (
        _latest_per_key_and_run(entity_raw, ENTITY)
        .withColumn(
            "repeats", attributes.eqNullSafe(F.lag(attributes).over(entity_window))
        )
        .filter(~F.col("repeats"))
    )
    valid_to = F.lead("ingestion_ts").over(entity_window)
    return changes.select(
        "entity_id",
        F.row_number().over(entity_window).alias("version"),
        *ENTITY.texts,
        F.col("ingestion_ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
