"""Silver layer: the current, typed version of every transaction, fee and merchant."""

import dataclasses
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import ENTITY, TRANSACTION, AddedField, Area
from tallylake.functions.dates import month_partition, parse_date
from tallylake.functions.money import MONEY, parse_amount
from tallylake.operators.versions import drop_null_keys, latest_per_key, upsert
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.merge import MergedTable

MONTH_PARTITION_COLUMNS = ("year_month",)

_SCHEMA_CHANGES_KEY = "schema_changes"


def load_rank() -> Column:
    """Return the load type's precedence within a run: corrections highest, then daily, then all others."""
    return (
        F.when(F.col("load_type") == "corrections", 2)
        .when(F.col("load_type") == "daily", 1)
        .otherwise(0)
    )


def arrival_order() -> list[Column]:
    """Return the sort keys that order raw records by recency: ingestion time, load precedence, record ID."""
    return [F.col("ingestion_ts"), load_rank(), F.col("record_id")]


def latest_raw_records(
    raw: DataFrame, area: Area, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return the latest raw record for each key, dropping records with a null key."""
    keys = [area.raw_key]
    return latest_per_key(drop_null_keys(raw, keys), keys, order_by or arrival_order())


def typed_columns(area: Area) -> list[Column]:
    """Return the raw key and fields converted to their silver types; unparseable values become null."""
    return [
        F.col(area.raw_key).alias(area.key),
        *map(F.col, area.texts),
        *[parse_date(F.col(name)).alias(name) for name in area.dates],
        *[parse_amount(F.col(name)).alias(name) for name in area.amounts],
        *[F.col(field.name) for field in area.added],
    ]


def current_records(
    raw: DataFrame,
    area: Area,
    order_by: Sequence[Column | str] | None = None,
    keep: Sequence[Column | str] = ("ingestion_ts",),
) -> DataFrame:
    """Deduplicate to the latest record per key and apply silver types. Superseded records are never parsed."""
    return latest_raw_records(raw, area, order_by).select(*typed_columns(area), *keep)


def current_merchants(entity_raw: DataFrame) -> DataFrame:
    """Return the current attributes of every merchant with master data, keyed by `merchant_id`."""
    return entities_to_merchants(current_records(entity_raw, ENTITY))


def entities_to_merchants(entities: DataFrame) -> DataFrame:
    """Select entity attributes, renaming `entity_id` to `merchant_id`, the join key used by transactions."""
    return entities.select(F.col("entity_id").alias("merchant_id"), *ENTITY.texts)


def merged_transactions(posted: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the result of upserting `raw` into the `posted` transactions, without writing it."""
    return upsert(posted, current_records(raw, TRANSACTION), [TRANSACTION.key])


def with_year_month(df: DataFrame, date_column: str = "activity_date") -> DataFrame:
    """Add `year_month`, the partition column of the silver and summary tables."""
    return df.withColumn("year_month", month_partition(date_column))


def table(lake: Lakehouse, area: Area) -> MergedTable:
    """Return the silver table for transactions or fees."""
    return MergedTable(lake, area.silver_table, (area.key,), MONTH_PARTITION_COLUMNS)


def initial_table_schema(area: Area, extra_columns: str) -> str:
    """Return the initial schema of an area's silver table as a DDL string."""
    columns = [
        *[f"{name} string" for name in (area.key, *area.texts)],
        *[f"{name} date" for name in area.dates],
        *[f"{name} {MONEY}" for name in area.amounts],
    ]
    return ", ".join([*columns, extra_columns])


def ensure_table(
    lake: Lakehouse, area: Area, extra_columns: str = "ingestion_ts timestamp"
) -> MergedTable:
    """Create the typed silver table for transactions or fees if it does not exist, and return it."""
    silver_table = table(lake, area)
    silver_table.ensure(
        initial_table_schema(area, f"{extra_columns}, year_month string")
    )
    return silver_table


def save_schema_changes(lake: Lakehouse, area: Area) -> None:
    """Persist an area's added fields and field aliases as a silver table property for subsequent loads."""
    changes = {
        "added": list(map(dataclasses.astuple, area.added)),
        "spellings": area.spellings,
    }
    # Hex-encode because Spark redacts properties containing words like "token" or "url", as field names may.
    lake.set_bookmark(
        area.silver_table, _SCHEMA_CHANGES_KEY, json.dumps(changes).encode().hex()
    )


def with_stored_schema(lake: Lakehouse, area: Area) -> Area:
    """Return `area` with the added fields and field aliases saved on its silver table."""
    encoded_changes = lake.bookmark(area.silver_table, _SCHEMA_CHANGES_KEY)
    if not encoded_changes:
        return area
    changes = json.loads(bytes.fromhex(encoded_changes))
    added_fields = tuple(
        AddedField(name, data_type, tuple(path))
        for name, data_type, path in changes["added"]
    )
    return dataclasses.replace(
        area, added=added_fields, spellings=tuple(map(tuple, changes["spellings"]))
    )


def upsert_typed_rows(lake: Lakehouse, area: Area, df: DataFrame) -> None:
    """Upsert rows that are already typed, such as the migrated history used to seed a silver table."""
    silver_table = ensure_table(lake, area)
    silver_table.publish(silver_table.draft(with_year_month(df)))


def merge_raw(lake: Lakehouse, area: Area, raw: DataFrame) -> DataFrame:
    """Upsert a load of raw transactions or fees into silver, and return the stored table.

    Matched rows have every column overwritten, including with nulls. No rows are deleted, and
    merging the same load again is idempotent.
    """
    upsert_typed_rows(lake, area, current_records(raw, area))
    return read(lake, area)


def overwrite_entities(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the merchant master table with the latest version of each entity."""
    return lake.replace(ENTITY.silver_table, current_records(raw, ENTITY))


def read(lake: Lakehouse, area: Area) -> DataFrame:
    """Read a silver table without its partition column."""
    return (
        table(lake, area).read().drop(*MONTH_PARTITION_COLUMNS)
        if area.dates
        else lake.read(area.silver_table)
    )
