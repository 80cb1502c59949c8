"""Reconcile record counts and merchants across layers."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION
from tallylake.functions.dates import utc_date
from tallylake.functions.money import coalesce_zero, total
from tallylake.ingest.exports import filter_loadable_files
from tallylake.ingest.pieces import validate_files
from tallylake.operators.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    date_spine,
    with_calendar_columns,
)
from tallylake.operators.joins import join_skewed
from tallylake.payments.history import with_exists_flag
from tallylake.payments.silver import latest_raw_records


class CountMismatchError(RuntimeError):
    """Raised when record counts differ between two layers that must match."""


def check_count(description: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise CountMismatchError(
            f"Found {actual} {description}, but expected {expected}."
        )


def reconcile_file_counts(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each landed file's record count with the row count of the latest successful run for its path."""
    landed_df = validate_files(filter_loadable_files(files)).select(
        "path", coalesce_zero("record_count", "bigint").alias("landed_records")
    )
    loaded_df = (
        runs.filter(F.col("status") == "succeeded")
        .groupBy("path")
        .agg(
            F.count("*").alias("succeeded_runs"),
            F.max_by("row_count", F.struct("started_at", "run_id")).alias(
                "loaded_records"
            ),
        )
    )
    outcome = (
        F.when(F.col("landed_records").isNull(), "not_landed")
        .when(F.col("succeeded_runs") == 0, "not_loaded")
        .when(F.col("loaded_records").isNull(), "count_unknown")
        .when(F.col("loaded_records") != F.col("landed_records"), "mismatch")
        .when(F.col("succeeded_runs") > 1, "loaded_twice")
        .otherwise("ok")
    )
    return (
        landed_df.join(loaded_df, "path", "full")
        .fillna(0, ["succeeded_runs"])
        .withColumn("outcome", outcome)
    )


def count_raw_row_outcomes(raw_df: DataFrame, posted_df: DataFrame) -> DataFrame:
    """Count raw rows per ingestion date and load type: dropped for a null key, superseded, updated or inserted."""
    group_columns = [utc_date("ingestion_ts").alias("ingestion_date"), "load_type"]
    raw_counts_df = raw_df.groupBy(*group_columns).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("id").isNull()).alias("null_key_rows"),
    )
    latest_df = latest_raw_records(raw_df, TRANSACTION).withColumnRenamed(
        "id", "transaction_id"
    )
    merge_counts_df = (
        with_exists_flag(latest_df, posted_df, "known")
        .groupBy(*group_columns)
        .agg(
            F.count_if("known").alias("updated_rows"),
            F.count_if(~F.col("known")).alias("inserted_rows"),
        )
    )
    superseded_count = (
        F.col("raw_rows")
        - F.col("null_key_rows")
        - F.col("updated_rows")
        - F.col("inserted_rows")
    )
    counts_df = raw_counts_df.join(
        merge_counts_df, ["ingestion_date", "load_type"], "left"
    ).fillna(0, ["updated_rows", "inserted_rows"])
    return counts_df.select(
        *raw_counts_df.columns,
        superseded_count.alias("superseded_rows"),
        "updated_rows",
        "inserted_rows",
    )


def orphan_merchants(transactions: DataFrame, entities: DataFrame) -> DataFrame:
    """Return merchants that have transactions but no master data, with a likely matching entity if one exists.

    A likely match is an entity whose ID differs only in case or surrounding spaces.
    """
    merchant_totals_df = transactions.groupBy("merchant_id").agg(
        F.count("*").alias("transaction_count"),
        total("settlement_amount").alias("settlement_total"),
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
    )
    entity_ids_df = entities.select("entity_id").distinct()
    orphans_df = merchant_totals_df.join(
        entity_ids_df, F.col("merchant_id") == F.col("entity_id"), "left_anti"
    )
    entity_lookup_df = entity_ids_df.groupBy(
        F.upper(F.trim("entity_id")).alias("spelling")
    ).agg(F.min("entity_id").alias("likely_entity_id"))
    normalized_orphans_df = orphans_df.withColumn(
        "spelling", F.upper(F.trim("merchant_id"))
    )
    return join_skewed(normalized_orphans_df, entity_lookup_df, ["spelling"]).drop(
        "spelling"
    )


def calendar_coverage(
    dates_by_table: Mapping[str, DataFrame],
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Count each fact table's rows per date, for every date in the calendar dimension or in any fact table.

    `dates_by_table` holds each fact table's date column. Rows on dates where `in_calendar` is false,
    including null dates, are missing from reports.
    """
    spark = next(iter(dates_by_table.values())).sparkSession
    sources = {**dates_by_table, "in_calendar": date_spine(spark, start, end)}
    tagged_dfs = [
        df.toDF("calendar_date").withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    daily_counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("calendar_date")
        .agg(
            F.bool_or(F.col("source") == "in_calendar").alias("in_calendar"),
            *[
                F.count_if(F.col("source") == name).alias(name)
                for name in dates_by_table
            ],
        )
    )
    return with_calendar_columns(daily_counts_df)
