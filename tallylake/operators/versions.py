"""Deduplication, upserts and key validation for versioned records."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """Raised when a table has a null or duplicate key."""


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. An empty string is a valid key."""
    return df.filter(reduce(and_, [F.col(key).isNotNull() for key in keys]))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each input
    partition emits one row per key, however many duplicates it holds.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest version for each key. Its nulls are not filled from older versions."""
    return first_per_key(
        df, keys, [F.desc(version_col) for version_col in version_cols]
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge `changes` into `target`, updating matched keys and inserting new ones.

    `changes` must have one row per key. A matched row is replaced entirely, including with nulls. If
    `version_cols` are given, only a newer version replaces it, so changes can arrive out of order.
    """
    changed_keys_df = changes.select(*keys)
    if version_cols:
        matched_df = target.join(changed_keys_df, list(keys), "left_semi")
        changes = latest_per_key(matched_df.unionByName(changes), keys, version_cols)
    return (
        target.join(changed_keys_df, list(keys), "left_anti")
        .unionByName(changes)
        .select(*target.columns)
    )


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null or duplicate keys with their `row_count`."""
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null_key | (F.col("row_count") > 1))
    )


def assert_unique_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `KeyViolationError` if any key is null or duplicated."""
    violation = key_violations(df, keys).first()
    if violation is not None:
        raise KeyViolationError(
            f"{table_name} would break its key: {violation.asDict()}"
        )
