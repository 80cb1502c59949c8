"""Column transformations for tables whose schema is only known at read time.

Unlike their built-in counterparts, these fail on missing columns or invalid values.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Missing columns: {missing_cols}")


def enforce_types(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns, leaving the others unchanged. A value that can't be cast fails the job.

    Casts to integer types round half to even. Columns that already have the target type are
    skipped to preserve predicate pushdown.
    """
    _require_columns(df, list(target_types))
    current_types = dict(df.dtypes)
    casts = {}
    for name, data_type in target_types.items():
        if current_types[name] == data_type:
            continue
        value = column(name)
        needs_rounding = (
            data_type in _INTEGER_TYPES and current_types[name] not in _INTEGER_TYPES
        )
        cast_value = (
            F.bround(value.try_cast("decimal(38,18)"), 0) if needs_rounding else value
        ).try_cast(data_type)
        error_message = F.concat(
            F.lit(f"{name} must be {data_type}, but holds "), value.cast("string")
        )
        casts[name] = F.when(
            value.isNotNull(), F.coalesce(cast_value, F.raise_error(error_message))
        )
    return df.withColumns(casts) if casts else df


def filter_date_window(
    df: DataFrame, date_col: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Keep rows dated from `start` (inclusive) to `end` (exclusive), ignoring the time of day."""
    start_date, end_date = (
        dt.date(bound.year, bound.month, bound.day) for bound in (start, end)
    )
    return df.filter((F.col(date_col) >= start_date) & (F.col(date_col) < end_date))


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising an error on a missing source column or a duplicate output name."""
    _require_columns(df, list(column_mapping))
    new_names = [column_mapping.get(name, name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError(f"Renaming would repeat a column name: {new_names}")
    return df.toDF(*new_names)


def reorder_columns(df: DataFrame, column_order: Sequence[str]) -> DataFrame:
    """Put the listed columns in the given order, leaving the others in their original positions."""
    _require_columns(df, column_order)
    ordered_names = iter(column_order)
    return df.select(
        *[
            column(next(ordered_names) if name in column_order else name)
            for name in df.columns
        ]
    )


def conform_column(
    df: DataFrame,
    name: str,
    aliases: Sequence[str],
    default: Column,
    strict: bool = True,
) -> DataFrame:
    """Coalesce the column `name` and its `aliases` into `name`, or add it with `default` if none exists.

    Rows from different sources may use different aliases. If a row populates more than one, the job
    fails when `strict`; otherwise the first non-null value is used.
    """
    source_cols = [
        candidate for candidate in (name, *aliases) if candidate in df.columns
    ]
    if not source_cols:
        return df.withColumn(name, default)
    values = [column(source_col) for source_col in source_cols]
    value = F.coalesce(*values)
    if strict:
        has_conflict = F.size(F.array_compact(F.array(*values))) > 1
        value = F.when(
            has_conflict,
            F.raise_error(f"A row has values under several of {source_cols}"),
        ).otherwise(value)
    return rename_columns(
        df.withColumn(source_cols[0], value).drop(*source_cols[1:]),
        {source_cols[0]: name},
    )


def repartition_to_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than there are cores; otherwise skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )
