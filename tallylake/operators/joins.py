"""Equi-joins that follow the reporting model's semantics for null and duplicate keys.

No join strategy hints are used. Spark broadcasts a side only if it is small enough, and otherwise
shuffles and splits skewed partitions. Jobs pre-aggregate facts before joining wherever possible.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_dimension(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Left join facts to a dimension. Facts with an unmatched or null key get null attributes."""
    return fact_df.join(dim_df, key, "left")


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup that was just aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    The rebalance hint inserts one between the lookup's aggregation and the join.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def join_expand(
    df: DataFrame, lookup_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join `columns` from the lookup, producing one output row per match.

    Null keys match each other. Unmatched rows are kept, with nulls in the added columns.
    """
    return join_null_safe(df, lookup_df.select(key, *columns), [key])


def lookup_value(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    strict: bool = False,
) -> DataFrame:
    """Add `value_col` from `lookup_df` by join key, without join fan-out.

    `match_count` is the number of distinct non-null values for the key. The value is null unless there
    is exactly one; if `strict`, multiple values fail the job instead. Null keys never match.
    """
    values_df = lookup_df.groupBy(*keys).agg(
        F.count_distinct(value_col).alias("match_count"),
        F.max(value_col).alias(value_col),
    )
    match_count = F.coalesce("match_count", F.lit(0))
    value = F.when(match_count == 1, F.col(value_col))
    if strict:
        key_str = F.concat_ws(", ", *[F.col(key).cast("string") for key in keys])
        value = value.when(
            match_count > 1,
            F.raise_error(F.concat(F.lit(f"Conflicting {value_col} for "), key_str)),
        )
    return join_skewed(df, values_df, keys).withColumns(
        {value_col: value, "match_count": match_count}
    )


def union_with_schema_drift(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, allowing their schemas to differ.

    Missing columns are filled with nulls, and columns with conflicting types are converted to strings.
    """
    types_by_column: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_column.setdefault(name, set()).add(data_type)

    def align_types(df: DataFrame) -> DataFrame:
        string_casts = {
            name: (
                F.to_json(df[f"`{name}`"])
                if "<" in data_type
                else df[f"`{name}`"].cast("string")
            )
            for name, data_type in df.dtypes
            if len(types_by_column[name]) > 1
        }
        return df.withColumns(string_casts) if string_casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )
