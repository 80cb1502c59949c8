"""Top-N ranking and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def top_n_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per group by `measure` with their rank, including ties and excluding nulls.

    For small `n`, Spark applies a window group limit to each input partition before the shuffle. For
    larger `n`, the groups are salted to the same effect, so no task has to rank an entire group.
    """

    def filter_top_n(candidates_df: DataFrame, partition_cols: Sequence) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(measure))
        )
        return candidates_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    df = df.filter(F.col(measure).isNotNull())
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(
            df, [*group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))]
        )
    return filter_top_n(df, group_cols)


def with_percentiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Add exact percentiles to a histogram that has one row per group and value, with its count in `frequency`.

    Uses the nearest-rank method: the smallest value with at least that percentage of the group's non-null
    values at or below it. Only each group's distinct values are sorted, not the underlying rows.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("frequency")))
    cumulative_df = histogram_df.withColumns(
        {
            "_reached": non_null_count.over(running_window),
            "_all": non_null_count.over(full_window),
        }
    )
    percentiles = {
        name: F.min(
            F.when(F.col("_reached") * 100 >= F.col("_all") * percent, F.col(value_col))
        ).over(full_window)
        for name, percent in percents.items()
    }
    return cumulative_df.withColumns(percentiles).drop("_reached", "_all")
