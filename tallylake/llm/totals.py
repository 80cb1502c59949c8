"""Distributed running totals that avoid moving a whole group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe
from tallylake.session import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: dict[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum within each `by` group for every named integer expression in `totals`.

    `order_by` must uniquely order the rows of a group. Range partitioning spreads a large group over
    many tasks, and each partition is offset by the sums of the preceding ones. Sampling the range
    boundaries scans `df` an extra time, so it should be cheap to compute.
    """
    # Materialize so that both consumers below, and any retried task, see the same partition boundaries.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in totals])
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    # At most one group spans each partition boundary, so `offsets` has at most one row per partition.
    return (
        join_null_safe(local_totals, F.broadcast(offsets), partition_keys)
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))
                for name in totals
            }
        )
        .drop("_range", *(f"_before_{name}" for name in totals))
    )
