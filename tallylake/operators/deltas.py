"""Incremental aggregation: update counts and sums by subtracting old rows and adding new ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import TOTAL, total


@dataclass(frozen=True)
class AggregateSpec:
    """Per-group aggregates: `count` names the row count, and `sums` maps output columns to amount columns.

    A sum over no values is null, not 0, so each sum is paired with a count of its non-null values.
    That count is the only way to detect that the last value has been removed.
    """

    count: str
    sums: Mapping[str, str]

    @property
    def value_counts(self) -> tuple[str, ...]:
        return tuple(f"{amount_col}_values" for amount_col in self.sums.values())

    def of(self, df: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
        """Compute the aggregates per group, or their net deltas if `df` has a `sign` column (1 or -1)."""
        has_sign = "sign" in df.columns
        sign = F.col("sign") if has_sign else F.lit(1)
        amounts = [F.col(amount_col) for amount_col in self.sums.values()]
        signed_amounts = [
            F.when(sign > 0, amount).otherwise(-amount) if has_sign else amount
            for amount in amounts
        ]
        non_null_counts = [
            F.sum(F.when(amount.isNotNull(), sign).otherwise(0)) for amount in amounts
        ]
        agg_exprs = [F.sum(sign), *map(total, signed_amounts), *non_null_counts]
        return df.groupBy(*group_cols).agg(
            *[expr.alias(name) for name, expr in zip(self._names, agg_exprs)]
        )

    def regrouped(
        self, aggregates_df: DataFrame, group_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Roll up aggregates, deltas or a mix of both to the same or a coarser grain."""
        agg_exprs = [
            (total if name in self.sums else F.sum)(name).alias(name)
            for name in self._names
        ]
        return aggregates_df.groupBy(*group_cols).agg(*agg_exprs)

    def changed(self, deltas_df: DataFrame) -> DataFrame:
        """Keep the groups with at least one non-zero delta."""
        return deltas_df.filter(reduce(or_, [F.col(name) != 0 for name in self._names]))

    def applied(
        self, stored_df: DataFrame, deltas_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Apply deltas to the stored aggregates, returning every group found in either input.

        `before` holds the stored row, and `deleted` flags groups whose row count is now zero. Each input must
        have at most one row per group. Data is partitioned by the first of `group_cols` only, so a later join
        on it avoids another shuffle; no single value of that column should have a very large number of groups.
        """
        before = F.col("before")
        window = Window.partitionBy(*group_cols).orderBy(before.isNull())

        def apply_delta(name: str) -> Column:
            new_value = F.coalesce(
                before[name] + F.col(name), before[name], F.col(name)
            )
            return new_value.cast(TOTAL if name in self.sums else "bigint").alias(name)

        before_df = stored_df.select(
            *group_cols, F.struct(*stored_df.columns).alias("before")
        )
        union_df = before_df.unionByName(
            deltas_df.select(*group_cols, *self._names), allowMissingColumns=True
        ).repartition(group_cols[0])
        window_exprs = {
            "before": F.coalesce(before, F.lag(before).over(window)),
            "_is_last": F.lead(self.count).over(window).isNull(),
        }
        merged_df = (
            union_df.withColumns(window_exprs)
            .filter("_is_last")
            .select(*group_cols, *map(apply_delta, self._names), before)
        )
        nullable_sums = {
            name: F.when(F.col(count_col) > 0, F.col(name))
            for name, count_col in zip(self.sums, self.value_counts)
        }
        return merged_df.withColumns(
            nullable_sums | {"deleted": F.col(self.count) == 0}
        )

    @property
    def _names(self) -> tuple[str, ...]:
        return (self.count, *self.sums, *self.value_counts)


def group_key(*columns: Column | str) -> Column:
    """Serialize the grouping columns into one string key that is never null, as bucketed tables require."""
    string_cols = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    return F.to_json(F.array(*string_cols))
