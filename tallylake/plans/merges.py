"""Merge typed records into silver with change tracking, so downstream layers can refresh incrementally.

Once change tracking is enabled on a silver table, every merge first stores its signed changes (the rows
it removes and adds) under its merge number. They take effect only when silver has committed that
number, and a retry overwrites them, so a failure at any point neither loses nor duplicates a change.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.areas import Area
from tallylake.functions.money import MONEY
from tallylake.operators.versions import upsert
from tallylake.payments import silver
from tallylake.session import Transform, WriteMetrics, materialized, unchanged
from tallylake.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class MergeMetrics:
    """A merge's inserted key count, and the net change in the sum and non-null count of the area's main amount."""

    inserted: int
    amount: Decimal = Decimal(0)
    amounts: int = 0


@contextmanager
def merging(
    lake: Lakehouse,
    area: Area,
    latest_df: DataFrame,
    version_columns: Sequence[str] = (),
    last_step: Transform = unchanged,
) -> Iterator[Callable[[], MergeMetrics]]:
    """Stage an upsert of `latest_df`, the latest typed row per key, and publish it unless the block raises.

    Yields a function that returns the `MergeMetrics`, for validation and logging inside the block.
    See `MergedTable.draft` for `version_columns` and `last_step`. Master data is fully overwritten.
    """
    if not area.dates:
        yield from _merge_by_overwrite(
            lake, area, latest_df, version_columns, last_step
        )
        return
    table = silver.table(lake, area)
    staged = table.draft(
        silver.with_year_month(latest_df), version_columns, last_step, check_key=False
    )
    changes_df = table.signed_changes(staged).select(area.key, *area.fields, "sign")
    sign = F.col("sign")
    amount = F.col(area.main_amount)
    metrics = WriteMetrics(
        inserted=F.sum(sign),
        amount=F.sum((sign * amount).cast(MONEY)),
        amounts=F.sum(F.when(amount.isNotNull(), sign)),
    )
    if lake.exists(table.deltas):
        lake.append(table.deltas, metrics(changes_df), merge_no=table.last_merge() + 1)
        yield lambda: MergeMetrics(**metrics.figures)
    else:
        yield lambda: MergeMetrics(**metrics.compute(changes_df))
    table.publish(staged, settle=True)


def enable_change_tracking(lake: Lakehouse, area: Area) -> int:
    """Make all subsequent merges store their signed changes, and return the latest merge number."""
    table = silver.table(lake, area)
    schema = table.read().select(area.key, *area.fields).schema
    lake.ensure(
        table.deltas,
        schema.add("sign", "integer").add("merge_no", "long"),
        ["merge_no"],
    )
    return table.last_merge()


def signed_changes(
    lake: Lakehouse, area: Area, after_merge_no: int, through_merge_no: int
) -> DataFrame | None:
    """Return the signed changes for a range of merges, or None if any merge bypassed `merging` and stored none."""
    deltas_table = silver.table(lake, area).deltas
    if not {
        (str(merge_no),) for merge_no in range(after_merge_no + 1, through_merge_no + 1)
    } <= set(lake.partitions(deltas_table)):
        return None
    return lake.read(deltas_table).filter(
        F.col("merge_no").between(after_merge_no + 1, through_merge_no)
    )


def purge_consumed_changes(lake: Lakehouse, area: Area, through_merge_no: int) -> None:
    """Drop the partitions of signed changes that all downstream layers have consumed."""
    deltas_table = silver.table(lake, area).deltas
    lake.detach(
        deltas_table,
        ["merge_no"],
        [
            partition
            for partition in lake.partitions(deltas_table)
            if int(partition[0]) <= through_merge_no
        ],
    )


def _merge_by_overwrite(
    lake: Lakehouse,
    area: Area,
    latest_df: DataFrame,
    version_columns: Sequence[str],
    last_step: Transform,
) -> Iterator[Callable[[], MergeMetrics]]:
    df = last_step(latest_df)
    existing_df = (
        lake.read(area.silver_table) if lake.exists(area.silver_table) else None
    )
    with ExitStack() as stack:
        if existing_df is not None:
            df = upsert(
                existing_df,
                stack.enter_context(materialized(df, lake.spark)),
                [area.key],
                version_columns,
            )
        staged = lake.draft(area.silver_table, df)
    yield lambda: MergeMetrics(
        staged.rows.count() - (0 if existing_df is None else existing_df.count())
    )
    lake.publish(staged)
