"""Layers downstream of silver: the fact table, the merchant dimension, the two summaries and the report feed.

`rebuild` overwrites them all. `refresh` applies later merges incrementally: their signed changes
are netted per merchant and period and added to the stored aggregates of the affected groups only.

Adding deltas is not idempotent, so a refresh first writes the full resulting rows to `CHANGE_LOG_TABLE`
and checkpoints its progress. Only then does it upsert them, which is safe to repeat after a restart.
"""

import datetime as dt
import json
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import ENTITY, TRANSACTION, Area
from tallylake.functions.dates import month_start, run_timestamp
from tallylake.operations.run_log import RunLog
from tallylake.operators.deltas import AggregateSpec, group_key
from tallylake.operators.joins import join_dimension
from tallylake.operators.versions import latest_per_key
from tallylake.payments import gold, silver, warehouse
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS, with_year_month
from tallylake.plans import merges
from tallylake.quality.counts import check_count
from tallylake.session import (
    Transform,
    WriteMetrics,
    materialized,
    run_concurrently,
    unchanged,
)
from tallylake.sources.journal import Journal
from tallylake.sources.lakehouse import StagedWrite, Lakehouse
from tallylake.sources.merge import MergedTable

CHANGE_LOG_TABLE = "warehouse.summary_changes"

_AGGREGATE_SPEC = AggregateSpec("transaction_count", warehouse.TOTAL_SOURCE_COLUMNS)
_METRIC_COLUMNS = ("transaction_count", *warehouse.TOTAL_SOURCE_COLUMNS)
_GROUP_COLUMNS = ("grain", "merchant_id", "period")
_PROGRESS_BOOKMARK = "layers"


@dataclass(frozen=True)
class _Grain:
    """An aggregate table per merchant and period, with its date-to-period mapping, column renames and hidden columns."""

    name: str
    table_name: str
    period_of: Callable[[str], Column]
    names: Mapping[str, str]
    hidden: tuple[str, ...] = ()

    def table(self, lake: Lakehouse) -> MergedTable:
        hidden_columns = ("group_key", *_AGGREGATE_SPEC.value_counts, *self.hidden)
        return MergedTable(
            lake,
            self.table_name,
            ("group_key",),
            MONTH_PARTITION_COLUMNS,
            hidden_columns,
        )

    def to_table(self, groups: DataFrame) -> DataFrame:
        columns = [
            *warehouse.summary_columns("period"),
            "changed_at",
            *_AGGREGATE_SPEC.value_counts,
            "group_key",
            *MONTH_PARTITION_COLUMNS,
        ]
        tombstone_columns = ["deleted"] if "deleted" in groups.columns else []
        return groups.select(*columns, *tombstone_columns).withColumnsRenamed(
            dict(self.names)
        )

    def from_table(self, df: DataFrame) -> DataFrame:
        canonical_names = {
            table_column: name for name, table_column in self.names.items()
        }
        return df.withColumnsRenamed(canonical_names).withColumn(
            "grain", F.lit(self.name)
        )


_DAY_GRAIN = _Grain(
    "day",
    warehouse.SUMMARY_DAILY,
    F.col,
    {"period": "activity_date", "changed_at": "created_at"},
)
_MONTH_GRAIN = _Grain(
    "month",
    warehouse.SUMMARY_MONTHLY,
    month_start,
    {"period": "activity_month", "changed_at": "last_updated"},
)
# The dimension keeps a hidden transaction count per merchant to detect when the last transaction is removed.
_MERCHANT_GRAIN = _Grain(
    "merchant",
    gold.DIM_MERCHANT,
    lambda _: F.lit(None).cast("date"),
    {},
    (
        "period",
        *_METRIC_COLUMNS,
        *warehouse.RATIO_COLUMNS,
        "changed_at",
        *MONTH_PARTITION_COLUMNS,
    ),
)
_GRAINS = (_DAY_GRAIN, _MONTH_GRAIN, _MERCHANT_GRAIN)


@dataclass(frozen=True)
class _RefreshProgress:
    """Checkpoint of the layers after a run: the last applied silver `merge_no`, the feed's date window and row counts.

    While the run has pending upserts, `since` holds the previous merge number and window.
    """

    run_no: int
    run_time: str
    merge_no: int
    window: list[str]
    sizes: dict[str, int]
    since: tuple[int, list[str]] | None = None


def tables(lake: Lakehouse) -> list[MergedTable]:
    """Return the five tables maintained by this module."""
    return [
        _fact_table(lake),
        *(grain.table(lake) for grain in _GRAINS),
        _feed_table(lake),
    ]


def change_log(lake: Lakehouse) -> Journal:
    """Return the journal for `CHANGE_LOG_TABLE`, which has one entry per refresh."""
    return Journal(lake, CHANGE_LOG_TABLE, "run_no")


def rebuild(
    lake: Lakehouse,
    area: Area,
    merchants: DataFrame,
    run_time: dt.datetime | None,
    log: RunLog,
    feed_start: dt.date = warehouse.FEED_START,
) -> dict[str, int]:
    """Rebuild all layers from an area's silver transactions, and return the row counts of silver and the summaries.

    Nothing is published unless the transaction counts of the fact table and both summaries match.
    The counts are collected during the writes. The fact table shares its key and month partitions with
    silver, as the feed does with the daily summary, so both are written from those files without a shuffle.
    """
    run_time, merge_no = run_timestamp(run_time), merges.enable_change_tracking(
        lake, area
    )
    transactions = silver.table(lake, area)
    publish_tasks = []
    size = transactions.size()

    def stage_table(
        stage_name: str,
        table: MergedTable,
        df: DataFrame,
        transform: Transform = unchanged,
        **write_options,
    ) -> tuple[StagedWrite, WriteMetrics]:
        count = (
            F.col("transaction_count")
            if "transaction_count" in df.columns
            else F.lit(1)
        )
        with log.stage(stage_name) as stage:
            table.ensure(transform(df).schema)
            metrics = WriteMetrics(rows=F.count("*"), transactions=F.sum(count))
            staged = table.draft_whole(
                df,
                lambda partitioned_df: metrics(transform(partitioned_df)),
                **write_options,
            )
            stage.row_count = metrics["rows"]
        publish_tasks.append(partial(table.publish, staged))
        return staged, metrics

    def stage_summary(
        stage_name: str, grain: _Grain, aggregates: DataFrame, size: int | None = None
    ) -> tuple[StagedWrite, WriteMetrics]:
        def to_table_schema(groups: DataFrame) -> DataFrame:
            return grain.to_table(groups.withColumn("changed_at", F.lit(run_time)))

        return stage_table(
            stage_name,
            grain.table(lake),
            _with_group_key_and_month(aggregates),
            to_table_schema,
            size=size,
        )

    def roll_up(
        stage_name: str, grain: _Grain, source_df: DataFrame
    ) -> tuple[StagedWrite, WriteMetrics]:
        group_columns = [
            "merchant_id",
            *ENTITY.texts,
            grain.period_of("period").alias("period"),
        ]
        return stage_summary(
            stage_name, grain, _AGGREGATE_SPEC.regrouped(source_df, group_columns)
        )

    def stage_rollups(daily_df: DataFrame) -> WriteMetrics:
        staged_monthly, monthly_metrics = roll_up(
            "monthly_summary", _MONTH_GRAIN, _DAY_GRAIN.from_table(daily_df)
        )
        roll_up(
            "dimension",
            _MERCHANT_GRAIN,
            staged_monthly.rows.filter(F.col("merchant_id").isNotNull()),
        )
        return monthly_metrics

    def stage_aggregates_and_feed() -> list[WriteMetrics]:
        aggregates = _AGGREGATE_SPEC.of(
            transactions.state(),
            ["merchant_id", F.col("activity_date").alias("period")],
        )
        staged_daily, daily_metrics = stage_summary(
            "daily_summary",
            _DAY_GRAIN,
            join_dimension(aggregates, merchants, "merchant_id"),
            size,
        )
        feed_df = _build_feed_rows(staged_daily.rows, feed_start, run_time.date())
        monthly_metrics, _ = run_concurrently(
            lake.spark,
            partial(stage_rollups, staged_daily.rows),
            partial(
                stage_table, "report_feed", _feed_table(lake), feed_df, rebalance=False
            ),
        )
        return [daily_metrics, monthly_metrics]

    fact_df = with_year_month(gold.fact_transactions(transactions.state()))
    stage_fact = partial(
        stage_table,
        "fact",
        _fact_table(lake),
        fact_df,
        size=size,
        rebalance=not transactions.is_folded(),
    )
    (daily_metrics, monthly_metrics), (_, fact_metrics) = run_concurrently(
        lake.spark, stage_aggregates_and_feed, stage_fact
    )
    with log.stage("publish"):
        check_count(
            "transactions in the daily summary",
            daily_metrics["transactions"],
            fact_metrics["rows"],
        )
        check_count(
            "transactions in the monthly summary",
            monthly_metrics["transactions"],
            fact_metrics["rows"],
        )
        lake.set_bookmark(area.silver_table, _PROGRESS_BOOKMARK, "")
        run_concurrently(lake.spark, *publish_tasks)
    row_counts = {
        "silver_rows": fact_metrics["rows"],
        "daily_rows": daily_metrics["rows"],
        "monthly_rows": monthly_metrics["rows"],
    }
    window = [str(feed_start), str(run_time.date())]
    _finish_refresh(
        lake,
        area,
        _RefreshProgress(
            change_log(lake).last_number(),
            run_time.isoformat(),
            merge_no,
            window,
            row_counts,
        ),
    )
    return row_counts


def refresh(
    lake: Lakehouse,
    area: Area,
    merchants: DataFrame,
    run_time: dt.datetime | None,
    log: RunLog,
    feed_start: dt.date = warehouse.FEED_START,
) -> None:
    """Propagate silver changes, merchant attribute updates and changes to the feed window through all layers.

    An interrupted refresh is completed first. Layers that don't exist yet, or that have missed a
    merge, are rebuilt instead. Rebuilds are not recorded in the change log.
    """
    run_time = run_timestamp(run_time)
    window = [str(feed_start), str(run_time.date())]
    with log.stage("summaries") as stage:
        progress, merge_no = (
            _load_progress(lake, area),
            silver.table(lake, area).last_merge(),
        )
        if resumed := bool(progress and progress.since):
            progress = _upsert_layers(lake, area, progress)
        changes_df = progress and merges.signed_changes(
            lake, area, progress.merge_no, merge_no
        )
        if changes_df is None:
            stage.counts.update(
                rebuild(lake, area, merchants, run_time, log, feed_start)
            )
            stage.row_count, stage.note = (
                stage.counts["daily_rows"] + stage.counts["monthly_rows"],
                "rebuilt",
            )
            return
        staged, change_metrics = _draft_changes(
            lake, progress.run_no + 1, changes_df, merchants, run_time
        )
        row_counts = {
            name: count + change_metrics[name] for name, count in progress.sizes.items()
        }
        stage.counts.update(row_counts)
        stage.row_count = change_metrics["rows"]
        if (
            resumed
            and not change_metrics["rows"]
            and (merge_no, window) == (progress.merge_no, progress.window)
        ):
            return
        change_log(lake).publish(progress.run_no + 1, staged)
        stage.save()
        pending_run = _RefreshProgress(
            progress.run_no + 1,
            run_time.isoformat(),
            merge_no,
            window,
            row_counts,
            (progress.merge_no, progress.window),
        )
        _save_progress(lake, area, pending_run)
        _upsert_layers(lake, area, pending_run)


def change_feed(lake: Lakehouse, area: Area = TRANSACTION, after: int = 0) -> DataFrame:
    """Return the `day` and `month` summary rows changed by each refresh, identified by `run_no`.

    `change_type` is `insert`, `delete`, `update` (a count or total changed) or `relabel` (only merchant
    attributes changed). Each row holds its state after the run, or before it if the row was deleted.
    A run appears only once it is committed and a restart can no longer alter it. Pass the last consumed
    run as `after` to read later runs without scanning earlier ones.
    """
    value_columns = (*ENTITY.texts, *_METRIC_COLUMNS)
    changes_df = (
        change_log(lake)
        .read(after)
        .filter(
            (F.col("grain") != _MERCHANT_GRAIN.name) & F.col("change_type").isNotNull()
        )
    )
    if progress := _load_progress(lake, area):
        changes_df = changes_df.filter(F.col("run_no") <= progress.run_no)
    last_state = {
        name: F.when(F.col("deleted"), F.col("before")[name]).otherwise(F.col(name))
        for name in value_columns
    }
    run_no = F.col("run_no").cast("int")
    return changes_df.withColumns(last_state).select(
        run_no,
        *_GROUP_COLUMNS,
        "change_type",
        *value_columns,
        *warehouse.payment_ratios(),
    )


def feed_window(lake: Lakehouse, area: Area) -> tuple[dt.date, dt.date]:
    """Return the feed's start date and exclusive end date. Raises unless the layers reflect the latest silver merge."""
    progress = _load_progress(lake, area)
    if (
        not progress
        or progress.since
        or progress.merge_no != silver.table(lake, area).last_merge()
    ):
        raise RuntimeError(
            f"The layers are behind {area.silver_table}; refresh them first."
        )
    start, end = map(dt.date.fromisoformat, progress.window)
    return start, end


def _draft_changes(
    lake: Lakehouse,
    run_no: int,
    changes_df: DataFrame,
    merchants: DataFrame,
    run_time: dt.datetime,
) -> tuple[StagedWrite, WriteMetrics]:
    """Stage the new state of every changed group at all grains, and collect the tables' row count deltas."""
    grain = F.col("grain")
    count = F.col("transaction_count")
    before = F.col("before")
    net_metrics = WriteMetrics(
        transactions=F.sum(F.when(grain == _DAY_GRAIN.name, count)),
        months=F.collect_set("year_month"),
    )
    merchant_metrics = WriteMetrics(merchants=F.count("*"))
    row_delta = before.isNull().cast("int") - F.col("deleted").cast("int")
    transaction_delta = count - F.coalesce(before["transaction_count"], F.lit(0))
    change_metrics = WriteMetrics(
        rows=F.count("*"),
        overdrawn=F.count_if(count < 0),
        daily_rows=F.sum(F.when(grain == _DAY_GRAIN.name, row_delta)),
        monthly_rows=F.sum(F.when(grain == _MONTH_GRAIN.name, row_delta)),
        silver_rows=F.sum(F.when(grain == _DAY_GRAIN.name, transaction_delta)),
        in_months=F.sum(F.when(grain == _MONTH_GRAIN.name, transaction_delta)),
    )
    with ExitStack() as stack:
        contexts = map(
            materialized,
            (
                net_metrics(_aggregate_net_changes(changes_df)),
                merchant_metrics(_find_changed_merchants(lake, merchants)),
            ),
        )
        net_changes, changed_merchants = run_concurrently(
            lake.spark, *[partial(stack.enter_context, context) for context in contexts]
        )
        affected_groups = _read_affected_groups(
            lake,
            net_changes,
            net_metrics["months"] or [],
            changed_merchants if merchant_metrics["merchants"] else None,
        )
        groups = _AGGREGATE_SPEC.applied(
            affected_groups, net_changes, ("merchant_id", "grain", "period")
        )
        groups = join_dimension(groups, merchants, "merchant_id")
        staged = change_log(lake).draft(
            run_no, _to_change_log_entries(groups, run_time), change_metrics
        )
    check_count(
        "groups that lose more transactions than they have",
        change_metrics["overdrawn"],
        0,
    )
    check_count(
        "more transactions in the daily summary",
        change_metrics["silver_rows"],
        net_metrics["transactions"],
    )
    check_count(
        "more transactions in the monthly summary",
        change_metrics["in_months"],
        net_metrics["transactions"],
    )
    return staged, change_metrics


def _aggregate_net_changes(changes_df: DataFrame) -> DataFrame:
    """Net changes by day before rolling up, so even the largest merchant yields one row per day. Daily rows shuffle once."""
    daily_df = _AGGREGATE_SPEC.of(changes_df, gold.MERCHANT_DAY)
    day_columns, *rollup_columns = [
        (F.lit(g.name).alias("grain"), g.period_of("activity_date").alias("period"))
        for g in _GRAINS
    ]
    exploded_df = daily_df.select(
        "*", F.inline(F.array(*[F.struct(*columns) for columns in rollup_columns]))
    )
    is_valid_group = (F.col("grain") != _MERCHANT_GRAIN.name) | F.col(
        "merchant_id"
    ).isNotNull()
    rollup_df = _AGGREGATE_SPEC.regrouped(
        exploded_df.filter(is_valid_group), _GROUP_COLUMNS
    )
    return _with_group_key_and_month(
        _AGGREGATE_SPEC.changed(
            rollup_df.unionByName(
                daily_df.select("*", *day_columns).drop("activity_date")
            )
        )
    )


def _find_changed_merchants(lake: Lakehouse, merchants: DataFrame) -> DataFrame:
    """Return the IDs of merchants whose attributes differ from those in the merchant dimension."""
    existing_df = (
        _MERCHANT_GRAIN.table(lake)
        .read()
        .select("merchant_id", F.struct(*ENTITY.texts).alias("shown"))
    )
    joined_df = join_dimension(existing_df, merchants, "merchant_id")
    return joined_df.filter(F.col("shown") != F.struct(*ENTITY.texts)).select(
        "merchant_id"
    )


def _read_affected_groups(
    lake: Lakehouse,
    net_changes: DataFrame,
    months: list[str],
    changed_merchants: DataFrame | None,
) -> DataFrame:
    """Read the stored rows of groups with net changes, plus all rows of `changed_merchants`."""
    affected_dfs = []
    for grain in _GRAINS:
        table = grain.table(lake)
        keys = net_changes.filter(F.col("grain") == grain.name).select("group_key")
        affected_dfs.append(
            grain.from_table(
                table.matching(keys).filter(F.col("year_month").isin(months))
            )
        )
        if changed_merchants is not None:
            unmatched_df = table.state().join(keys, "group_key", "left_anti")
            affected_dfs.append(
                grain.from_table(
                    unmatched_df.join(changed_merchants, "merchant_id", "left_semi")
                )
            )
    return reduce(DataFrame.unionByName, affected_dfs).select(
        *_GROUP_COLUMNS, *ENTITY.texts, *_METRIC_COLUMNS, *_AGGREGATE_SPEC.value_counts
    )


def _to_change_log_entries(groups: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Convert groups to change log entries. `change_type` is null if only the hidden value counts changed."""
    before = F.col("before")

    def get_previous_values(columns: tuple[str, ...]) -> Column:
        return F.struct(*[before[name].alias(name) for name in columns])

    change_type = (
        F.when(before.isNull(), "insert")
        .when(F.col("deleted"), "delete")
        .when(
            F.struct(*_METRIC_COLUMNS) != get_previous_values(_METRIC_COLUMNS), "update"
        )
        .when(F.struct(*ENTITY.texts) != get_previous_values(ENTITY.texts), "relabel")
    )
    before_image = F.when(
        before.isNotNull(), get_previous_values((*ENTITY.texts, *_METRIC_COLUMNS))
    )
    return groups.withColumns(
        {
            "change_type": change_type,
            "changed_at": F.lit(run_time),
            "before": before_image,
        }
    )


def _upsert_layers(
    lake: Lakehouse, area: Area, run: _RefreshProgress
) -> _RefreshProgress:
    """Upsert a logged run's changes into every layer."""
    previous_merge_no, previous_window = run.since
    changes_df = change_log(lake).read(run.run_no - 1, run.run_no)

    def get_grain_changes(grain: _Grain) -> DataFrame:
        return grain.to_table(
            _with_group_key_and_month(changes_df.filter(F.col("grain") == grain.name))
        )

    def upsert(table: MergedTable, df: DataFrame) -> None:
        metrics = WriteMetrics(rows=F.count("*"))
        staged = table.draft(df, last_step=metrics, check_key=False)
        if metrics["rows"]:
            table.publish(staged, settle=True)

    def upsert_daily_and_feed() -> None:
        upsert(_DAY_GRAIN.table(lake), get_grain_changes(_DAY_GRAIN))
        upsert(
            _feed_table(lake),
            _compute_feed_changes(
                lake, get_grain_changes(_DAY_GRAIN), previous_window, run
            ),
        )

    upserts_df = merges.signed_changes(
        lake, area, previous_merge_no, run.merge_no
    ).filter(F.col("sign") > 0)
    if run.merge_no > previous_merge_no + 1:
        upserts_df = latest_per_key(upserts_df, [area.key], ["merge_no"])
    fact_df = with_year_month(gold.fact_transactions(upserts_df))
    rollup_tasks = [
        partial(upsert, grain.table(lake), get_grain_changes(grain))
        for grain in (_MONTH_GRAIN, _MERCHANT_GRAIN)
    ]
    run_concurrently(
        lake.spark,
        upsert_daily_and_feed,
        partial(upsert, _fact_table(lake), fact_df),
        *rollup_tasks,
    )
    return _finish_refresh(lake, area, replace(run, since=None))


def _compute_feed_changes(
    lake: Lakehouse,
    daily_changes: DataFrame,
    previous_window: list[str],
    run: _RefreshProgress,
) -> DataFrame:
    """Return changes for days that stay in the window, all rows for days entering it, and deletes for days leaving it."""
    (old_start, old_end), (start, end) = (
        map(dt.date.fromisoformat, bounds) for bounds in (previous_window, run.window)
    )
    run_time = F.lit(dt.datetime.fromisoformat(run.run_time))
    inserts_df = (
        _DAY_GRAIN.table(lake)
        .state()
        .withColumns({"created_at": run_time, "deleted": F.lit(False)})
    )
    deletes_df = _feed_table(lake).state().withColumn("deleted", F.lit(True))
    boundary_ranges = [
        (inserts_df, start, min(end, old_start)),
        (inserts_df, max(start, old_start, old_end), end),
        (deletes_df, old_start, min(old_end, start)),
        (deletes_df, max(old_start, start, end), old_end),
    ]
    overlap_df = _build_feed_rows(
        daily_changes, max(start, old_start), min(end, old_end)
    )
    return reduce(
        DataFrame.unionByName,
        [_build_feed_rows(*span) for span in boundary_ranges if span[1] < span[2]],
        overlap_df,
    )


def _build_feed_rows(daily_df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    passthrough_columns = [
        name for name in ("group_key", "deleted") if name in daily_df.columns
    ]
    return warehouse.report_feed(daily_df, start, end, passthrough_columns)


def _with_group_key_and_month(groups: DataFrame) -> DataFrame:
    return with_year_month(
        groups.withColumn("group_key", group_key("merchant_id", "period")), "period"
    )


def _fact_table(lake: Lakehouse) -> MergedTable:
    return MergedTable(
        lake, gold.FACT_TRANSACTIONS, ("transaction_id",), MONTH_PARTITION_COLUMNS
    )


def _feed_table(lake: Lakehouse) -> MergedTable:
    return MergedTable(
        lake,
        warehouse.REPORT_FEED,
        ("group_key",),
        MONTH_PARTITION_COLUMNS,
        ("group_key",),
    )


def _load_progress(lake: Lakehouse, area: Area) -> _RefreshProgress | None:
    progress_json = lake.bookmark(area.silver_table, _PROGRESS_BOOKMARK)
    return _RefreshProgress(**json.loads(progress_json)) if progress_json else None


def _save_progress(lake: Lakehouse, area: Area, progress: _RefreshProgress) -> None:
    lake.set_bookmark(
        area.silver_table, _PROGRESS_BOOKMARK, json.dumps(asdict(progress))
    )


def _finish_refresh(
    lake: Lakehouse, area: Area, progress: _RefreshProgress
) -> _RefreshProgress:
    _save_progress(lake, area, progress)
    merges.purge_consumed_changes(lake, area, progress.merge_no)
    return progress
