"""Stream files from a landing directory into bronze and all three silver tables, and report load metrics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.areas import AREA_NAMES, AREAS, ENTITY, TRANSACTION, Area
from tallylake.functions.dates import run_timestamp
from tallylake.functions.money import TOTAL
from tallylake.ingest import bronze
from tallylake.ingest.compaction import compact_past_days
from tallylake.operations.run_log import RunLog
from tallylake.payments import silver
from tallylake.plans import layers
from tallylake.plans.refinement import merged_load, rank_by_file, refine
from tallylake.session import materialized, run_concurrently
from tallylake.sources.file_versions import stream_file_versions
from tallylake.sources.lakehouse import Lakehouse
from tallylake.streaming.runner import start

JOB_NAME = "folder_stream"

_FILE_COUNT_METRICS = ("new_files", "overwritten_files", "skipped_files")
_ROW_COUNT_METRICS = ("raw_rows", "inserted", "updated")


def watch_landing(
    lake: Lakehouse,
    landing_root: str,
    checkpoint: str,
    every: str = "1 minute",
    envelopes: bool = False,
    label: str | None = None,
    reports: bool = False,
) -> StreamingQuery:
    """Poll a landing directory at the `every` interval and load each file version once into bronze and silver.

    Overwriting a file upserts its records and deletes none. Record precedence follows `rank_by_file`,
    so results don't depend on batch boundaries. Files whose names start with a dot or an underscore
    are loaded too, and files outside the load directories are skipped by name. With `envelopes`, files
    are read as stored uploads. With `reports`, each batch also refreshes the summaries and the report
    feed. Once a day has ended, its small bronze loads are compacted into one.

    Each batch attempt is logged as a run under `label`. Metrics are saved before the merge they
    describe, and a restart first completes any merges left pending when the job was killed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with RunLog(lake, JOB_NAME, label=label) as log:
            with log.stage("bronze") as stage, materialized(
                batch_df, lake.spark
            ) as files:
                stage.row_count = bronze.append_exports(
                    lake, files, envelopes=envelopes, report_skipped=True
                )
            last_merged_ids = {area: merged_load(lake, area) for area in AREAS}
            for load_id in range(
                min(last_merged_ids.values()) + 1, bronze.get_last_load_id(lake) + 1
            ):
                merge_area = partial(
                    _merge_load, lake, log, load_id, _get_file_counts(lake, load_id)
                )
                run_concurrently(
                    lake.spark,
                    *[
                        partial(merge_area, area)
                        for area in AREAS
                        if last_merged_ids[area] < load_id
                    ],
                )
            if reports:
                layers.refresh(
                    lake,
                    TRANSACTION,
                    silver.entities_to_merchants(silver.read(lake, ENTITY)),
                    None,
                    log,
                )
            compact_past_days(lake, run_timestamp().date())

    with RunLog(lake, f"{JOB_NAME}_start", label=label):
        setup_tasks = [
            partial(bronze.ensure_tables, lake),
            *[partial(rank_by_file, lake, area) for area in AREAS],
        ]
        run_concurrently(lake.spark, *setup_tasks)
        file_versions = stream_file_versions(lake.spark, landing_root)
    return start(file_versions, process_batch, checkpoint, every)


def load_available_files(
    lake: Lakehouse, landing_root: str, checkpoint: str, **options
) -> None:
    """Run `watch_landing` with `options` until all available files are loaded."""
    query = watch_landing(lake, landing_root, checkpoint, "0 seconds", **options)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def build_load_report(log_df: DataFrame) -> DataFrame:
    """Report files and rows loaded per `label` and `area`, with the resulting silver row count and total.

    Only the run log is read. A load's metrics come from the first attempt that reached its merge,
    because a retry finds its keys already merged. `batches` and `duration_s` include killed attempts,
    the latter only as far as it was saved. `duration_s` covers the area's merges plus the bronze loads
    shared by all areas. `amount_total` sums the area's main amount and is null until that has a value.
    """
    stage = F.col("stage")
    is_merge = F.map_contains_key("counts", "inserted")
    first_runs = (
        log_df.filter(F.col("job") == f"{JOB_NAME}_start")
        .groupBy("label")
        .agg(F.min("run_id").alias("first_run"))
    )
    label_areas = first_runs.withColumn("area", F.explode(F.lit(list(AREA_NAMES))))
    batch_stages = log_df.filter(
        (F.col("job") == JOB_NAME) & stage.isin("run", "bronze", *AREA_NAMES)
    )
    stage_areas = F.when(stage.isin(*AREA_NAMES), F.array(stage)).otherwise(
        F.lit(list(AREA_NAMES))
    )
    batch_metrics = batch_stages.select(
        "label",
        F.explode(stage_areas).alias("area"),
        (stage == "run").cast("bigint").alias("batches"),
        F.when(stage != "run", F.col("duration_s")).alias("duration_s"),
    )
    first_attempt = F.min_by(F.struct("label", "counts", "amount"), "run_id").alias(
        "first"
    )
    loads = (
        batch_stages.filter(is_merge)
        .groupBy(stage.alias("area"), F.col("counts")["load_id"])
        .agg(first_attempt)
    )
    count_names = (*_FILE_COUNT_METRICS, *_ROW_COUNT_METRICS, "amounts")
    load_metrics = loads.select(
        "area",
        "first.label",
        "first.amount",
        *[F.col("first.counts")[n].alias(n) for n in count_names],
    )
    all_metrics = label_areas.unionByName(
        batch_metrics, allowMissingColumns=True
    ).unionByName(load_metrics, allowMissingColumns=True)
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*count_names, "amount", "batches", "duration_s")
    ]
    report = all_metrics.groupBy("label", "area").agg(
        F.min("first_run").alias("first_run"), *sum_exprs
    )

    def running_total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("area").orderBy("first_run"))

    amount_total = (
        F.when(running_total("amounts") > 0, running_total("amount"))
        .cast(TOTAL)
        .alias("amount_total")
    )
    silver_totals = [running_total("inserted").alias("silver_rows"), amount_total]
    return report.select(
        "label",
        "area",
        *_FILE_COUNT_METRICS,
        *_ROW_COUNT_METRICS,
        *silver_totals,
        "batches",
        "duration_s",
    )


def _merge_load(
    lake: Lakehouse, log: RunLog, load_id: int, files: Mapping[str, dict], area: Area
) -> None:
    with log.stage(area.name) as stage:
        stage.counts.update(
            files.get(area.name, dict.fromkeys(_FILE_COUNT_METRICS, 0)), load_id=load_id
        )
        refine(lake, area, stage, through=load_id)


def _get_file_counts(lake: Lakehouse, load_id: int) -> dict[str, dict]:
    """Return a load's `_FILE_COUNT_METRICS` by area. Skipped files are attributed to an area by directory."""
    files = bronze.read(lake, bronze.LOADED_FILES_TABLE)
    current_files = files.filter(bronze.in_load_range(load_id - 1, load_id)).select(
        "source_file", "source_area"
    )
    previous_files = files.filter(F.col("load_id") < load_id).join(
        current_files, "source_file", "left_semi"
    )
    flagged_files = current_files.join(
        previous_files.select("source_file", F.lit(True).alias("known")).distinct(),
        "source_file",
        "left",
    )
    area = F.get(F.split("source_file", "/"), 1)
    is_loadable = F.col("source_area").isNotNull()
    is_known = F.col("known")
    count_exprs = map(
        F.count_if,
        (is_loadable & is_known.isNull(), is_loadable & is_known, ~is_loadable),
    )
    area_counts = (
        flagged_files.filter(area.isin(*AREA_NAMES))
        .groupBy(area)
        .agg(*count_exprs)
        .collect()
    )
    return {
        area_name: dict(zip(_FILE_COUNT_METRICS, counts))
        for area_name, *counts in area_counts
    }
