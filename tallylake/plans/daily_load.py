"""Scheduled incremental load: merge new raw rows and propagate only their changes to the downstream layers.

Bookmarks on the silver table make the load resumable. They record the last merged bronze load or, for an
externally populated raw table, `merged_before`: the exclusive high-water mark of merged ingestion times.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.areas import ENTITY, MERCHANT_FEE, TRANSACTION
from tallylake.functions.dates import run_timestamp, utc_date
from tallylake.ingest import bronze
from tallylake.operations.run_log import RunLog
from tallylake.payments import silver, warehouse
from tallylake.plans import layers
from tallylake.plans.merges import merging
from tallylake.plans.refinement import refine
from tallylake.quality.records import get_failed_checks
from tallylake.session import WriteMetrics, run_concurrently
from tallylake.sources.lakehouse import Lakehouse

FINDINGS_TABLE = "quality.transaction_findings"

_SILVER_TABLE = TRANSACTION.silver_table
_MERGED_BEFORE_BOOKMARK = "merged_before"


def run_daily_load(
    lake: Lakehouse,
    raw: DataFrame,
    merchants: DataFrame,
    cutoff: dt.datetime | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Merge unprocessed raw transactions, limited to those ingested before `cutoff` if it is given.

    Then refresh the downstream layers, catching up on any interrupted run, and return the monthly
    summary. Raw rows must not be appended with an ingestion time earlier than the high-water mark.
    """
    with RunLog(lake, "daily_load", cutoff) as log:
        merge_new_rows(lake, raw, cutoff, log)
        layers.refresh(lake, TRANSACTION, merchants, run_time, log)
    return lake.read(warehouse.SUMMARY_MONTHLY)


def load_new_files(
    lake: Lakehouse,
    files: DataFrame,
    run_time: dt.datetime | None = None,
    feed_start: dt.date = warehouse.FEED_START,
) -> DataFrame:
    """Run the incremental load for all areas on files from `read_landing`, and return the report feed.

    Every new file is merged, regardless of the run time. Unlike the full refresh, this writes only
    the changed rows of the fact table, the summaries and the feed.
    """
    run_time = run_timestamp(run_time)
    with RunLog(lake, "daily_load") as log:
        with log.stage("bronze") as stage:
            stage.row_count = bronze.append_exports(lake, files, run_time)
        with log.stage("merge") as stage:
            other_area_tasks = [
                partial(refine, lake, area) for area in (MERCHANT_FEE, ENTITY)
            ]
            transaction_task = partial(
                refine,
                lake,
                TRANSACTION,
                stage,
                review=partial(_write_quality_findings, lake),
            )
            run_concurrently(lake.spark, transaction_task, *other_area_tasks)
        layers.refresh(
            lake,
            TRANSACTION,
            silver.entities_to_merchants(silver.read(lake, ENTITY)),
            run_time,
            log,
            feed_start,
        )
    return warehouse.read_report_feed(lake)


def merge_new_rows(
    lake: Lakehouse, raw: DataFrame, cutoff: dt.datetime | None, log: RunLog
) -> None:
    """Merge new raw rows into silver. Rows that fail a quality check are logged in `FINDINGS_TABLE` but still merged."""
    silver.ensure_table(lake, TRANSACTION)
    with log.stage("check") as stage:
        bookmark = lake.bookmark(_SILVER_TABLE, _MERGED_BEFORE_BOOKMARK)
        if bookmark:
            start_ts = F.timestamp_micros(F.lit(int(bookmark)))
            raw = raw.filter(F.col("ingestion_ts") >= start_ts)
            if "ingestion_date" in raw.columns:
                raw = raw.filter(F.col("ingestion_date") >= utc_date(start_ts))
        if cutoff:
            raw = raw.filter(F.col("ingestion_ts") < run_timestamp(cutoff))
        batch_stats = raw.select(
            F.count("*"),
            F.count_if(F.col("id").isNull()),
            F.unix_micros(F.max("ingestion_ts")),
        )
        stage.row_count, null_key_count, max_ingestion_micros = batch_stats.first()
        stage.counts.update(raw_rows=stage.row_count, null_key_rows=null_key_count)
        if not stage.row_count:
            return
        raw = raw.filter(
            F.col("ingestion_ts") <= F.timestamp_micros(F.lit(max_ingestion_micros))
        )
        stage.note = f"{_write_quality_findings(lake, raw, int(bookmark or 0))} rows fail a check"
    with log.stage("merge") as stage:
        metrics = WriteMetrics(keys=F.count("*"))
        with merging(
            lake,
            TRANSACTION,
            silver.current_records(raw, TRANSACTION),
            last_step=metrics,
        ) as get_merge_metrics:
            stage.row_count, inserted = metrics["keys"], get_merge_metrics().inserted
            stage.counts.update(inserted=inserted, updated=metrics["keys"] - inserted)
            stage.save()
        lake.set_bookmark(
            _SILVER_TABLE, _MERGED_BEFORE_BOOKMARK, max_ingestion_micros + 1
        )


def _write_quality_findings(lake: Lakehouse, raw: DataFrame, taken_from: int) -> int:
    """Write the rows that fail a quality check, tagged with the run's starting bookmark, and return their count."""
    # The generator prevents predicate pushdown from copying the checks into the filter, where each would reparse the record.
    findings = raw.select(
        "record_id",
        "id",
        "source_file",
        F.explode_outer(F.array(get_failed_checks())).alias("reasons"),
    )
    metrics = WriteMetrics(rows=F.count("*"))
    lake.append(
        FINDINGS_TABLE,
        metrics(findings.filter(F.size("reasons") > 0)),
        taken_from=taken_from,
    )
    return metrics["rows"]
