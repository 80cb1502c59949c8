"""Full refresh: from JSON landing files through bronze, silver, gold and the warehouse to the report feed."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame

from tallylake.areas import AREAS, ENTITY, TRANSACTION
from tallylake.functions.dates import run_timestamp
from tallylake.ingest import bronze
from tallylake.operations.run_log import RunLog
from tallylake.payments import silver, warehouse
from tallylake.plans import layers
from tallylake.plans.refinement import refine
from tallylake.session import run_concurrently
from tallylake.sources.lakehouse import Lakehouse


def refresh_all(
    lake: Lakehouse,
    landing_root: str,
    run_time: dt.datetime | None = None,
    feed_start: dt.date = warehouse.FEED_START,
) -> DataFrame:
    """Run every stage, reconciling record counts between layers, and return the report feed.

    Bronze ingests only new files and silver only new loads; the downstream layers are rebuilt. Row counts
    are collected during each write, so neither the checks nor the run log need to rescan a table.
    """
    run_time = run_timestamp(run_time)
    with RunLog(lake, "full_refresh") as log:
        with log.stage("bronze") as stage:
            stage.row_count = bronze.load_landing(lake, landing_root, run_time)
        with log.stage("silver") as stage:
            *key_counts, _ = run_concurrently(
                lake.spark, *[partial(refine, lake, area) for area in AREAS], log.save
            )
            stage.row_count = sum(key_counts)
        merchants = silver.entities_to_merchants(silver.read(lake, ENTITY))
        rebuild = partial(
            layers.rebuild, lake, TRANSACTION, merchants, run_time, log, feed_start
        )
        run_concurrently(lake.spark, rebuild, log.save)
    return warehouse.read_report_feed(lake)
