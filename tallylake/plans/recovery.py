"""Recovery drill: rebuild silver from the retained files and compare it with the current tables."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.areas import AREAS, Area
from tallylake.functions.dates import run_timestamp
from tallylake.functions.money import MONEY
from tallylake.ingest import bronze
from tallylake.operations import retention
from tallylake.payments import silver
from tallylake.plans.refinement import rank_by_file, refine
from tallylake.session import run_concurrently
from tallylake.sources.lakehouse import Lakehouse

RECOVERY_DRILL_TABLE = "operations.recovery_rehearsal"


def load_silver(
    lake: Lakehouse,
    files: DataFrame,
    run_time: dt.datetime | None = None,
    areas: Sequence[Area] = AREAS,
) -> None:
    """Append newly landed files to bronze and merge them into silver tables set up by `rank_by_file`."""

    def merge_area(area: Area) -> None:
        rank_by_file(lake, area)
        refine(lake, area)

    bronze.append_exports(lake, files, run_time)
    run_concurrently(lake.spark, *[partial(merge_area, area) for area in areas])


def run_recovery_drill(
    current_lake: Lakehouse,
    rebuilt_lake: Lakehouse,
    files: DataFrame,
    as_of: dt.datetime | None = None,
    policy: retention.Policy | None = None,
) -> DataFrame:
    """Bring `current` up to all files, fill the new lakehouse `rebuilt` from those that a policy leaves, and compare.

    The comparison is stored as `REHEARSAL` in `rebuilt`. It has a row per `area` and `record_key`,
    with the file and main amount of each build, and the `outcome`: `lost`, `changed` if any field
    differs, as when a correction expires before the record that it corrects, or else `recovered`.
    `from_archive` marks records whose file would first have to be fetched back. No file is changed.
    """
    if bronze.get_last_load_id(rebuilt_lake):
        raise ValueError(
            "A rehearsal needs a new lakehouse, or files that have expired since would still count."
        )
    as_of = run_timestamp(as_of)
    retained_df = retention.with_retention_action(files, F.lit(as_of), policy).filter(
        F.col("action") != "delete"
    )
    run_concurrently(
        current_lake.spark,
        partial(load_silver, current_lake, files, as_of),
        partial(load_silver, rebuilt_lake, retained_df, as_of),
    )
    comparison_df = reduce(
        DataFrame.union,
        [_compare_silver_records(current_lake, rebuilt_lake, area) for area in AREAS],
    )
    # Lost records have a null join key, so exclude them from the join to avoid skew.
    lost_df = comparison_df.filter(F.col("outcome") == "lost")
    matched_df = comparison_df.filter(F.col("outcome") != "lost")
    storage_tiers_df = retained_df.select(
        F.col("path").alias("rebuilt_file"),
        (F.col("action") == "archive").alias("from_archive"),
    )
    report_df = matched_df.join(storage_tiers_df, "rebuilt_file").unionByName(
        lost_df.withColumn("from_archive", F.lit(False))
    )
    return rebuilt_lake.replace(
        RECOVERY_DRILL_TABLE,
        report_df.select(
            *comparison_df.columns[:-2], "from_archive", *comparison_df.columns[-2:]
        ),
    )


def _compare_silver_records(
    current_lake: Lakehouse, rebuilt_lake: Lakehouse, area: Area
) -> DataFrame:
    def read_for_comparison(lake: Lakehouse, prefix: str) -> DataFrame:
        return silver.read(lake, area).select(
            F.col(area.key).alias("record_key"),
            F.col("source_file").alias(f"{prefix}_file"),
            (
                F.col(area.main_amount) if area.main_amount else F.lit(None).cast(MONEY)
            ).alias(f"{prefix}_amount"),
            F.struct(*area.fields).alias(prefix),
        )

    outcome = (
        F.when(F.col("rebuilt_file").isNull(), "lost")
        .when(F.col("current") != F.col("rebuilt"), "changed")
        .otherwise("recovered")
    )
    return (
        read_for_comparison(current_lake, "current")
        .join(read_for_comparison(rebuilt_lake, "rebuilt"), "record_key", "left")
        .select(
            F.lit(area.name).alias("area"),
            "record_key",
            outcome.alias("outcome"),
            *["current_file", "rebuilt_file", "current_amount", "rebuilt_amount"],
        )
    )
