"""Export a table's full history as JSON files in the format the loader expects for an initial load."""

import datetime as dt
import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION, Area
from tallylake.functions.dates import run_timestamp
from tallylake.ingest.exports import (
    file_records,
    filter_loadable_files,
    with_raw_fields,
)
from tallylake.payments.silver import typed_columns
from tallylake.quality.counts import check_count
from tallylake.session import materialize, run_concurrently
from tallylake.sources import folders, storage
from tallylake.sources.landing import read_landing


def export_history(
    df: DataFrame,
    landing_root: str,
    run_time: dt.datetime | None = None,
    records_per_file: int = 10_000,
    area: Area = TRANSACTION,
) -> DataFrame:
    """Write typed rows to `initial/<area>/<run time>-<number>.json`, then read them back and return them.

    Each returned row includes its `source_file` and that file's record count, `file_records`. Tasks
    write files to a hidden staging directory and rename them only once complete. Rows are assigned to
    files deterministically by key, so a rerun with the same rows and run time adds only the missing files.
    """
    spark = df.sparkSession
    timestamp = f"{run_timestamp(run_time):%Y%m%dT%H%M%S}"
    row_count = df.count()
    root = folders.qualify_path(spark, landing_root)
    staging = f"{root}/_export-{uuid.uuid4().hex}"
    target = f"{root}/initial/{area.name}"
    texts = _build_export_files(df, area, row_count, records_per_file)
    texts = texts.select(
        F.format_string(f"{timestamp}-%d.json", "number").alias("name"), "content"
    )
    try:
        folders.create(spark, target)
        (
            _publish_in_tasks
            if storage.is_reachable(root)
            else _publish_via_spark_writer
        )(texts, staging, target)
    finally:
        folders.remove(spark, staging)

    files = filter_loadable_files(
        read_landing(spark, landing_root, f"{timestamp}-*.json"), [area.name]
    )
    records = with_raw_fields(
        file_records(files.filter(F.col("load_type") == "initial")), area
    )
    exported = materialize(records.select(*typed_columns(area), "source_file"))
    check_count("exported records", exported.count(), row_count)
    return exported.withColumn(
        "file_records", F.count("*").over(Window.partitionBy("source_file"))
    )


def _publish_in_tasks(texts: DataFrame, staging: str, target: str) -> None:
    folders.create(texts.sparkSession, staging)
    publish = partial(storage.publish_texts, staging=staging, target=target)
    lines = texts.withColumn("content", F.concat("content", F.lit("\n")))
    lines.mapInArrow(publish, "name string").write.format("noop").mode(
        "overwrite"
    ).save()


def _publish_via_spark_writer(texts: DataFrame, staging: str, target: str) -> None:
    """Publish files to a file system that only Spark can access. The driver then has to rename each file."""
    spark = texts.sparkSession

    def move_to_target(partition_dir: str) -> None:
        (part_file,) = (
            name
            for name in folders.children(spark, f"{staging}/{partition_dir}")
            if name.startswith("part-")
        )
        folders.move_if_absent(
            spark,
            f"{staging}/{partition_dir}/{part_file}",
            f"{target}/{partition_dir.removeprefix('name=')}",
        )

    texts.write.partitionBy("name").text(staging)
    partition_dirs = [
        name for name in folders.children(spark, staging) if name.startswith("name=")
    ]
    run_concurrently(
        spark,
        *[partial(move_to_target, partition_dir) for partition_dir in partition_dirs],
    )


def _build_export_files(
    df: DataFrame, area: Area, size: int, records_per_file: int
) -> DataFrame:
    """Return each file's `number` and `content`. Keys are hashed into buckets sized to rarely overflow one file."""
    num_buckets = max(1, math.ceil(size / (0.9 * records_per_file)))
    record = F.to_json(F.struct(F.col(area.key).alias(area.raw_key), *area.fields))
    bucketed = df.select(
        area.key,
        F.pmod(F.xxhash64(area.key), F.lit(num_buckets)).alias("bucket"),
        record.alias("record"),
    )
    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy(area.key)) - 1
    files = bucketed.withColumn(
        "overflow", F.floor(row_index / records_per_file)
    ).groupBy("bucket", "overflow")
    content = F.concat(
        F.lit("["), F.array_join(F.collect_list("record"), ","), F.lit("]")
    )
    file_number = F.col("bucket") + F.col("overflow") * num_buckets
    return files.agg(content.alias("content")).select(
        file_number.alias("number"), "content"
    )
