"""Compaction of the small files produced by appends into fewer, larger files."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import translate
from tallylake.ingest import bronze
from tallylake.session import create_small_df
from tallylake.sources.lakehouse import Lakehouse, Partition, build_partition_filter

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files don't contain exactly the same rows as the originals."""


def compact(
    lake: Lakehouse,
    table: str,
    partition_by: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    source_df: DataFrame | None = None,
    forced_partitions: Collection[Partition] = (),
) -> DataFrame:
    """Compact the partitions that have more files than their size requires.

    Returns `files_before`, `files_after` and `rewritten` for every partition. New files replace the old
    ones only after row counts and checksums match, and one partition at a time, so readers always
    see a complete table. Large partitions are written with one task per output file. Pass `source_df`
    to compact the table with its rows reassigned to other partitions, and list the partitions that
    gain rows in `forced_partitions`, which are always rewritten.
    """
    source_df = lake.read(table) if source_df is None else source_df
    stats_before = _collect_partition_stats(source_df, partition_by)
    target_counts = {
        partition: math.ceil(row.bytes / target_file_bytes)
        for partition, row in stats_before.items()
    }
    target_counts = {
        partition: count
        for partition, count in target_counts.items()
        if count < stats_before[partition].files or partition in forced_partitions
    }
    stats_after = {}
    if target_counts:
        multi_file_counts = {
            "/".join(partition): count
            for partition, count in target_counts.items()
            if count > 1
        }
        num_files = (
            F.coalesce(
                translate(F.concat_ws("/", *partition_by), multi_file_counts), F.lit(1)
            )
            if multi_file_counts
            else F.lit(1)
        )
        file_index = F.pmod(
            F.xxhash64("_metadata.file_path", "_metadata.row_index"), num_files
        )
        rows = source_df.filter(
            build_partition_filter(partition_by, target_counts)
        ).withColumn("_file_no", file_index)
        repartitioned_df = rows.repartition(*partition_by, "_file_no").drop("_file_no")
        staged_write = lake.draft(
            table, repartitioned_df, partition_by, target_counts, rebalance=False
        )
        stats_after = _collect_partition_stats(staged_write.rows, partition_by)
        for partition in target_counts:
            if (
                partition not in stats_after
                or stats_after[partition].content != stats_before[partition].content
            ):
                raise CompactionMismatchError(
                    f"Partition {partition} of {table} would change; the table is left as it was."
                )
        lake.publish(staged_write)
    report_rows = [
        (
            *partition,
            row.files,
            stats_after.get(partition, row).files,
            partition in stats_after,
        )
        for partition, row in stats_before.items()
    ]
    return _build_report_df(source_df, partition_by, report_rows)


def compact_loads(
    lake: Lakehouse,
    table: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Merge each day's committed loads in a bronze table into the partition of that day's last load.

    Only the given `days` are compacted, if specified. Returns the same report as `compact`.
    """
    max_load_id = bronze.get_last_load_id(lake)
    loads = sorted(
        (day, int(load_id))
        for day, load_id in lake.partitions(table)
        if int(load_id) <= max_load_id
    )
    last_load_by_day = {
        day: load_id for day, load_id in loads if days is None or day in days
    }
    obsolete_partitions = [
        (day, str(load_id))
        for day, load_id in loads
        if load_id != last_load_by_day.get(day, load_id)
    ]
    ingestion_date = F.col("ingestion_date").cast("string")
    target_load_id = (
        translate(ingestion_date, last_load_by_day)
        if last_load_by_day
        else F.col("last_load_id")
    )
    source_df = bronze.read(lake, table).filter(
        (F.col("last_load_id") <= max_load_id)
        & ingestion_date.isin(list(last_load_by_day))
    )
    source_df = source_df.withColumn("last_load_id", target_load_id.cast("bigint"))
    target_partitions = {
        (day, str(last_load_by_day[day])) for day, _ in obsolete_partitions
    }
    report_df = compact(
        lake,
        table,
        bronze.PARTITION_COLUMNS,
        target_file_bytes,
        source_df,
        target_partitions,
    )
    lake.detach(table, bronze.PARTITION_COLUMNS, obsolete_partitions)
    return report_df


def compact_past_days(lake: Lakehouse, today: dt.date) -> None:
    """Compact days before `today` that still have multiple load partitions, in all bronze tables. Other days are not read."""
    for table in bronze.TABLES:
        loads_per_day = Counter(
            day for day, _ in lake.partitions(table) if day < today.isoformat()
        )
        if days := [day for day, count in loads_per_day.items() if count > 1]:
            compact_loads(lake, table, days=days)


def compact_raw_table(lake: Lakehouse, table: str, key: str) -> DataFrame:
    """Compact a bronze table, or any raw table partitioned by `ingestion_date`, and return per-day row and file counts."""
    is_partitioned_by_load = bronze.PARTITION_COLUMNS[-1] in lake.read(table).columns
    report_df = (
        compact_loads(lake, table)
        if is_partitioned_by_load
        else compact(lake, table, ["ingestion_date"])
    )
    grouped_by_day = lake.read(table).groupBy("ingestion_date")
    daily_stats_df = grouped_by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("source_files"),
        F.count_if(F.col(key).isNull()).alias("null_ids"),
    )
    return daily_stats_df.join(
        report_df.select("ingestion_date", "files_before", "files_after"),
        "ingestion_date",
    )


def _collect_partition_stats(rows: DataFrame, partition_by: Sequence[str]) -> dict:
    """Collect each partition's file count (`files`), size (`bytes`), and row count and checksum (`content`)."""
    data_columns = sorted(set(rows.columns) - set(partition_by))
    row_hash = F.xxhash64(
        *data_columns, *[F.col(name).isNull() for name in data_columns]
    ).cast("decimal(20,0)")
    partition_keys = [F.col(name).cast("string").alias(name) for name in partition_by]
    file_stats_df = rows.groupBy(
        *partition_keys,
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size").alias("size"),
    ).agg(F.count("*").alias("rows"), F.sum(row_hash).alias("checksum"))
    partition_stats_df = file_stats_df.groupBy(*partition_by).agg(
        F.count("*").alias("files"),
        F.sum("size").alias("bytes"),
        F.struct(F.sum("rows"), F.sum("checksum")).alias("content"),
    )
    return {
        tuple(row[name] for name in partition_by): row
        for row in partition_stats_df.collect()
    }


def _build_report_df(
    source_df: DataFrame, partition_by: Sequence[str], report_rows: list[tuple]
) -> DataFrame:
    metric_column_defs = [
        "files_before bigint",
        "files_after bigint",
        "rewritten boolean",
    ]
    schema = ", ".join(
        [*[f"{name} string" for name in partition_by], *metric_column_defs]
    )
    partition_casts = {
        name: F.col(name).cast(source_df.schema[name].dataType) for name in partition_by
    }
    return create_small_df(source_df.sparkSession, report_rows, schema).withColumns(
        partition_casts
    )
