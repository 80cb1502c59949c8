"""Bronze layer: every exported record is appended exactly once, with all its fields and source metadata.

Records are stored as JSON text, so fields present in only some files are preserved and schema drift
never alters a table. Each append writes one partition, keyed by `ingestion_date` and `last_load_id`, until
compaction merges a day's loads into the partition of its last load. Every row retains its own `load_id`.
"""

import datetime as dt
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import AREAS, Area
from tallylake.functions.dates import run_timestamp
from tallylake.functions.documents import (
    to_json_text,
    is_missing,
    is_object,
    key_text,
    parse_json,
    scalar_text,
)
from tallylake.functions.text import translate
from tallylake.ingest.exports import (
    inspect_files,
    key_field,
    filter_loadable_files,
    with_raw_fields,
    with_route,
)
from tallylake.ingest.pieces import aggregate_split_verdicts
from tallylake.operators.joins import union_with_schema_drift
from tallylake.operators.shaping import repartition_to_cores
from tallylake.quality.counts import check_count
from tallylake.session import WriteMetrics, materialized
from tallylake.sources import json_ranges
from tallylake.sources.json_ranges import RANGE_BYTES
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing
from tallylake.sources.merge import unseen_rows

LOADED_FILES_TABLE = "bronze.loaded_files"
QUARANTINE_TABLE = "quarantine.exports"

PARTITION_COLUMNS = ("ingestion_date", "last_load_id")

_SOURCE_SCHEMA = {
    "source_file": "string",
    "modified_at": "timestamp",
    "source_area": "string",
    "load_type": "string",
    "ingestion_ts": "timestamp",
    "load_id": "bigint",
}
_TABLE_SCHEMAS = {
    **{
        area.raw_table: _SOURCE_SCHEMA
        | {"position": "int", "record_key": "string", "payload": "string"}
        for area in AREAS
    },
    QUARANTINE_TABLE: _SOURCE_SCHEMA
    | {"position": "int", "reason": "string", "payload": "string"},
    LOADED_FILES_TABLE: _SOURCE_SCHEMA
    | {"verdict": "string", "record_count": "bigint"},
}
TABLES = tuple(_TABLE_SCHEMAS)

_FILE_VERSION_KEY = ["source_file", "modified_at"]


def ensure_tables(lake: Lakehouse) -> None:
    """Create the raw tables, `QUARANTINE_TABLE` and `LOADED_FILES_TABLE` if they don't exist."""
    for table, columns in _TABLE_SCHEMAS.items():
        column_defs = [f"{name} {data_type}" for name, data_type in columns.items()]
        lake.ensure(
            table,
            ", ".join([*column_defs, "ingestion_date date", "last_load_id bigint"]),
            PARTITION_COLUMNS,
        )


def load_landing(
    lake: Lakehouse,
    landing_root: str,
    run_time: dt.datetime | None = None,
    range_bytes: int = RANGE_BYTES,
) -> int:
    """Load the new files of all areas under a landing root; see `read_landing` and `append_exports`."""
    files = repartition_to_cores(
        read_landing(lake.spark, landing_root, whole_up_to=range_bytes), "path"
    )
    return append_exports(lake, files, run_time, range_bytes)


def append_exports(
    lake: Lakehouse,
    files: DataFrame,
    run_time: dt.datetime | None = None,
    range_bytes: int = RANGE_BYTES,
    envelopes: bool = False,
    report_skipped: bool = False,
) -> int:
    """Append records from new files to each area's raw table and return the number of records written.

    Files are identified by path and modification time, so an overwritten file is loaded again.
    Unreadable files and non-object array elements go to `QUARANTINE_TABLE` with a reason; with
    `report_skipped`, so do the paths of files outside the load folders. Files with a `location` instead
    of `content` are read on the executors, in chunks if they exceed `range_bytes`. Set `envelopes` for
    stored uploads, whose numeric keys are kept as written rather than normalized.

    All tables are written in a single pass over the files, and the number of raw rows is reconciled
    with the source record count. `LOADED_FILES_TABLE` is published last and commits the load; any
    partitions left in the other tables by an incomplete load are removed first.
    """
    ensure_tables(lake)
    run_time = run_timestamp(run_time)
    load_id = lake.next_load_id(LOADED_FILES_TABLE)
    files = (files if report_skipped else filter_loadable_files(files)).withColumn(
        "source_file", F.col("path")
    )
    parse = partial(
        _build_load_rows, load_id=load_id, run_time=run_time, envelopes=envelopes
    )
    is_raw = ~F.col("destination").isin(LOADED_FILES_TABLE, QUARANTINE_TABLE)
    metrics = WriteMetrics(written=F.count_if(is_raw), landed=F.sum("record_count"))
    with unseen_rows(
        lake, files, LOADED_FILES_TABLE, _FILE_VERSION_KEY, "modified_at"
    ) as new_files, ExitStack() as stack:
        if new_files is None:
            return 0
        rows = (
            _read_listed_files(new_files, parse, range_bytes, stack)
            if "location" in new_files.columns
            else parse(new_files)
        )
        staged_writes = lake.draft_split(
            metrics(rows), F.col("destination"), _TABLE_SCHEMAS
        )
    check_count("new raw rows", metrics["written"], metrics["landed"])
    for table, staged_write in staged_writes.items():
        lake.detach(
            table,
            PARTITION_COLUMNS,
            [
                partition
                for partition in lake.partitions(table)
                if int(partition[-1]) >= load_id
            ],
        )
        lake.attach(
            staged_write, dict(zip(PARTITION_COLUMNS, (run_time.date(), load_id)))
        )
    return metrics["written"]


def _read_listed_files(
    files: DataFrame, parse: Callable, range_bytes: int, stack: ExitStack
) -> DataFrame:
    """Read and parse files when some or all have a `location` instead of `content`. Skipped files are not opened."""
    has_location = F.col("location").isNotNull()
    listed_files = filter_loadable_files(files.filter(has_location)).select(
        "path", "modified_at", "size_bytes", "location"
    )
    is_large = F.col("size_bytes") > range_bytes
    metrics = WriteMetrics(files=F.count("*"), largest=F.max("size_bytes"))
    listed_files = stack.enter_context(materialized(metrics(listed_files)))
    inline_or_skipped_files = with_route(files).filter(
        ~has_location | F.col("source_area").isNull()
    )
    content = (
        F.col("content") if "content" in files.columns else F.lit(None).cast("string")
    )
    whole_file_dfs = [
        inline_or_skipped_files.select("path", "modified_at", content.alias("content"))
    ]
    if metrics["files"]:
        small_files = listed_files.filter(~is_large)
        whole_file_dfs.append(
            json_ranges.read_whole_files(
                small_files.repartition(
                    json_ranges.estimate_tasks_for_files(small_files)
                )
            )
        )
    rows = parse(reduce(DataFrame.union, whole_file_dfs))
    if metrics["largest"] <= range_bytes:
        return rows
    chunk_rows = parse(
        json_ranges.read_chunks(listed_files.filter(is_large), range_bytes),
        keep=("first_position", "is_whole"),
    )
    return rows.unionByName(
        _merge_split_rows(stack.enter_context(materialized(chunk_rows)))
    )


def _merge_split_rows(rows: DataFrame) -> DataFrame:
    """Merge per-chunk rows into per-file results. One malformed chunk quarantines the whole file, without its payload."""
    is_chunk_summary = (F.col("destination") == LOADED_FILES_TABLE) & ~F.col("is_whole")
    files = (
        rows.filter(is_chunk_summary)
        .groupBy(*_SOURCE_SCHEMA, "destination")
        .agg(*aggregate_split_verdicts("record_count"))
    )
    malformed_files = files.filter(F.col("record_count").isNull())
    # A single-chunk file starts at position 0 and is never in `malformed_files`, so its rows can share this scan.
    retained_rows = rows.filter(~is_chunk_summary).join(
        malformed_files, _FILE_VERSION_KEY, "left_anti"
    )
    output_dfs = [
        retained_rows.withColumn(
            "position", (F.col("position") + F.col("first_position")).cast("int")
        ),
        files,
        malformed_files.select(
            *_SOURCE_SCHEMA,
            F.col("verdict").alias("reason"),
            F.lit(QUARANTINE_TABLE).alias("destination"),
        ),
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), output_dfs
    ).drop("first_position", "is_whole")


def _build_load_rows(
    files: DataFrame,
    load_id: int,
    run_time: dt.datetime,
    envelopes: bool,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one audit row per file, plus one row per element or a single quarantine row if the file is unreadable."""
    is_readable = F.col("elements").isNotNull()
    placeholder = F.array(F.lit(None).cast("variant"))
    load_metadata = {
        "source_file": F.col("path"),
        "load_id": F.lit(load_id).cast("bigint"),
        "ingestion_ts": F.lit(run_time),
    }
    inspected_files = inspect_files(with_route(files), envelopes).withColumns(
        load_metadata
        | {"unread": F.when(~is_readable, F.col("content")), "readable": is_readable}
    )
    padded_elements = F.concat(placeholder, F.coalesce("elements", placeholder))
    rows = inspected_files.select(
        *_SOURCE_SCHEMA,
        *keep,
        "verdict",
        "record_count",
        "unread",
        "readable",
        F.posexplode(padded_elements).alias("slot", "record"),
    )
    record = F.col("record")
    is_file_row = F.col("slot") == 0
    payload = F.when(
        F.col("readable"), F.coalesce(to_json_text(record), F.lit("null"))
    ).otherwise(F.col("unread"))
    raw_table = translate(
        F.col("source_area"), {area.name: area.raw_table for area in AREAS}
    )
    return rows.select(
        *_SOURCE_SCHEMA,
        *keep,
        F.when(is_file_row, F.col("verdict")).alias("verdict"),
        F.when(is_file_row, F.col("record_count")).alias("record_count"),
        F.when(F.col("readable"), F.col("slot") - 1).alias("position"),
        (scalar_text if envelopes else key_text)(key_field(record)).alias("record_key"),
        F.when(~is_file_row, payload).alias("payload"),
        F.when(~F.col("readable"), F.col("verdict"))
        .when(~is_object(record), "not_an_object")
        .alias("reason"),
        F.when(is_file_row, LOADED_FILES_TABLE)
        .when(is_object(record), raw_table)
        .otherwise(QUARANTINE_TABLE)
        .alias("destination"),
    )


def read(lake: Lakehouse, table: str) -> DataFrame:
    """Read one of `TABLES`. During compaction, duplicate rows from loads that still have their own partition are excluded."""
    loads = sorted((day, int(load_id)) for day, load_id in lake.partitions(table))
    previous_load_ids = {
        load_id: previous_id
        for (day, previous_id), (next_day, load_id) in pairwise(loads)
        if day == next_day
    }
    if not previous_load_ids:
        return lake.read(table)
    return lake.read(table).filter(
        F.col("load_id")
        > F.coalesce(translate(F.col("last_load_id"), previous_load_ids), F.lit(0))
    )


def get_last_load_id(lake: Lakehouse) -> int:
    """Return the ID of the last committed load, or 0 if there is none."""
    return lake.next_load_id(LOADED_FILES_TABLE) - 1


def in_load_range(after_load_id: int, max_load_id: int) -> Column:
    """Build a filter for `after_load_id < load_id <= max_load_id` that also prunes earlier partitions."""
    return (F.col("last_load_id") > after_load_id) & F.col("load_id").between(
        after_load_id + 1, max_load_id
    )


def read_raw_records(lake: Lakehouse) -> DataFrame:
    """Return the union of all raw tables."""
    return union_with_schema_drift(*[read(lake, area.raw_table) for area in AREAS])


def count_records_per_file(lake: Lakehouse) -> DataFrame:
    """Count the raw rows per source file, and how many of them have a non-null key field of any type."""
    has_key = F.col("record_key").isNotNull() | ~is_missing(
        key_field(parse_json(F.col("payload")))
    )
    return (
        read_raw_records(lake)
        .groupBy("source_file", "source_area", "load_type")
        .agg(
            F.count("*").alias("record_count"), F.count_if(has_key).alias("keyed_count")
        )
    )


def read_keyed_rows(lake: Lakehouse, area: Area) -> DataFrame:
    """Read an area's unparsed raw rows, copying `record_key` to the area's key column.

    `record_id` orders the records within a load by file modification time, then path, then position.
    """
    sort_key = F.struct("modified_at", "source_file", "position")
    return read(lake, area.raw_table).withColumns(
        {area.raw_key: F.col("record_key"), "record_id": sort_key}
    )


def with_declared_fields(rows: DataFrame, area: Area) -> DataFrame:
    """Add the area's declared fields as string columns to the output of `read_keyed_rows`."""
    parsed_rows = with_raw_fields(
        rows.withColumn("record", parse_json(F.col("payload"))), area
    )
    return parsed_rows.withColumn(area.raw_key, F.col("record_key")).drop("record")
