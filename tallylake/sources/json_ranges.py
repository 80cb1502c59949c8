"""Read a large JSON array in parallel without loading the whole file in any one task.

Element boundaries depend on all preceding quotes and brackets, so files are read in two passes. The
first summarizes each byte range twice: assuming it starts outside a string, and inside one. Running
sums over the summaries determine which case applies and the range's starting depth, which locates
its first top-level comma. The second pass reads the chunks between these split points. Each chunk is
a standalone JSON array for Spark to parse; nothing is parsed here and file contents are not shuffled.
"""

import base64
import codecs
import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.sources import storage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 1 << 24

_FILE_FIELDS = {"path": pa.string(), "modified_at": pa.timestamp("us", "UTC")}
_SOURCE_FIELDS = _FILE_FIELDS | {"location": pa.string(), "size_bytes": pa.int64()}
_NESTING_STATS_TYPE = pa.struct(
    dict.fromkeys(("rise", "comma_depth", "first_comma", "commas"), pa.int64())
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    _SOURCE_FIELDS
    | dict.fromkeys(("version", "start", "quotes"), pa.int64())
    | {"opens_array": pa.bool_(), "outlines": pa.list_(_NESTING_STATS_TYPE)}
)
_CHUNK_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {"first_position": pa.int64(), "is_whole": pa.bool_(), "content": pa.string()}
)

# Estimated cost of opening a file, in equivalent bytes read and parsed.
_HEAD_BYTES = 1 << 15

# Flush a batch to Spark once it reaches either the row limit or the content length limit.
_BATCH_ROWS, _BATCH_CHARS = 1024, 1 << 20


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Read each listed file from its `location` on the executors, returning `path`, `modified_at` and `content`.

    Files overwritten since the listing get their new modification time. Deleted files are skipped.
    """
    return _map_rows(
        files_df.select(*_SOURCE_FIELDS), _read_file, _CHUNK_SCHEMA
    ).select(*_FILE_FIELDS, "content")


def read_chunks(files_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the listed files in chunks of about `range_bytes`.

    `first_position` is the index of a chunk's first element within its file. A file is valid if and
    only if every chunk is a non-empty array. A non-array or single-element file is returned as one
    chunk with `is_whole` set. The job fails if a file changes while it is being read.
    """
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges_df = files_df.select(
        *_SOURCE_FIELDS, F.explode(start_offsets).alias("start")
    )
    num_tasks = estimate_tasks_for_files(files_df)
    summaries_df = _map_rows(
        ranges_df.repartition(num_tasks),
        partial(_summarize_range, size=range_bytes),
        _RANGE_SUMMARY_SCHEMA,
    )
    return _map_rows(
        _compute_chunk_bounds(summaries_df).repartition(num_tasks),
        _read_chunk,
        _CHUNK_SCHEMA,
    )


def estimate_tasks_for_files(files_df: DataFrame) -> int:
    """Apply `estimate_task_count` to the file count and total size of a listing."""
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("size_bytes")).first()
    return estimate_task_count(files_df.sparkSession, num_files, total_bytes or 0)


def estimate_task_count(spark: SparkSession, num_files: int, size: int) -> int:
    """Estimate the tasks needed to read `size` total bytes: a few ranges per task, and at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((size + num_files * _HEAD_BYTES) / (4 * RANGE_BYTES)),
    )


def outline(data: bytes, starts_escaped: bool) -> tuple[int, list[tuple]]:
    """Return a byte range's unescaped quote count and its nesting stats when starting outside and inside a string.

    The stats are the net depth change, followed by the depth, first offset and count of the shallowest
    commas. An array's element separators are always its shallowest commas. `starts_escaped` indicates
    whether the first byte is escaped.
    """
    masked_data = (
        (b"\\" * starts_escaped + data)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")[starts_escaped:]
    )
    byte_values = np.frombuffer(masked_data, np.uint8)
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},'))[byte_values])
    tokens = byte_values[offsets]
    is_quote = tokens == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    nesting_stats = []
    for outside_string in (~quote_parity, quote_parity):
        depths = np.cumsum(depth_deltas * outside_string, dtype=np.int32)
        commas = np.flatnonzero((tokens == ord(",")) & outside_string)
        shallowest = commas[depths[commas] == depths[commas].min(initial=len(tokens))]
        first_comma = (
            (int(depths[shallowest[0]]), int(offsets[shallowest[0]]))
            if len(shallowest)
            else (None, None)
        )
        nesting_stats.append((int(depths[-1:].sum()), *first_comma, len(shallowest)))
    return int(is_quote.sum()), nesting_stats


def _compute_chunk_bounds(summaries_df: DataFrame) -> DataFrame:
    """Compute each chunk's `start` and `stop` byte offsets. The windows hold one row per range, not per record."""
    file_window = Window.partitionBy(*_FILE_FIELDS).orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(column):
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    resolved_df = summaries_df.withColumn(
        "outline", F.get("outlines", (sum_preceding("quotes") % 2).cast("int"))
    )
    has_split = F.first("opens_array").over(file_window) & (
        sum_preceding("outline.rise") + F.col("outline.comma_depth") == 1
    )
    flagged_df = resolved_df.withColumns(
        {
            "divides": has_split,
            "version": F.min("version").over(Window.partitionBy(*_FILE_FIELDS)),
        }
    )
    flagged_df = flagged_df.withColumn(
        "elements", sum_preceding(F.when(F.col("divides"), F.col("outline.commas"))) + 1
    )
    file_start = F.when(F.col("start") == 0, F.array(F.col("start"), F.col("start")))
    split_point = F.when(
        F.col("divides"),
        F.array(F.col("start") + F.col("outline.first_comma") + 1, "elements"),
    )
    splits_df = flagged_df.select(
        *_SOURCE_FIELDS,
        "version",
        F.explode(F.array_compact(F.array(file_start, split_point))).alias("cut"),
    )
    chunks_df = splits_df.withColumns(
        {"start": F.col("cut")[0], "first_position": F.col("cut")[1]}
    )
    return chunks_df.withColumn("stop", F.lead("start").over(file_window) - 1)


def _map_rows(
    df: DataFrame, read: Callable[[dict], dict | None], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(
        partial(_map_batches, read=read, schema=schema), from_arrow_schema(schema)
    )


def _map_batches(
    batches: Iterator[pa.RecordBatch], read: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply `read` to each row and yield the non-empty results in batches.

    Results are buffered because the per-batch overhead exceeds the cost of reading a small file.
    """
    buffer, buffered_chars = [], 0
    for record in filter(
        None, (read(row) for batch in batches for row in batch.to_pylist())
    ):
        buffer.append(record)
        buffered_chars += len(record.get("content", ""))
        if len(buffer) >= _BATCH_ROWS or buffered_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _summarize_range(row: dict, size: int) -> dict:
    filesystem, path = storage.resolve_filesystem(row["location"])
    mtime_ns = filesystem.get_file_info(path).mtime_ns
    with filesystem.open_input_file(path) as file:
        data = file.read_at(size, row["start"])
        quote_count, nesting_stats = outline(data, _is_escaped(file, row["start"]))
    opens_array = data.removeprefix(codecs.BOM_UTF8).lstrip(b" \t\r\n").startswith(b"[")
    return row | {
        "version": mtime_ns,
        "quotes": quote_count,
        "opens_array": opens_array,
        "outlines": nesting_stats,
    }


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of consecutive backslashes precedes `offset`.

    A full block of backslashes has an even length, so skipping it preserves the parity.
    """
    block = file.read_at(min(offset, 4096), max(offset - 4096, 0))
    while block == b"\\" * 4096:
        offset -= 4096
        block = file.read_at(min(offset, 4096), max(offset - 4096, 0))
    return (len(block) - len(block.rstrip(b"\\"))) % 2 == 1


def _read_chunk(row: dict) -> dict:
    filesystem, path = storage.resolve_filesystem(row["location"])
    is_first = row["start"] == 0
    is_last = row["stop"] is None
    with filesystem.open_input_file(path) as file:
        data = file.read_at(
            (row["size_bytes"] if is_last else row["stop"]) - row["start"], row["start"]
        )
    file_info = filesystem.get_file_info(path)
    if (file_info.mtime_ns, file_info.size) != (row["version"], row["size_bytes"]):
        raise OSError(
            f"{row['path']} changed while it was being read; run the load again."
        )
    content = _decode_text(b"[" * (not is_first) + data + b"]" * (not is_last))
    return row | {"is_whole": is_first and is_last, "content": content}


def _read_file(row: dict) -> dict | None:
    filesystem, path = storage.resolve_filesystem(row["location"])
    mtime_ns = None
    file_info = filesystem.get_file_info(path)
    while file_info.is_file and file_info.mtime_ns != mtime_ns:
        with filesystem.open_input_file(path) as file:
            mtime_ns, data = file_info.mtime_ns, file.read()
        file_info = filesystem.get_file_info(path)
    return (
        row | {"modified_at": mtime_ns // 1000, "content": _decode_text(data)}
        if file_info.is_file
        else None
    )


def _decode_text(data: bytes) -> str:
    try:
        return data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return f"Not UTF-8; as Base64: {base64.b64encode(data).decode()}"
