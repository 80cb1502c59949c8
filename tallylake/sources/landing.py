"""Readers for the landing zone, where exports arrive as `<load type>/<area>/<name>.json`."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.session import create_small_df
from tallylake.sources import folders, storage
from tallylake.sources.json_ranges import estimate_task_count
from tallylake.sources.listing import list_files
from tallylake.sources.tables import SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Placeholder content for hidden files, which Spark does not read.
HIDDEN_FILE_MESSAGE = (
    "Not read: rename the file so that it starts with neither a dot nor an underscore."
)

# Matches paths containing a file or directory name that Spark's readers ignore.
_IGNORED_PATH_REGEX = r"(?:^|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?:/|\z)"


def read_landing(
    spark: SparkSession,
    root: str,
    pattern: str = "*.json",
    whole_up_to: int | None = None,
) -> DataFrame:
    """Return one row per landing file with its relative `path`, `modified_at`, `size_bytes` and contents.

    Contents go in `workbook` for `.xlsx` files and in the text column `content` otherwise. Files
    matching `pattern` are read from the `root` directory; it and its subdirectories may be empty or
    missing. Spark skips empty files and hidden files (names starting with `.` or `_`). Hidden files
    are listed with `HIDDEN_FILE_MESSAGE` as their content so that loads report them.

    Files larger than `whole_up_to` bytes are listed with a `location` instead of their contents, so the
    bronze load can read them in byte ranges. This requires a file system that tasks can access directly.
    In this mode listing is also distributed and each task reads many small files, which suits large directories.

    A root ending in `.parquet` is read as a snapshot of a landing directory with the same columns.
    Prefer this format when there are millions of small files.
    """
    if root.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["landing_files"]).parquet(root)
    if not folders.exists(spark, root):
        return create_small_df(spark, [], SCHEMAS["landing_files"])
    root = folders.qualify_path(spark, root)
    if whole_up_to is not None and storage.is_reachable(root):
        return _read_in_tasks(spark, root, pattern, whole_up_to)
    return _describe(
        _configure_file_reader(spark.read, pattern).load(root), root
    ).union(_list_hidden_files(spark, root, pattern))


def stream_landing(
    spark: SparkSession, root: str, pattern: str = "*.json", batch_bytes: int = 2**36
) -> DataFrame:
    """Stream the files in a landing directory, with the same schema as `read_landing`.

    Files are read regardless of age. Spark tracks files by path, so overwritten files are not
    reprocessed, and it reads each file in full. `file_versions.stream_file_versions` has neither
    limitation and is a drop-in replacement wherever tasks can access the files directly.
    """
    reader = _configure_file_reader(spark.readStream, pattern).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return _describe(reader.load(root), folders.qualify_path(spark, root))


def _read_in_tasks(
    spark: SparkSession, root: str, pattern: str, whole_up_to: int
) -> DataFrame:
    """List and read files on executors, matching the file selection and millisecond timestamps of Spark's reader.

    Contents are read by a UDF on the path, so a file is not opened if it is filtered out or its contents are unused.
    """

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        return storage.read_file_contents(root, paths)

    def filename_matches(*patterns: str) -> Column:
        return F.substring_index(path, "/", -1).rlike(
            "|".join(folders.glob_to_regex(spark, glob) for glob in patterns)
        )

    listing = list_files(spark, root)
    path = F.col("path")
    size = F.col("size_bytes")
    modified_at = F.timestamp_millis(F.unix_millis("modified_at")).alias("modified_at")
    files_df = listing.files.select(
        path, F.lit("blockBlob").alias("blob_type"), modified_at, size
    )
    hidden_df = files_df.filter(
        (F.size(F.split(path, "/")) == 3)
        & filename_matches(*_get_hidden_file_patterns(pattern))
    )
    visible_df = files_df.filter(
        filename_matches(pattern) & ~path.rlike(_IGNORED_PATH_REGEX) & (size > 0)
    )
    within_size_limit = size <= whole_up_to
    is_workbook = path.endswith(".xlsx")
    contents_df = visible_df.repartition(
        estimate_task_count(spark, listing.count, listing.size)
    ).select(
        "*",
        _decode_text(
            read_contents(F.when(within_size_limit & ~is_workbook, path))
        ).alias("content"),
        read_contents(F.when(within_size_limit & is_workbook, path)).alias("workbook"),
        F.when(~within_size_limit, F.concat(F.lit(f"{root.rstrip('/')}/"), path)).alias(
            "location"
        ),
    )
    return contents_df.unionByName(
        hidden_df.withColumn("content", F.lit(HIDDEN_FILE_MESSAGE)),
        allowMissingColumns=True,
    )


def _get_hidden_file_patterns(pattern: str) -> list[str]:
    """Return glob patterns for file names that Spark treats as hidden, including a bare extension like `.json`."""
    bare_extension = [pattern[1:]] if pattern.startswith("*.") else []
    return [f"[_.]{pattern}", *bare_extension]


def _list_hidden_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """List the files in the load directories that match `_get_hidden_file_patterns`."""
    prefix = f"{root.rstrip('/')}/"
    hidden_files = [
        (
            path.removeprefix(prefix),
            "blockBlob",
            modified_at,
            size,
            HIDDEN_FILE_MESSAGE,
            None,
        )
        for hidden_pattern in _get_hidden_file_patterns(pattern)
        for path, modified_at, size in folders.list_matching_files(
            spark, root, f"*/*/{hidden_pattern}"
        )
    ]
    return create_small_df(spark, hidden_files, SCHEMAS["landing_files"])


def _configure_file_reader(reader, pattern: str):
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
    )


def _decode_text(raw_bytes: Column) -> Column:
    utf8 = F.regexp_replace(
        F.try_validate_utf8(raw_bytes.cast("string")), r"^\uFEFF", ""
    )
    return F.coalesce(
        utf8, F.concat(F.lit("Not UTF-8; as Base64: "), F.base64(raw_bytes))
    )


def _describe(files_df: DataFrame, root: str) -> DataFrame:
    is_workbook = F.col("path").endswith(".xlsx")
    return files_df.select(
        F.substr("path", F.lit(len(root.rstrip("/")) + 2)).alias("path"),
        F.lit("blockBlob").alias("blob_type"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.when(~is_workbook, _decode_text(F.col("content"))).alias("content"),
        F.when(is_workbook, F.col("content")).alias("workbook"),
    )
