"""Validate and profile export files of any size, reading large files as parallel splits.

Each split is parsed once, and only its counts are shuffled. The counts are then aggregated per file,
so the results match those of reading every file whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.documents import as_map, is_object, with_elements
from tallylake.ingest.exports import inspect_files, with_route
from tallylake.sources.json_ranges import RANGE_BYTES, read_chunks

_FILE_COLUMNS = ("path", "modified_at", "load_type", "source_area")
_COUNT_COLUMNS = ("record_count", "missing_key_count")

# Verdicts allowed for the splits of a readable file, by increasing severity. The file gets the most severe one found.
_READABLE_VERDICTS = ["ok", "missing_keys", "bad_elements"]


def aggregate_split_verdicts(*count_columns: str) -> list[Column]:
    """Return aggregates for a file's `verdict` and counts over its splits. Any unreadable split invalidates the file."""
    severity = F.array_position(F.lit(_READABLE_VERDICTS), F.col("verdict")).cast("int")
    is_readable = F.min(severity) > 0
    verdict = F.when(
        is_readable, F.get(F.lit(_READABLE_VERDICTS), F.max(severity) - 1)
    ).otherwise("invalid_json")
    return [
        verdict.alias("verdict"),
        *(F.when(is_readable, F.sum(name)).alias(name) for name in count_columns),
    ]


def validate_files(
    routed_files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the `inspect_files` verdict and counts for each routed file, including those with only a `location`."""
    whole_files, splits = _partition_whole_and_split(routed_files, range_bytes)
    result_columns = ("verdict", *_COUNT_COLUMNS)
    whole_results = inspect_files(whole_files).select(*_FILE_COLUMNS, *result_columns)
    if splits is None:
        return whole_results
    file_result = F.when(
        F.col("is_whole"), F.first(F.struct(*result_columns))
    ).otherwise(F.struct(*aggregate_split_verdicts(*_COUNT_COLUMNS)))
    split_results = (
        inspect_files(splits)
        .groupBy(*_FILE_COLUMNS, "is_whole")
        .agg(file_result.alias("findings"))
    )
    return whole_results.unionByName(split_results.select(*_FILE_COLUMNS, "findings.*"))


def count_fields(
    routed_files: DataFrame,
    selected_fields: Column,
    group_by: Sequence[Column],
    aggregates: Sequence[Column] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Compute `record_count` and `aggregates` for the selected fields, grouped by file and `group_by`.

    `selected_fields` is a map expression over a record's `fields` and `source_area`. `group_by` and
    `aggregates` can reference each map entry as `name` and `value`. Unreadable files produce no rows.
    """
    whole_files, splits = _partition_whole_and_split(routed_files, range_bytes)
    parsed = with_elements(
        whole_files if splits is None else whole_files.unionByName(splits),
        F.col("content"),
    )
    is_unreadable = ~F.col("is_whole") & (
        F.coalesce(F.array_size("elements"), F.lit(0)) == 0
    )
    elements = parsed.select(
        *_FILE_COLUMNS,
        is_unreadable.alias("unsound"),
        F.explode_outer("elements").alias("record")
    )
    records = elements.withColumn(
        "fields", F.when(is_object(F.col("record")), as_map(F.col("record")))
    )
    entries = records.select(
        *_FILE_COLUMNS,
        "unsound",
        F.explode_outer(selected_fields).alias("name", "value")
    )
    grouped = entries.filter(F.col("unsound") | F.col("name").isNotNull()).groupBy(
        *_FILE_COLUMNS, "unsound", *group_by
    )
    field_counts = grouped.agg(F.count("*").alias("record_count"), *aggregates)
    if splits is not None:
        # Each window partition holds one row per field of a file, not one per record.
        field_counts = field_counts.withColumn(
            "unsound", F.bool_or("unsound").over(Window.partitionBy(*_FILE_COLUMNS))
        )
    return field_counts.filter(~F.col("unsound")).drop("unsound")


def _partition_whole_and_split(
    routed_files: DataFrame, range_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files that need no reading and the splits of the rest. Files outside the load folders are not opened."""
    columns = (*_FILE_COLUMNS, "is_whole", "content")
    whole_files = routed_files.withColumn("is_whole", F.lit(True))
    if "location" not in routed_files.columns:
        return whole_files.select(*columns), None
    needs_read = F.col("location").isNotNull() & F.col("source_area").isNotNull()
    splits = with_route(read_chunks(routed_files.filter(needs_read), range_bytes))
    return whole_files.filter(~needs_read).select(*columns), splits.select(*columns)
