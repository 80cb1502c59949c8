"""Routing, validation and record extraction for landed JSON exports."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import AREA_NAMES, AREAS, LOAD_TYPES, Area
from tallylake.functions.dates import parse_date
from tallylake.functions.documents import (
    as_array,
    as_map,
    field,
    field_text,
    coalesce_fields,
    is_missing,
    is_object,
    as_records,
    scalar_text,
    with_parsed_json,
    with_elements,
)
from tallylake.functions.money import MONEY, parse_amount
from tallylake.functions.text import strip
from tallylake.sources.landing import HIDDEN_FILE_MESSAGE

UNREADABLE_VERDICTS = ("hidden_name", "empty_file", "invalid_json", "not_records")

# Parser for each data type supported by added fields. A value with a mismatched JSON type yields null.
ADDED_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda value: scalar_text(value, ("string",)),
    "boolean": lambda value: scalar_text(value, ("boolean",)) == "true",
    "array<string>": lambda value: F.array_compact(
        F.transform(as_array(value), ADDED_FIELD_PARSERS["string"])
    ),
    "date": lambda value: parse_date(scalar_text(value)),
    MONEY: lambda value: parse_amount(scalar_text(value)),
}


def with_route(files: DataFrame, areas: Sequence[str] = AREA_NAMES) -> DataFrame:
    """Add `load_type` and `source_area`; both are null unless the path matches `LOAD/AREA/NAME.json`."""
    path_segments = F.split("path", "/")
    is_loadable = F.col("path").rlike(r"^[^/]+/[^/]+/[^/]*\.json\z")
    load_type = F.get(path_segments, 0)
    area = F.get(path_segments, 1)
    is_loadable &= load_type.isin(*LOAD_TYPES) & area.isin(*areas)
    return files.withColumns(
        {
            "load_type": F.when(is_loadable, load_type),
            "source_area": F.when(is_loadable, area),
        }
    )


def filter_loadable_files(
    files: DataFrame, areas: Sequence[str] = AREA_NAMES
) -> DataFrame:
    """Return the files with a loadable path, adding `load_type` and `source_area`."""
    return with_route(files, areas).filter(F.col("source_area").isNotNull())


def key_field(record: Column) -> Column:
    """Return the record's key field, as defined by its `source_area`."""
    return F.coalesce(
        *[
            F.when(F.col("source_area") == area.name, field(record, area.raw_key))
            for area in AREAS
        ]
    )


def inspect_files(routed_files: DataFrame, envelopes: bool = False) -> DataFrame:
    """Parse and validate each routed file once, adding `elements`, `verdict` and record counts.

    A file must contain one JSON object or an array of objects. `record_count` counts the objects and
    `missing_key_count` those without a key. Both counts and `elements` are null if the path is invalid
    or the verdict is in `UNREADABLE_VERDICTS`. With `envelopes`, the object or array is read from the
    file's optional `records` field.
    """
    has_valid_path = F.col("source_area").isNotNull()
    parsed_files = (_unwrap_envelope if envelopes else with_elements)(
        routed_files, F.when(has_valid_path, F.col("content"))
    )
    records = F.filter("elements", is_object)
    files_with_counts = parsed_files.withColumns(
        {
            "record_count": _array_size(records),
            "missing_key_count": _array_size(
                F.filter(records, lambda record: is_missing(key_field(record)))
            ),
        }
    )
    is_blank = F.coalesce(strip(F.col("content")), F.lit("")) == ""
    verdict = (
        F.when(~has_valid_path, "bad_path")
        .when(F.col("content") == HIDDEN_FILE_MESSAGE, "hidden_name")
        .when(
            ~F.col("is_json"), F.when(is_blank, "empty_file").otherwise("invalid_json")
        )
        .when(F.col("elements").isNull(), "not_records")
        .when(F.array_size("elements") == 0, "no_records")
        .when(F.array_size("elements") > F.col("record_count"), "bad_elements")
        .when(F.col("missing_key_count") > 0, "missing_keys")
        .otherwise("ok")
    )
    return files_with_counts.withColumn("verdict", verdict).drop("is_json")


def _unwrap_envelope(rows: DataFrame, text: Column) -> DataFrame:
    envelope = F.col("_envelope")
    records = F.coalesce(
        as_records(field(envelope, "records")), F.array().cast("array<variant>")
    )
    parsed_columns = {
        "is_json": envelope.isNotNull(),
        "elements": F.when(is_object(envelope), records),
    }
    return (
        with_parsed_json(rows, text, "_envelope")
        .withColumns(parsed_columns)
        .drop("_envelope")
    )


def explode_records(
    rows: DataFrame, elements: Column, keep: Sequence[Column | str]
) -> DataFrame:
    """Explode `elements` into one row per JSON object, as `record`, with its zero-based `position`."""
    exploded_df = rows.select(
        *keep, F.posexplode_outer(elements).alias("position", "record")
    )
    return exploded_df.filter(is_object(F.col("record")))


def file_records(routed_files: DataFrame) -> DataFrame:
    """Extract the records from routed files. Unreadable files yield no rows."""
    source_columns = [
        F.col("path").alias("source_file"),
        "modified_at",
        "load_type",
        "source_area",
    ]
    return explode_records(
        with_elements(routed_files, F.col("content")), F.col("elements"), source_columns
    )


def with_raw_fields(records: DataFrame, area: Area) -> DataFrame:
    """Extract the area's declared fields from `record` as string columns, giving a stable schema despite drift.

    Numbers and strings are both read as text. Absent and renamed fields are null, as are key and text
    fields of any other JSON type; dates and amounts of any other type become null when cast later.
    Aliases in `area.spellings` are used as fallbacks, and `area.added` fields are parsed to their declared types.
    """

    def get_candidate_names(name: str) -> list[str]:
        return [
            name,
            *(
                alias
                for canonical_name, alias in area.spellings
                if canonical_name == name
            ),
        ]

    record = F.col("record")
    text_columns = {
        name: scalar_text(coalesce_fields(record, *get_candidate_names(name)))
        for name in (area.raw_key, *area.texts)
    }
    value_columns = {
        name: field_text(record, *get_candidate_names(name))
        for name in (*area.dates, *area.amounts)
    }
    added_columns = {
        spec.name: ADDED_FIELD_PARSERS[spec.data_type](
            reduce(field, spec.path or [spec.name], record)
        )
        for spec in area.added
    }
    return records.withColumns(text_columns | value_columns | added_columns)


def extra_fields(area: Area) -> Column:
    """Return the sorted names of the `record` fields that the area doesn't declare."""
    return F.array_sort(
        F.array_except(
            F.map_keys(as_map(F.col("record"))), F.lit(list(area.json_types))
        )
    )


def _array_size(array: Column) -> Column:
    return F.array_size(array).cast("bigint")
