"""Structure validation and schema drift detection for landed export files.

Files that `read_landing` lists without loading are read in chunks of `range_bytes`, with identical results.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import AREAS, Area
from tallylake.functions.dates import month_start, utc_date
from tallylake.functions.documents import json_type, scalar_text
from tallylake.functions.money import parse_amount, total
from tallylake.functions.text import literal_map, translate
from tallylake.ingest.exports import filter_loadable_files, with_route
from tallylake.ingest.pieces import count_fields, validate_files
from tallylake.session import run_concurrently
from tallylake.sources.json_ranges import RANGE_BYTES
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing

FILE_FINDINGS_TABLE = "quality.landing_file_findings"
SCHEMA_DRIFT_TABLE = "quality.schema_drift"
RENAMED_FIELDS_TABLE = "quality.renamed_fields"

EXPECTED_SCHEMAS = {area.name: area.json_types for area in AREAS}


def validate_landing(
    lake: Lakehouse, landing_root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Validate the exports under a landing root without ingesting them, and return the per-file results.

    `FILE_FINDINGS_TABLE`, `SCHEMA_DRIFT_TABLE` and `RENAMED_FIELDS_TABLE` are replaced only after
    all three have been staged.
    """
    files = read_landing(lake.spark, landing_root, whole_up_to=range_bytes)
    checks = {
        FILE_FINDINGS_TABLE: file_verdicts,
        SCHEMA_DRIFT_TABLE: schema_drift,
        RENAMED_FIELDS_TABLE: renamed_fields,
    }
    write_tasks = [
        partial(lake.draft, table, check(files, range_bytes=range_bytes))
        for table, check in checks.items()
    ]
    lake.publish(*run_concurrently(lake.spark, *write_tasks))
    return lake.read(FILE_FINDINGS_TABLE)


def file_verdicts(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return the validation result and record counts of each non-workbook file; see `validate_files`."""
    exports = with_route(files.filter(F.col("workbook").isNull()))
    return validate_files(exports, range_bytes).select(
        "path", "verdict", "record_count", "missing_key_count"
    )


def schema_drift(
    files: DataFrame,
    expected: Mapping[str, Mapping[str, str]] = EXPECTED_SCHEMAS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Report `added`, `missing` and `retyped` fields per area and load date.

    `expected` maps each area to its fields and their JSON types. Nulls never count as type mismatches.
    """

    def classify_drift(_: Column, expected_type: Column, actual_type: Column) -> Column:
        return (
            F.when(expected_type.isNull(), "added")
            .when(actual_type.isNull(), "missing")
            .when((actual_type != "null") & (actual_type != expected_type), "retyped")
        )

    expected_types = F.coalesce(
        *[
            F.when(F.col("source_area") == area, literal_map(types))
            for area, types in expected.items()
        ]
    )
    actual_types = F.transform_values("fields", lambda _, value: json_type(value))
    drifted_fields = F.map_filter(
        F.map_zip_with(expected_types, actual_types, classify_drift),
        lambda _, drift: drift.isNotNull(),
    )
    group_cols = [F.col("name").alias("field_name"), F.col("value").alias("drift")]
    per_file_counts = count_fields(
        filter_loadable_files(files, list(expected)),
        drifted_fields,
        group_cols,
        range_bytes=range_bytes,
    )
    load_cols = [
        F.col("source_area").alias("area"),
        utc_date("modified_at").alias("load_date"),
    ]
    return per_file_counts.groupBy(*load_cols, "field_name", "drift").agg(
        *_record_and_file_counts()
    )


def renamed_fields(
    files: DataFrame, areas: Sequence[Area] = AREAS, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Report unexpected fields that look like renames of a missing schema field, per area and month.

    A renamed field matches the expected name ignoring case and punctuation, e.g. `settlementAmount`.
    Ingestion does not infer renames, so these values never reach silver; `amount_missed` sums them
    for monetary fields.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "")

    expected_names = {
        f"{area.name}/{normalize_name(name)}": name
        for area in areas
        for name in area.json_types
    }

    def resolve_expected_name(name: Column) -> Column:
        return translate(
            F.concat_ws(
                "/", "source_area", F.regexp_replace(F.lower(name), r"[\W_]", "")
            ),
            expected_names,
        )

    rename_candidates = F.map_filter(
        "fields",
        lambda name, _: ~F.map_contains_key("fields", resolve_expected_name(name)),
    )
    field_name = resolve_expected_name(F.col("name"))
    is_amount_field = field_name.isin([name for area in areas for name in area.amounts])
    group_cols = [field_name.alias("field_name"), F.col("name").alias("found_as")]
    amount_missed = total(
        F.when(is_amount_field, parse_amount(scalar_text(F.col("value"))))
    ).alias("amount_missed")
    exports = filter_loadable_files(files, [area.name for area in areas])
    per_file_counts = count_fields(
        exports, rename_candidates, group_cols, [amount_missed], range_bytes
    )
    load_cols = [
        F.col("source_area").alias("area"),
        month_start(utc_date("modified_at")).alias("load_month"),
    ]
    return per_file_counts.groupBy(*load_cols, "field_name", "found_as").agg(
        *_record_and_file_counts(), total(F.col("amount_missed")).alias("amount_missed")
    )


def _record_and_file_counts() -> list[Column]:
    return [
        F.sum("record_count").alias("record_count"),
        F.count("*").alias("file_count"),
    ]
