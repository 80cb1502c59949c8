"""Schema inference for exploring an area's exports before any fields are declared."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.areas import Area
from tallylake.functions.documents import (
    to_json_text,
    as_map,
    is_missing,
    json_type,
    parse_json,
    scalar_text,
)
from tallylake.ingest import bronze
from tallylake.ingest.exports import filter_loadable_files
from tallylake.operators.joins import union_with_schema_drift
from tallylake.operators.shaping import conform_column, rename_columns, reorder_columns
from tallylake.sources.json_ranges import RANGE_BYTES
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing

_METADATA_COLUMNS = ("load_type", "source_file", "problem")


def explore_area(spark: SparkSession, landing_root: str, area: Area) -> DataFrame:
    """Read an area's three load folders into one DataFrame, with a column for every field found.

    `load_type`, `source_file`, `problem` and the declared fields come first. A declared field is merged
    with its camelCase alias, and is null if no file has it. Bad data is not dropped: each unreadable file
    or non-object element yields a row with only its source and `problem`. The files go through a
    bronze load into scratch tables, so each is read once, and large files are read in chunks.
    """
    lake = Lakehouse.scratch(spark)
    files = read_landing(spark, landing_root, whole_up_to=RANGE_BYTES)
    bronze.append_exports(lake, filter_loadable_files(files, [area.name]))
    valid_df = lake.read(area.raw_table).withColumn(
        "record", parse_json(F.col("payload"))
    )
    quarantined_df = rename_columns(
        lake.read(bronze.QUARANTINE_TABLE), {"reason": "problem"}
    ).select(*_METADATA_COLUMNS)
    records = union_with_schema_drift(
        infer_columns(valid_df, _METADATA_COLUMNS[:2]), quarantined_df
    )
    for name in area.json_types:
        first_word, *other_words = name.split("_")
        aliases = (
            [first_word + "".join(word.title() for word in other_words)]
            if other_words
            else []
        )
        records = conform_column(
            records, name, aliases, F.lit(None).cast("string"), strict=False
        )
    leading_columns = [*_METADATA_COLUMNS, *area.json_types]
    return reorder_columns(
        records,
        leading_columns
        + [name for name in records.columns if name not in leading_columns],
    )


def infer_columns(
    records: DataFrame, keep: tuple[str, ...], most_columns: int = 1000
) -> DataFrame:
    """Select the `keep` columns plus one column per `record` field, cast to the narrowest lossless type.

    The inferred type is boolean, decimal or string, with nested values serialized as JSON. Case-insensitive
    name collisions are resolved by appending underscores. If there are more than `most_columns` fields,
    the least frequent are stored as strings in the `other_fields` map.
    """

    def as_text(value: Column) -> Column:
        return F.coalesce(
            scalar_text(value), F.when(~is_missing(value), to_json_text(value))
        )

    def add_column(name: str, column: Column) -> None:
        while name.lower() in map(str.lower, columns):
            name += "_"
        columns[name] = column

    records = records.withColumn("_fields", as_map(F.col("record")))
    fields = F.col("_fields")
    values_df = records.select(F.explode(fields).alias("name", "value")).filter(
        ~is_missing(F.col("value"))
    )
    value_type = json_type(F.col("value"))
    number_text = scalar_text(F.col("value"), ("number",))
    integer_digits, scale = (
        F.length(F.regexp_extract(number_text, r"^-?(\d+)\.?(\d*)\z", group))
        for group in (1, 2)
    )
    field_stats_df = values_df.groupBy("name").agg(
        F.bool_and(value_type == "boolean").alias("boolean"),
        F.bool_and(F.coalesce(integer_digits > 0, F.lit(False))).alias("decimal"),
        F.max(integer_digits).alias("whole"),
        F.max(scale).alias("fraction"),
        F.count("*").alias("records"),
    )
    top_fields = (
        field_stats_df.orderBy(F.desc("records"), "name")
        .limit(most_columns + 1)
        .collect()
    )
    columns: dict[str, Column] = {name: F.col(name) for name in keep}
    for stats in sorted(
        top_fields[:most_columns], key=lambda row: (not row.name.islower(), row.name)
    ):
        column = as_text(F.try_element_at(fields, F.lit(stats.name)))
        if stats.boolean:
            column = column.cast("boolean")
        elif stats.decimal and stats.whole + stats.fraction <= 38:
            column = column.cast(
                f"decimal({stats.whole + stats.fraction},{stats.fraction})"
            )
        add_column(stats.name, column)
    if len(top_fields) > most_columns:
        other_fields = F.map_filter(
            fields,
            lambda name, _: ~name.isin(
                [stats.name for stats in top_fields[:most_columns]]
            ),
        )
        add_column(
            "other_fields",
            F.transform_values(other_fields, lambda _, value: as_text(value)),
        )
    return records.select(*(column.alias(name) for name, column in columns.items()))
