"""Schema evolution for an existing silver table when exports add or rename fields.

Bronze retains every field of every record, so history can be backfilled without rereading landing files.
"""

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallylake.areas import AddedField, Area
from tallylake.ingest import bronze
from tallylake.ingest.exports import ADDED_FIELD_PARSERS
from tallylake.operations.run_log import RunLog
from tallylake.payments import silver
from tallylake.plans.merges import merging
from tallylake.plans.refinement import RESERVED_NAMES, get_latest_records, merged_load
from tallylake.quality.counts import check_count
from tallylake.session import WriteMetrics, materialized
from tallylake.sources.lakehouse import Lakehouse


def evolve_schema(
    lake: Lakehouse,
    area: Area,
    added_fields: Sequence[AddedField] = (),
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> int:
    """Add `added_fields` and source field `aliases` to the silver transaction or fee table, and backfill it.

    Returns the number of backfilled rows; only those are written. The new schema is persisted with
    the table, so all later loads use it, and downstream layers pick up restated amounts at their next
    refresh. Readers see the new columns only after the backfill. Rerun this after an interruption;
    repeating a completed change is a no-op.
    """
    table, area = silver.table(lake, area), _extend_area_schema(
        silver.with_stored_schema(lake, area), added_fields, aliases or {}
    )
    with RunLog(lake, "schema_evolution") as log, log.stage("backfill") as stage:
        table.add_columns(
            StructType(
                [
                    StructField(field.name, DataType.fromDDL(field.data_type))
                    for field in area.added
                ]
            )
        )
        silver.save_schema_changes(lake, area)
        value_columns = [*area.fields, *(field.name for field in area.added)]
        reparsed_df = get_latest_records(
            lake, area, bronze.in_load_range(0, merged_load(lake, area))
        ).drop("copies", "landed")
        # Rows merged from sources other than these loads have a different ingestion time and are left unchanged.
        existing_df = table.state().select(
            area.key, "ingestion_ts", F.struct(*value_columns).alias("_stored")
        )
        changed_df = reparsed_df.join(existing_df, [area.key, "ingestion_ts"]).filter(
            F.struct(*value_columns) != F.col("_stored")
        )
        metrics = WriteMetrics(rows=F.count("*"))
        with materialized(metrics(changed_df.drop("_stored"))) as backfill_df:
            stage.row_count = metrics["rows"]
            if stage.row_count:
                with merging(lake, area, backfill_df) as get_merge_metrics:
                    check_count(
                        "rows that the backfill adds", get_merge_metrics().inserted, 0
                    )
        table.show(table.state().columns)
    return stage.row_count


def _extend_area_schema(
    area: Area, added_fields: Sequence[AddedField], aliases: Mapping[str, Sequence[str]]
) -> Area:
    all_added_fields = tuple(dict.fromkeys((*area.added, *added_fields)))
    added_names = [field.name.lower() for field in all_added_fields]
    reserved_names = {*RESERVED_NAMES, area.key, area.raw_key, *area.fields}
    for field in all_added_fields:
        if (
            not field.name.isidentifier()
            or field.name.lower() in reserved_names
            or added_names.count(field.name.lower()) > 1
        ):
            raise ValueError(
                f"{field.name} can't be added: the name is taken, or is no plain column name."
            )
        if field.data_type not in ADDED_FIELD_PARSERS:
            raise ValueError(
                f"{field.name} can't be added: its type must be one of {', '.join(ADDED_FIELD_PARSERS)}."
            )
    if unknown_fields := aliases.keys() - set(area.fields):
        raise ValueError(
            f"Only the declared fields, without the key, can have other spellings; not {sorted(unknown_fields)}."
        )
    alias_pairs = [
        (name, alias)
        for name, field_aliases in aliases.items()
        for alias in field_aliases
    ]
    return dataclasses.replace(
        area,
        added=all_added_fields,
        spellings=tuple(dict.fromkeys((*area.spellings, *alias_pairs))),
    )
