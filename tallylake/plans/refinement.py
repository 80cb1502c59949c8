"""Bronze to silver: deduplicate to the latest record per key, cast, merge, and reconcile row counts."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import Area
from tallylake.ingest import bronze
from tallylake.operations.run_log import Stage
from tallylake.payments import silver
from tallylake.plans.merges import merging
from tallylake.quality.counts import check_count
from tallylake.session import WriteMetrics
from tallylake.sources.lakehouse import Lakehouse

# Sort order that determines the latest landed record for a key.
FILE_ORDER_COLUMNS = ("load_rank", "modified_at", "source_file", "position")

# Metadata and helper columns used while loading silver; added fields must not use these names.
RESERVED_NAMES = (
    *FILE_ORDER_COLUMNS,
    *("ingestion_ts", "load_id", "record_key", "record", "payload", "copies", "landed"),
    *("year_month", "merge_no", "deleted", "sign"),
)

_LINEAGE_SCHEMA = "ingestion_ts timestamp"
_RANKED_LINEAGE_SCHEMA = f"{_LINEAGE_SCHEMA}, load_rank int, modified_at timestamp, source_file string, position int"
_MERGED_LOAD_PROPERTY = "merged_load"


def rank_by_file(lake: Lakehouse, area: Area) -> None:
    """Create a silver table where `FILE_ORDER_COLUMNS` determines the latest record, regardless of load order.

    Each row stores these columns, including its source file, so the result doesn't depend on how
    files are batched into loads. In other silver tables, a later load always takes precedence.
    """
    if area.dates:
        silver.ensure_table(lake, area, _RANKED_LINEAGE_SCHEMA)
    else:
        lake.ensure(
            area.silver_table, silver.initial_table_schema(area, _RANKED_LINEAGE_SCHEMA)
        )
    if not _has_file_order_columns(lake, area):
        raise ValueError(
            f"{lake.name(area.silver_table)} doesn't know its rows' files; choose another prefix."
        )


def merged_load(lake: Lakehouse, area: Area) -> int:
    """Return the ID of the last bronze load merged into an area's silver table, or 0 if there is none."""
    return int(lake.bookmark(area.silver_table, _MERGED_LOAD_PROPERTY) or 0)


def refine(
    lake: Lakehouse,
    area: Area,
    stage: Stage | None = None,
    through: int | None = None,
    review: Callable[[DataFrame, int], object] | None = None,
) -> int:
    """Merge an area's new bronze loads into silver, optionally up to load `through`, and return the merged key count.

    Loads are tracked by ID, so run times may repeat or be out of order. Each deduplicated row carries
    its raw row count, and the total is validated against the source files' record counts as part of
    the write. Metrics are recorded on `stage`, which is saved before silver is updated.
    The `review` callback runs first, with the new raw rows and the ID of the last merged load.
    """
    last_merged_id = merged_load(lake, area)
    through = bronze.get_last_load_id(lake) if through is None else through
    if through <= last_merged_id and lake.exists(area.silver_table):
        return 0
    if area.dates:
        silver.ensure_table(lake, area)
    area = silver.with_stored_schema(lake, area)
    load_filter = bronze.in_load_range(last_merged_id, through)
    if review:
        review(
            bronze.with_declared_fields(
                bronze.read_keyed_rows(lake, area).filter(load_filter), area
            ),
            last_merged_id,
        )
    key = F.col(area.key)
    raw_row_count = F.col("copies")
    metrics = WriteMetrics(
        keys=F.count(key),
        rows=F.sum(raw_row_count),
        keyless=F.sum(F.when(key.isNull(), raw_row_count)),
        landed=F.sum("landed"),
    )

    def observe_and_drop_null_keys(df: DataFrame) -> DataFrame:
        return metrics(df).filter(key.isNotNull()).drop("copies", "landed")

    version_columns = FILE_ORDER_COLUMNS if _has_file_order_columns(lake, area) else ()
    with merging(
        lake,
        area,
        get_latest_records(lake, area, load_filter),
        version_columns,
        observe_and_drop_null_keys,
    ) as get_merge_stats:
        check_count(
            f"new raw {area.name} rows behind silver's",
            metrics["rows"],
            metrics["landed"],
        )
        if stage:
            merge_stats = get_merge_stats()
            stage.row_count, stage.amount = metrics["rows"], Decimal(merge_stats.amount)
            stage.counts.update(
                raw_rows=metrics["rows"],
                null_key_rows=metrics["keyless"],
                inserted=merge_stats.inserted,
                updated=metrics["keys"] - merge_stats.inserted,
                amounts=merge_stats.amounts,
            )
            stage.save()
    lake.set_bookmark(area.silver_table, _MERGED_LOAD_PROPERTY, through)
    return metrics["keys"]


def get_latest_records(lake: Lakehouse, area: Area, load_filter: Column) -> DataFrame:
    """Return the latest typed record per key in the selected bronze loads, with its raw row count in `copies`.

    Only the latest record is parsed. The result also has a null-key row, whose `landed` column holds
    the total record count of the loads' source files.
    """
    use_file_order = _has_file_order_columns(lake, area)
    record = F.struct(
        *(() if use_file_order else ("load_id",)),
        *FILE_ORDER_COLUMNS,
        "ingestion_ts",
        "payload",
    ).alias("latest")
    raw_df = (
        bronze.read(lake, area.raw_table)
        .filter(load_filter)
        .withColumn("load_rank", silver.load_rank())
    )
    files_df = bronze.read(lake, bronze.LOADED_FILES_TABLE).filter(
        load_filter & (F.col("source_area") == area.name)
    )
    latest_df = (
        raw_df.select("record_key", record)
        .unionByName(files_df.select("record_count"), allowMissingColumns=True)
        .groupBy("record_key")
        .agg(
            F.max("latest").alias("latest"),
            F.count("latest").alias("copies"),
            F.sum("record_count").alias("landed"),
        )
    )
    parsed_df = bronze.with_declared_fields(
        latest_df.select("record_key", "latest.*", "copies", "landed"), area
    )
    lineage_columns = ("ingestion_ts", *(FILE_ORDER_COLUMNS if use_file_order else ()))
    return parsed_df.select(
        *silver.typed_columns(area), *lineage_columns, "copies", "landed"
    )


def _has_file_order_columns(lake: Lakehouse, area: Area) -> bool:
    return lake.exists(area.silver_table) and set(FILE_ORDER_COLUMNS) <= set(
        lake.read(area.silver_table).columns
    )
