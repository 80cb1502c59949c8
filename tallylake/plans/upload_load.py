"""Load the upload log into silver and the report feed, for senders that embed their records in the envelope."""

import dataclasses
import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.areas import AREAS, ENTITY, TRANSACTION, Area
from tallylake.functions.documents import (
    to_json_text,
    field,
    parse_json,
    as_records,
    with_parsed_json,
)
from tallylake.ingest import uploads
from tallylake.ingest.exports import explode_records, with_raw_fields
from tallylake.operations.run_log import RunLog
from tallylake.payments import silver, warehouse
from tallylake.plans import layers
from tallylake.plans.merges import merging
from tallylake.quality.counts import check_count
from tallylake.session import WriteMetrics, run_concurrently
from tallylake.sources.lakehouse import Lakehouse

VERSION_ORDER_COLUMNS = ("received_at", "request_id", "position")
SOURCE_SCHEMA = (
    "blob_path string, received_at timestamp, request_id bigint, position int"
)

_MERGED_LOAD_PROPERTY = "merged_load"


def get_upload_area(area: Area) -> Area:
    """Return a copy of `area` that points to its upload tables, which are separate from those for landed files."""
    return dataclasses.replace(
        area,
        raw_table=f"bronze.uploaded_{area.name}_raw",
        silver_table=f"silver.uploaded_{area.name}",
    )


def load_uploads(
    lake: Lakehouse, requests: DataFrame, areas: Sequence[Area] = AREAS
) -> dict[Area, DataFrame]:
    """Store new uploads, load their records into the raw and silver tables, and return each area's silver table.

    Each step resumes from the last load in its target table, so reruns are idempotent. The latest
    record for a key is its last occurrence in the most recent upload that contains it.
    """
    envelopes = uploads.store_uploads(lake, requests)
    last_load_id = lake.next_load_id(uploads.REQUEST_LOG_TABLE) - 1
    run_concurrently(
        lake.spark,
        *[
            partial(_load_area, lake, get_upload_area(area), envelopes, last_load_id)
            for area in areas
        ],
    )
    return {area: silver.read(lake, get_upload_area(area)) for area in areas}


def uploads_to_report(
    lake: Lakehouse,
    requests: DataFrame,
    run_time: dt.datetime | None = None,
    feed_start: dt.date = warehouse.FEED_START,
) -> DataFrame:
    """Load all new uploads, propagate the changes to gold, the warehouse and the report feed, and return the feed.

    These layers support only one source, so use separate lakehouses for uploads and landed files.
    """
    with RunLog(lake, "uploads_to_report") as log:
        with log.stage("merge"):
            silver_dfs = load_uploads(lake, requests)
        layers.refresh(
            lake,
            get_upload_area(TRANSACTION),
            silver.entities_to_merchants(silver_dfs[ENTITY]),
            run_time,
            log,
            feed_start,
        )
    return warehouse.read_report_feed(lake)


def extract_raw_records(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per record, with its JSON `payload`, source upload and `position`."""
    lineage_columns = ["blob_path", "received_at", "request_id"]
    parsed_df = with_parsed_json(envelopes, F.col("body"))
    records_df = explode_records(
        parsed_df, as_records(field(F.col("document"), "records")), lineage_columns
    )
    return records_df.select(
        *lineage_columns, "position", to_json_text(F.col("record")).alias("payload")
    )


def get_current_records(raw_df: DataFrame, area: Area) -> DataFrame:
    """Return the latest typed record per non-null key from the output of `extract_raw_records`."""
    return (
        _get_latest_records(raw_df, area)
        .filter(F.col(area.key).isNotNull())
        .drop("copies")
    )


def _get_latest_records(raw_df: DataFrame, area: Area) -> DataFrame:
    """Return the latest typed record per key, including the null key, with its raw row count in `copies`."""
    parsed_df = with_raw_fields(
        raw_df.withColumn("record", parse_json(F.col("payload"))), area
    )
    latest_record = F.max(
        F.struct(*VERSION_ORDER_COLUMNS, "blob_path", *area.fields)
    ).alias("latest")
    latest_df = (
        parsed_df.groupBy(area.raw_key)
        .agg(latest_record, F.count("*").alias("copies"))
        .select("*", "latest.*")
    )
    return latest_df.select(
        *silver.typed_columns(area), "blob_path", *VERSION_ORDER_COLUMNS, "copies"
    )


def _load_area(
    lake: Lakehouse, area: Area, envelopes: DataFrame, last_load_id: int
) -> None:
    """Append new loads to the raw table, merge pending loads into silver, and reconcile row counts."""
    last_appended_id = lake.next_load_id(area.raw_table) - 1
    if last_appended_id < last_load_id:
        new_envelopes = envelopes.filter(
            (F.col("load_id") > last_appended_id)
            & (F.col("area") == area.name)
            & F.col("loadable")
        )
        lake.append(
            area.raw_table, extract_raw_records(new_envelopes), load_id=last_load_id
        )
    last_merged_id = int(lake.bookmark(area.silver_table, _MERGED_LOAD_PROPERTY) or 0)
    if last_merged_id == last_load_id:
        return
    if area.dates:
        silver.ensure_table(lake, area, SOURCE_SCHEMA)
    raw_df = lake.read(area.raw_table).filter(F.col("load_id") > last_merged_id)
    key = F.col(area.key)
    metrics = WriteMetrics(rows=F.sum("copies"))

    def observe_and_drop_null_keys(df: DataFrame) -> DataFrame:
        return metrics(df).filter(key.isNotNull()).drop("copies")

    with merging(
        lake,
        area,
        _get_latest_records(raw_df, area),
        VERSION_ORDER_COLUMNS,
        observe_and_drop_null_keys,
    ):
        check_count(
            f"new raw {area.name} rows behind silver's", metrics["rows"], raw_df.count()
        )
    lake.set_bookmark(area.silver_table, _MERGED_LOAD_PROPERTY, last_load_id)
