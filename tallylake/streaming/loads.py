"""Streaming loads of files into bronze, and of raw records into silver and its summary."""

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.areas import TRANSACTION
from tallylake.functions.dates import month_partition, parse_date
from tallylake.ingest import bronze, uploads
from tallylake.operators.deltas import AggregateSpec, group_key
from tallylake.operators.joins import join_null_safe
from tallylake.operators.versions import drop_null_keys
from tallylake.payments import silver
from tallylake.payments.gold import MERCHANT_DAY
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS
from tallylake.plans import upload_load
from tallylake.session import materialized
from tallylake.sources.lakehouse import (
    StagedWrite,
    Lakehouse,
    build_partition_filter,
    get_partitions,
)
from tallylake.sources.merge import MergedTable
from tallylake.streaming.runner import start

LIVE_AREA = dataclasses.replace(TRANSACTION, silver_table="silver.transactions_live")
LIVE_SUMMARY_TABLE = "gold.settlement_daily_live"
VERSIONS_TABLE = "bronze.transaction_versions"
UPLOAD_AREA = dataclasses.replace(
    TRANSACTION,
    raw_table="bronze.transaction_upload_versions",
    silver_table="silver.uploaded_transactions_live",
)

VERSION_COLUMNS = (TRANSACTION.raw_key, *TRANSACTION.fields)

_ARRIVAL_ORDER_COLUMNS = ("ingestion_ts", "load_rank", "record_id")
_ARRIVAL_SCHEMA = "ingestion_ts timestamp, load_rank int, record_id bigint"
_LIVE_TOTALS = AggregateSpec(
    "transaction_count",
    {
        "settlement_total": "settlement_amount",
        "interchange_total": "interchange_amount",
    },
)


def ingest_files(
    lake: Lakehouse,
    files: DataFrame,
    checkpoint: str,
    every: str | None = None,
    run_time: dt.datetime | None = None,
) -> StreamingQuery:
    """Append records from incoming files to bronze, loading each file once. See `append_exports`."""
    bronze.ensure_tables(lake)
    return start(
        files,
        lambda batch_df, _: bronze.append_exports(lake, batch_df, run_time),
        checkpoint,
        every,
    )


def apply_corrections(
    lake: Lakehouse, raw: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert raw rows into the `LIVE_AREA` silver table, keeping it equal to a full rebuild.

    Each row is stored with its arrival order columns, so a late-arriving older version never
    overwrites a newer one.
    """
    table = silver.ensure_table(lake, LIVE_AREA, _ARRIVAL_SCHEMA)
    return start(
        raw,
        lambda batch_df, _: table.publish(_stage_batch(lake, batch_df)),
        checkpoint,
        every,
    )


def maintain_daily_summary(
    lake: Lakehouse, raw: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert as in `apply_corrections` and maintain daily merchant totals in `LIVE_SUMMARY_TABLE`.

    Each batch subtracts the rows it replaces from the totals and adds its own, so only changed
    merchant-days are written. Both tables get one merge per batch, the summary first. If the summary
    is one merge ahead, the job stopped between the two and the totals already include the replayed batch.
    """

    def with_key_and_partition(totals: DataFrame) -> DataFrame:
        return silver.with_year_month(
            totals.withColumn("group_key", group_key(*MERCHANT_DAY))
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged_merge = _stage_batch(lake, batch_df)
        if summary.last_merge() == table.last_merge():
            deltas = _LIVE_TOTALS.changed(
                _LIVE_TOTALS.of(table.signed_changes(staged_merge), MERCHANT_DAY)
            )
            with materialized(with_key_and_partition(deltas)) as deltas:
                updated_totals = _LIVE_TOTALS.applied(
                    summary.matching(deltas), deltas, MERCHANT_DAY
                ).drop("before")
                summary.publish(
                    summary.draft(
                        with_key_and_partition(updated_totals), check_key=False
                    )
                )
        table.publish(staged_merge)

    table = silver.ensure_table(lake, LIVE_AREA, _ARRIVAL_SCHEMA)
    summary = get_live_summary_table(lake)
    summary.ensure(
        with_key_and_partition(_LIVE_TOTALS.of(table.read(), MERCHANT_DAY)).schema
    )
    if summary.last_merge() < table.last_merge():
        raise ValueError(
            f"{lake.name(table.name)} has merges that its summary lacks; choose another prefix."
        )
    return start(raw, process_batch, checkpoint, every)


def get_live_summary_table(lake: Lakehouse) -> MergedTable:
    return MergedTable(
        lake,
        LIVE_SUMMARY_TABLE,
        ("group_key",),
        MONTH_PARTITION_COLUMNS,
        ("group_key", *_LIVE_TOTALS.value_counts),
    )


def _stage_batch(lake: Lakehouse, batch_df: DataFrame) -> StagedWrite:
    changes = silver.current_records(
        batch_df.withColumn("load_rank", silver.load_rank()),
        LIVE_AREA,
        _ARRIVAL_ORDER_COLUMNS,
        keep=_ARRIVAL_ORDER_COLUMNS,
    )
    return silver.table(lake, LIVE_AREA).draft(
        silver.with_year_month(changes), _ARRIVAL_ORDER_COLUMNS, check_key=False
    )


def drop_redeliveries(
    lake: Lakehouse, raw: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct transaction version, as raw text, to `VERSIONS_TABLE` exactly once.

    Batches are deduplicated against the table itself, with no time limit. Identical versions have
    the same date, so a batch reads only its own month partitions. Duplicates within a batch are
    removed before the shuffle, so a heavily duplicated record can't overload a single task.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_id = lake.next_load_id(VERSIONS_TABLE)
        with materialized(
            with_month_partition(
                drop_null_keys(batch_df, ["id"]).select(*VERSION_COLUMNS).distinct()
            ),
            lake.spark,
        ) as new_versions:
            if load_id > 1:
                # Semi-join the history to the batch first, so Spark can scan it without a shuffle.
                history = lake.read(VERSIONS_TABLE).filter(
                    build_partition_filter(
                        MONTH_PARTITION_COLUMNS,
                        get_partitions(new_versions, MONTH_PARTITION_COLUMNS),
                    )
                )
                duplicates = join_null_safe(
                    history,
                    new_versions.select(*VERSION_COLUMNS),
                    VERSION_COLUMNS,
                    "left_semi",
                )
                new_versions = join_null_safe(
                    new_versions,
                    duplicates.select(*VERSION_COLUMNS),
                    VERSION_COLUMNS,
                    "left_anti",
                )
            lake.extend(
                VERSIONS_TABLE,
                new_versions.withColumn("load_id", F.lit(load_id).cast("bigint")),
                partition_by,
            )

    def with_month_partition(versions: DataFrame) -> DataFrame:
        return versions.withColumn(
            "year_month", month_partition(parse_date(F.col("activity_date")))
        )

    partition_by = [*MONTH_PARTITION_COLUMNS, "load_id"]
    lake.ensure(
        VERSIONS_TABLE,
        with_month_partition(raw.select(*VERSION_COLUMNS)).schema.add(
            "load_id", "long"
        ),
        partition_by,
    )
    return start(raw, process_batch, checkpoint, every)


def load_upload_versions(
    lake: Lakehouse, requests: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Store incoming uploads and merge the transactions from every file version into `UPLOAD_AREA`.

    Re-uploading a file under the same name upserts its records and deletes none. The latest upload
    wins even if requests arrive out of order, and a replayed batch overwrites its own raw partition.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            uploads.validate_requests(batch_df).drop("principal"), lake.spark
        ) as validated_requests:
            uploads.store_validated_requests(lake, validated_requests)
            file_versions = validated_requests.filter(
                F.col("loadable") & (F.col("area") == UPLOAD_AREA.name)
            )
            staged_raw = lake.draft(
                UPLOAD_AREA.raw_table, upload_load.extract_raw_records(file_versions)
            )
        lake.attach(staged_raw, {"batch_id": batch_id})
        changes = silver.with_year_month(
            upload_load.get_current_records(staged_raw.rows, UPLOAD_AREA)
        )
        table.publish(
            table.draft(changes, upload_load.VERSION_ORDER_COLUMNS, check_key=False)
        )

    table = silver.ensure_table(lake, UPLOAD_AREA, upload_load.SOURCE_SCHEMA)
    return start(requests, process_batch, checkpoint, every)


def read_uploaded_transactions(lake: Lakehouse) -> DataFrame:
    """Read the `UPLOAD_AREA` transactions with their file's version count and whether they come from its current version."""
    files = (
        uploads.get_or_create_envelope_table(lake)
        .read()
        .select(
            "blob_path",
            F.col("upload_count").alias("file_versions"),
            F.col("request_id").alias("current_request"),
        )
    )
    is_current = (F.col("request_id") == F.col("current_request")).alias(
        "file_is_current"
    )
    return (
        lake.read(UPLOAD_AREA.silver_table)
        .join(files, "blob_path")
        .select(
            UPLOAD_AREA.key,
            *UPLOAD_AREA.fields,
            "blob_path",
            "request_id",
            "file_versions",
            is_current,
        )
    )
