"""Predefined ingestion queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.areas import TRANSACTION
from tallylake.ingest import bronze, exports, uploads
from tallylake.ingest.initial_export import export_history
from tallylake.operators.shaping import repartition_to_cores
from tallylake.payments import silver
from tallylake.session import new_scratch_dir
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing
from tallylake.sources.tables import AS_OF, read_table, table_path


def request_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caller's roles for each upload request, for access reviews. No other claims are exposed."""
    return uploads.with_roles(read_table(spark, data_dir, "upload_requests")).select(
        "request_id", "roles", "can_write"
    )


def upload_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the upload log, returning each request's HTTP status, reason and destination path."""
    validated = uploads.validate_requests(
        read_table(spark, data_dir, "upload_requests")
    )
    return validated.select("request_id", "status", "reason", "blob_path")


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the accepted uploads, and return the latest envelope for each path."""
    requests = repartition_to_cores(
        read_table(spark, data_dir, "upload_requests"), "request_id"
    )
    envelopes = uploads.store_uploads(Lakehouse.scratch(spark), requests)
    return envelopes.select(
        "blob_path",
        "upload_type",
        "area",
        "request_id",
        "received_at",
        "body",
        "upload_count",
        "loadable",
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files for all areas, and return the records of the three raw tables."""
    lake = Lakehouse.scratch(spark)
    bronze.load_landing(lake, table_path(data_dir, "landing_files"), AS_OF)
    return bronze.read_raw_records(lake).select(
        "source_file",
        "position",
        "source_area",
        "load_type",
        "record_key",
        "payload",
        "ingestion_ts",
        "ingestion_date",
    )


def drifted_json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize exported transaction records to a fixed schema, and list each record's unexpected fields."""
    files = exports.filter_loadable_files(
        read_landing(spark, table_path(data_dir, "landing_files")), [TRANSACTION.name]
    )
    records = exports.with_raw_fields(exports.file_records(files), TRANSACTION)
    extra_fields = exports.extra_fields(TRANSACTION).alias("extra_fields")
    return records.select(
        "source_file", "position", *silver.typed_columns(TRANSACTION), extra_fields
    )


def initial_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posted transactions as JSON files for the initial load, then read them back and return them."""
    return export_history(
        read_table(spark, data_dir, "posted_transactions"),
        new_scratch_dir(spark),
        AS_OF,
    )
