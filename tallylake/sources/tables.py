"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory under a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Fixed as-of timestamp for the built-in queries, so that their results are reproducible.
AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

AMOUNT_COLUMNS = (
    "gross_amount",
    "settlement_amount",
    "interchange_amount",
    "processor_fee",
    "network_fee",
    "merchant_fee",
)

_LOAD_METADATA_SCHEMA = "load_type string, source_file string, ingestion_ts timestamp"

SCHEMAS = {
    "upload_requests": "request_id bigint, received_at timestamp, principal string, body string",
    "landing_files": (
        "path string, blob_type string, modified_at timestamp, size_bytes bigint, content string, workbook binary"
    ),
    "load_runs": (
        "run_id bigint, area string, path string, started_at timestamp, duration_s bigint, status string, "
        "row_count bigint"
    ),
    "transaction_raw": (
        "record_id bigint, id string, merchant_id string, activity_date string, "
        f"{', '.join(f'{amount} string' for amount in AMOUNT_COLUMNS)}, {_LOAD_METADATA_SCHEMA}"
    ),
    "merchant_fee_raw": (
        f"record_id bigint, fee_id string, merchant_id string, activity_date string, fee_amount string, {_LOAD_METADATA_SCHEMA}"
    ),
    "entity_raw": (
        "record_id bigint, entity_id string, merchant_name string, division_name string, "
        f"industry_category string, {_LOAD_METADATA_SCHEMA}"
    ),
    "posted_transactions": (
        "transaction_id string, merchant_id string, activity_date date, "
        f"{', '.join(f'{amount} decimal(18,2)' for amount in AMOUNT_COLUMNS)}, ingestion_ts timestamp"
    ),
    "sheet_cells": "workbook string, sheet string, row_no int, col_no int, value string",
    "dim_customer": "business_key string, business_name string, parent_name string",
    "subscription_facts": (
        "customer_name string, erp_id string, product string, revenue_date date, mrr decimal(18,2), churn_flag int"
    ),
    "commission_facts": (
        "business_key string, payment_date date, payment_type string, currency string, gross_commission decimal(18,2)"
    ),
    "fx_rates": "rate_month date, currency string, rate_to_usd decimal(18,6)",
    "rate_workbooks": "file_id bigint, path string, workbook binary",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
