"""Readers that load the payment jobs' input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.areas import MERCHANT_FEE
from tallylake.payments import silver
from tallylake.sources.tables import read_table


def posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing silver transactions."""
    return read_table(spark, data_dir, "posted_transactions")


def pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions that haven't been merged yet."""
    return read_table(spark, data_dir, "transaction_raw")


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current attributes of every merchant with master data."""
    return silver.current_merchants(read_table(spark, data_dir, "entity_raw"))


def load_current_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current version of every billed fee."""
    return silver.current_records(
        read_table(spark, data_dir, "merchant_fee_raw"), MERCHANT_FEE
    )
