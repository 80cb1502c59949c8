"""Predefined queries that run the models against a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.dates import start_of_day
from tallylake.models import churn, durations, forecast, segments
from tallylake.payments.inputs import merchants, posted
from tallylake.sources.tables import read_table


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-quarter churn probability of each customer paying in December 2024."""
    return churn.churn_risk(
        read_table(spark, data_dir, "subscription_facts"), dt.date(2024, 12, 31)
    )


def transaction_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily transaction counts per division for the first four weeks of December 2024."""
    return forecast.volume_forecast(
        posted(spark, data_dir),
        merchants(spark, data_dir),
        dt.date(2023, 7, 1),
        dt.date(2024, 11, 30),
    )


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duration of each load since March 2025, and flag those far slower than expected."""
    return durations.expected_durations(
        read_table(spark, data_dir, "load_runs"), start_of_day(dt.date(2025, 3, 1))
    )


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into five segments by volume, ticket size and refund share."""
    return segments.merchant_segments(posted(spark, data_dir))
