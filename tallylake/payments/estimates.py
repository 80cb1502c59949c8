"""Approximate distinct counts and percentiles, using mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start
from tallylake.functions.money import MONEY
from tallylake.operators.joins import join_skewed
from tallylake.operators.versions import drop_null_keys
from tallylake.payments.gold import MERCHANT_DAY

MERCHANT_SKETCHES = "gold.merchant_sketches_daily"

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# KLL accuracy: rank error is below 0.1% with 99% confidence.
_QUANTILE_ACCURACY = 4096

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_merchant_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of active merchants for each day.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        drop_null_keys(transactions, MERCHANT_DAY)
        .groupBy("activity_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg(F.xxhash64("merchant_id"), _HLL_LG_CONFIG_K).alias(
                "merchants"
            ),
        )
    )


def active_merchants(sketches_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct merchants for each day with transactions and for the trailing `window_days` ending on it."""
    exploded_df = sketches_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("age")
    )
    is_same_day = F.col("age") == 0
    return (
        exploded_df.groupBy(F.date_add("activity_date", "age").alias("activity_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("merchants"))).alias(
                "merchants_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias(
                f"merchants_{window_days}d"
            ),
        )
        .filter(F.col("transaction_count").isNotNull())
    )


def ticket_percentiles(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Estimate the `PERCENTILES` of sale amounts per industry and month.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    sales_df = transactions.filter(F.col("gross_amount") > 0)
    cents = (F.col("gross_amount") * 100).cast("bigint")
    sketches_df = (
        join_skewed(
            sales_df,
            merchants.select("merchant_id", "industry_category"),
            ["merchant_id"],
        )
        .groupBy(
            "industry_category", month_start("activity_date").alias("activity_month")
        )
        .agg(
            F.count("*").alias("sale_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_ACCURACY).alias("amounts"),
        )
    )
    percentiles = {
        name: (
            F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)).cast(
                "decimal(20,0)"
            )
            / 100
        ).cast(MONEY)
        for name, rank in PERCENTILES.items()
    }
    return sketches_df.withColumns(percentiles).drop("amounts")
