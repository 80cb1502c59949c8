"""Gold layer: the reporting star schema, rebuilt from silver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION
from tallylake.functions.money import ratio_or_zero, coalesce_zero, ratio_or_null, total
from tallylake.operators.joins import join_dimension
from tallylake.operators.versions import drop_null_keys
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS, with_year_month
from tallylake.session import run_concurrently
from tallylake.sources.lakehouse import Lakehouse

FACT_TRANSACTIONS = "gold.fact_transactions"
DIM_MERCHANT = "gold.dim_merchant"
DIM_FEE_PROFILE = "gold.dim_fee_profile"
SUMMARY_DAILY = "gold.payments_summary_daily"

MERCHANT_DAY = ("merchant_id", "activity_date")

# Exclusive upper bound of each tier's merchant fee rate, as a share of gross volume.
FEE_TIERS = {"low": 0.025, "standard": 0.03, "high": float("inf")}


def cost_margin(interchange: str, settlement: str) -> Column:
    """Return the transaction cost margin, `tcm`: the ratio of interchange to settlement."""
    return ratio_or_zero(F.col(interchange), F.col(settlement)).alias("tcm")


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """Build the fact table: one row per transaction, with its cost margin."""
    return transactions.select(
        TRANSACTION.key,
        *TRANSACTION.fields,
        cost_margin("interchange_amount", "settlement_amount")
    )


def dim_merchant(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build the dimension of merchants with transactions. Those without master data get null attributes."""
    merchant_ids_df = (
        drop_null_keys(transactions, ["merchant_id"]).select("merchant_id").distinct()
    )
    return join_dimension(merchant_ids_df, merchants, "merchant_id")


def settlement_summary(
    transactions: DataFrame, by: Sequence[str] = MERCHANT_DAY
) -> DataFrame:
    """Aggregate count, settlement, interchange and cost margin per group (merchant and day by default)."""
    totals_df = transactions.groupBy(*by).agg(
        F.count("*").alias("transaction_count"),
        total("settlement_amount").alias("settlement_total"),
        total("interchange_amount").alias("interchange_total"),
    )
    return totals_df.select("*", cost_margin("interchange_total", "settlement_total"))


def dim_fee_profile(transactions: DataFrame, fees: DataFrame) -> DataFrame:
    """Build the fee and cost profile of each merchant with transactions or billed fees.

    Rates are shares of gross volume, and are null unless it is positive. `fee_tier` buckets the
    merchant fee rate by `FEE_TIERS`, and `billed_share` is the ratio of billed fees to the fees
    charged on transactions. The two inputs are unioned and aggregated once to avoid join
    fan-out.
    """
    charged_df = transactions.select(
        "merchant_id", *TRANSACTION.amounts, F.lit(False).alias("billed")
    )
    billed_df = fees.select(
        "merchant_id",
        "fee_amount",
        F.col("activity_date").alias("fee_date"),
        F.lit(True).alias("billed"),
    )
    costs = [
        coalesce_zero(total(name))
        for name in ("interchange_amount", "processor_fee", "network_fee")
    ]
    profile_df = (
        drop_null_keys(
            charged_df.unionByName(billed_df, allowMissingColumns=True), ["merchant_id"]
        )
        .groupBy("merchant_id")
        .agg(
            F.count_if(~F.col("billed")).alias("transaction_count"),
            coalesce_zero(total("gross_amount")).alias("gross_amount_total"),
            coalesce_zero(total("merchant_fee")).alias("merchant_fee_total"),
            coalesce_zero(costs[0] + costs[1] + costs[2]).alias("cost_total"),
            F.count_if("billed").alias("billed_fee_count"),
            coalesce_zero(total("fee_amount")).alias("billed_fee_total"),
            F.min("fee_date").alias("first_fee_date"),
            F.max("fee_date").alias("last_fee_date"),
        )
    )
    gross_total = F.col("gross_amount_total")
    fee_rate = F.col("merchant_fee_rate")
    fee_tier = F.coalesce(
        *[F.when(fee_rate < limit, name) for name, limit in FEE_TIERS.items()],
        F.lit("unrated")
    )
    return profile_df.withColumns(
        {
            "merchant_fee_rate": ratio_or_null(
                F.col("merchant_fee_total"), gross_total
            ),
            "cost_rate": ratio_or_null(F.col("cost_total"), gross_total),
            "billed_share": ratio_or_null(
                F.col("billed_fee_total"), F.col("merchant_fee_total")
            ),
        }
    ).withColumn("fee_tier", fee_tier)


def rebuild_star_schema(
    lake: Lakehouse, transactions: DataFrame, merchants: DataFrame
) -> list[DataFrame]:
    """Overwrite the fact table and the merchant dimension, and return both as read back from storage."""
    staged_writes = run_concurrently(
        lake.spark,
        lambda: lake.draft(
            FACT_TRANSACTIONS,
            with_year_month(fact_transactions(transactions)),
            MONTH_PARTITION_COLUMNS,
            rebalance=False,
        ),
        lambda: lake.draft(DIM_MERCHANT, dim_merchant(transactions, merchants)),
    )
    lake.publish(*staged_writes)
    return [
        lake.read(staged_write.table).drop(*MONTH_PARTITION_COLUMNS)
        for staged_write in staged_writes
    ]
