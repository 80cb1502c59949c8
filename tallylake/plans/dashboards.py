"""Precomputed metrics for the three dashboards, so that reports only need to filter rows.

The extract has one row per `dashboard`, `month`, `dimension`, `member` and `metric`. The overview
holds company totals, the analysis breaks them down by division, industry, product and payment type, and
the drill-down covers individual merchants and parent companies. A null member means "unknown".
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start
from tallylake.functions.money import CONVERTED, annualize, ratio_or_zero, total
from tallylake.operators.joins import join_dimension, join_skewed
from tallylake.payments.gold import settlement_summary
from tallylake.revenue import commission
from tallylake.revenue.customers import get_parent_by_key
from tallylake.revenue.measures import CUSTOMER_COLUMN
from tallylake.session import estimate_scan_bytes
from tallylake.sources.lakehouse import Lakehouse

EXTRACTS = "reporting.dashboard_extracts"

_KEYS = ["dashboard", "month", "dimension", "member"]

# Each write task sorts its unpivoted rows, which take far more space than the stored facts they are derived from.
_FACT_BYTES_PER_TASK = 2**23


def write_extracts(
    lake: Lakehouse,
    transactions: DataFrame,
    merchants: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Overwrite the extract, partitioned by dashboard. Each fact table is read and aggregated once."""
    parents = get_parent_by_key(dim_customer)
    extract_df = (
        _unpivot_metrics(_payment_metrics(transactions, merchants), transactions)
        .unionByName(
            _unpivot_metrics(
                _subscription_metrics(subscriptions, parents), subscriptions
            )
        )
        .unionByName(
            _unpivot_metrics(_commission_metrics(payments, rates, parents), payments)
        )
    )
    lake.publish(lake.draft(EXTRACTS, extract_df, ["dashboard"], rebalance=False))
    return lake.read(EXTRACTS).select(*extract_df.columns)


def _payment_metrics(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    monthly_df = settlement_summary(
        transactions.withColumn("month", month_start("activity_date")),
        ["month", "merchant_id"],
    )
    metrics = {
        "transaction_count": F.sum("transaction_count"),
        "active_merchants": F.count("merchant_id"),
        "settlement_total": total("settlement_total"),
        "interchange_total": total("interchange_total"),
        "tcm": ratio_or_zero(total("interchange_total"), total("settlement_total")),
    }
    dashboard_by_dimension = {
        "division_name": "analysis",
        "industry_category": "analysis",
        "merchant_id": "drilldown",
    }
    return _aggregate_metrics(
        join_dimension(monthly_df, merchants, "merchant_id"),
        dashboard_by_dimension,
        metrics,
    )


def _subscription_metrics(subscriptions: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute subscription metrics, pre-aggregating by customer to avoid the row expansion of distinct counts."""

    def aggregate_by_dimension(
        rows: DataFrame, dashboard: str, dimension: str, member: Column
    ) -> DataFrame:
        customers = rows.groupBy("month", member.alias("member"), CUSTOMER_COLUMN).agg(
            total("mrr").alias("mrr"),
            F.bool_or("paying").alias("paying"),
            F.bool_or("churned").alias("churned"),
        )
        metrics_df = customers.groupBy("month", "member").agg(*_cast_metrics(metrics))
        return metrics_df.withColumns(
            {"dashboard": F.lit(dashboard), "dimension": F.lit(dimension)}
        )

    is_paying = F.col("mrr") > 0
    monthly_df = subscriptions.groupBy(
        month_start("revenue_date").alias("month"),
        F.col("erp_id").alias("business_key"),
        CUSTOMER_COLUMN,
        "product",
    ).agg(
        total("mrr").alias("mrr"),
        F.bool_or(is_paying).alias("paying"),
        F.bool_or(is_paying & (F.col("churn_flag") == 1)).alias("churned"),
    )
    metrics = {
        "arr": annualize(total("mrr")),
        "paying_customers": F.count_if("paying"),
        "churned_customers": F.count_if("churned"),
    }
    breakdowns = [
        aggregate_by_dimension(monthly_df, "overview", "company", F.lit("all")),
        aggregate_by_dimension(monthly_df, "analysis", "product", F.col("product")),
        aggregate_by_dimension(
            join_skewed(monthly_df, parents, ["business_key"]),
            "drilldown",
            "parent_name",
            F.col("parent_name"),
        ),
    ]
    return reduce(DataFrame.unionByName, breakdowns)


def _commission_metrics(
    payments: DataFrame, rates: DataFrame, parents: DataFrame
) -> DataFrame:
    commission_df = commission.convert_commission(
        payments, rates, ["payment_month", "business_key", "payment_type"]
    )
    metrics = {
        "commission_usd": F.sum("commission_usd"),
        "unconverted_payments": F.sum(
            F.col("unconverted_rows") + F.col("conflict_rows")
        ),
    }
    monthly_df = join_dimension(commission_df, parents, "business_key").withColumn(
        "month", month_start("payment_month")
    )
    return _aggregate_metrics(
        monthly_df, {"payment_type": "analysis", "parent_name": "drilldown"}, metrics
    )


def _aggregate_metrics(
    rows: DataFrame,
    dashboard_by_dimension: Mapping[str, str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `metrics` per month, both company-wide and by each dimension in `dashboard_by_dimension`."""

    def build_grouping(dashboard: str, dimension: str, member: Column) -> Column:
        return F.struct(
            F.lit(dashboard).alias("dashboard"),
            F.lit(dimension).alias("dimension"),
            member.alias("member"),
        )

    groupings = [
        build_grouping("overview", "company", F.lit("all")),
        *[
            build_grouping(dashboard, name, F.col(name))
            for name, dashboard in dashboard_by_dimension.items()
        ],
    ]
    return (
        rows.select("*", F.inline(F.array(*groupings)))
        .groupBy(*_KEYS)
        .agg(*_cast_metrics(metrics))
    )


def _cast_metrics(metrics: Mapping[str, Column]) -> list[Column]:
    return [metric.cast(CONVERTED).alias(name) for name, metric in metrics.items()]


def _unpivot_metrics(metrics_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Unpivot to one row per `metric`, scaling the partition count with the estimated size of `fact_df`."""
    parallelism = fact_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(estimate_scan_bytes(fact_df) / _FACT_BYTES_PER_TASK)
    )
    return metrics_df.repartition(num_partitions, "member", "month").unpivot(
        _KEYS, None, "metric", "value"
    )
