"""Tests for per-task data volume in the dashboard extract."""

import re

from pyspark.sql import functions as F

from tallylake.plans import dashboards
from tests.support import rows, table, written_plans
from tests.test_layers import merchants


def test_extract_counts_customers_without_row_expansion_and_partitions_by_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(dashboards, "_FACT_BYTES_PER_TASK", 80, raising=False)
    subscriptions_df = spark.range(1000).selectExpr(
        "string(nullif(id % 10, 0)) AS customer_name",
        "string(id) AS erp_id",
        "string(id % 4) AS product",
        "DATE '2024-01-31' AS revenue_date",
        "CAST(1 AS decimal(18,2)) AS mrr",
        "0 AS churn_flag",
    )
    transactions_df, *other_dfs = [
        table(spark, name, [])
        for name in (
            "posted_transactions",
            "commission_facts",
            "fx_rates",
            "dim_customer",
        )
    ]
    with written_plans() as plans:
        metrics_df = dashboards.write_extracts(
            lake, transactions_df, merchants(spark), subscriptions_df, *other_dfs
        )
    (plan,) = plans.values()
    assert "distinct" not in plan and re.search(
        r"hashpartitioning\(member#\d+, month#\d+, \d{3,}\)", plan
    )
    assert rows(
        metrics_df.filter(F.col("metric") == "paying_customers"),
        "dimension",
        "member",
        "value",
    ) == [
        ("company", "all", 10),
        ("parent_name", None, 10),
        *[("product", str(n), 5) for n in range(4)],
    ]
