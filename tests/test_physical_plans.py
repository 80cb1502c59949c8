"""Tests for the physical plan properties that determine whether the jobs scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tallylake.__main__ import discover_queries
from tallylake.areas import TRANSACTION
from tallylake.finance import profitability
from tallylake.ingest import uploads
from tallylake.operations import monitoring
from tallylake.operators.shaping import repartition_to_cores
from tallylake.payments import estimates, inputs, silver, warehouse
from tallylake.revenue import commission
from tallylake.sources.tables import read_table
from tests.support import day, make_df, instant, settings

QUERIES = discover_queries()

# Queries that only build a lazy plan. The others write tables and return a scan of one of them.
DECLARED_QUERIES = """
    request_roles upload_request_status drifted_json_normalize settlement_kpis daily_kpi_trend merchant_monthly_growth
    top_merchants_by_division silver_month_start_snapshots transaction_lineage correction_restatement
    merge_change_counts approx_ticket_percentiles profitability_by_parent profitability_variance
    subscription_sheet_totals_check current_arr churned_customers cohort_acquisition_month last_arr last_revenue_month
    top_n_arr_value top_customers_by_arr yoy_arr_growth subscription_measure_matrix arr_bridge cohort_retention
    net_revenue_retention derive_churn_events commission_converted fx_rate_gaps customer_revenue_overview
    key_violations schema_drift_report reconcile_landed_loaded layer_count_reconciliation orphan_merchants
    missing_loads load_metrics failed_load_recovery ingestion_volume_anomalies late_arrival_profile
    retention_storage_outlook retention_unloaded_at_risk load_duration_model
""".split()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_TASKS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def get_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_final_plan(df):
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", DECLARED_QUERIES)
def test_queries_require_no_python_udfs_cross_joins_or_broadcasts(
    spark, small_data, name
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|MapInArrow|Cartesian|Broadcast",
            get_plan(QUERIES[name](spark, small_data)),
        )


def test_duplicates_are_dropped_before_shuffle(spark, small_data):
    plan = get_plan(
        silver.current_records(inputs.pending(spark, small_data), TRANSACTION)
    )
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange") == 1 and "PushedFilters: [IsNotNull(id)]" in plan


def test_repartitions_only_when_scan_underutilizes_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    result_df = repartition_to_cores(spark.range(1000, numPartitions=1), "id")
    assert (
        result_df.groupBy(F.spark_partition_id()).count().count() == cores
        and result_df.distinct().count() == 1000
    )
    assert "Exchange" not in get_plan(
        repartition_to_cores(spark.range(1000, numPartitions=cores), "id")
    )


def test_daily_summary_aggregates_before_join(spark, small_data):
    plan = get_plan(
        warehouse.summary_daily(
            inputs.posted(spark, small_data), inputs.merchants(spark, small_data)
        )
    )
    assert plan.index("Join") < plan.index("partial_sum") and "distinct" not in plan


def test_report_feed_prunes_month_partitions_and_pushes_down_date_filters(
    spark, lake, small_data
):
    daily_df = warehouse.write_daily_summary(
        lake,
        inputs.posted(spark, small_data).limit(1),
        inputs.merchants(spark, small_data),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_plan(
            warehouse.report_feed(daily_df, day("2024-01-01"), day("2024-03-01"))
        )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-01[^]]*<= 2024-03", plan)
    assert (
        "GreaterThanOrEqual(activity_date,2024-01-01), LessThan(activity_date,2024-03-01)"
        in plan
    )


def test_measure_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_plan(QUERIES["last_revenue_month"](spark, small_data))
    assert "LessThanOrEqual(revenue_date,2024-12-31)" in plan and "erp_id" not in plan


def test_filter_does_not_reparse_request_body(spark, small_data):
    validated_df = uploads.validate_requests(
        read_table(spark, small_data, "upload_requests")
    )
    assert get_plan(validated_df.filter("status = 200")).count("from_json(") == 2


@pytest.fixture
def numbered(spark):
    """Return a skewed DataFrame in which `key` is "hot" for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


def payments_of_a_hot_currency(spark, skewed_df):
    payments_df = skewed_df.selectExpr(
        "key AS currency",
        "DATE '2024-01-01' AS payment_date",
        "CAST(id AS decimal(18,2)) AS gross_commission",
    )
    return commission.convert_commission(
        payments_df,
        make_df(
            spark,
            "rate_month date, currency string, rate_to_usd decimal(18,6)",
            [("2024-01-31", "hot", 1)],
        ),
    )


def sales_of_a_hot_merchant(spark, skewed_df):
    sales_df = skewed_df.selectExpr(
        "key AS merchant_id",
        "DATE '2024-01-01' AS activity_date",
        "CAST(id AS decimal(18,2)) AS gross_amount",
    )
    return estimates.ticket_percentiles(
        sales_df,
        skewed_df.groupBy(F.col("key").alias("merchant_id")).agg(
            F.max("id").alias("industry_category")
        ),
    )


def runs_of_a_hot_path(spark, skewed_df):
    status = F.when(F.col("id") < 10, "failed").otherwise("succeeded").alias("status")
    return monitoring.failure_recovery(
        skewed_df.select(
            F.col("id").alias("run_id"),
            F.col("key").alias("path"),
            status,
            F.lit(instant("2025-01-01")).alias("started_at"),
        )
    )


def make_sheet_cells(skewed_df, sheet_name):
    return skewed_df.selectExpr(
        "key AS workbook",
        f"'{sheet_name}' AS sheet",
        "CAST(id DIV 2 + 1 AS int) AS row_no",
        "CAST(id % 2 + 1 AS int) AS col_no",
        "IF(id = 0, 'Month', md5(string(id))) AS value",
    )


def cells_of_a_huge_profitability_sheet(spark, skewed_df):
    return profitability.parse_profitability_rows(
        make_sheet_cells(skewed_df, profitability.SHEET)
    )


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (payments_of_a_hot_currency, 1),
        (sales_of_a_hot_merchant, 1),
        (runs_of_a_hot_path, 1),
        (cells_of_a_huge_profitability_sheet, 1),
    ],
)
def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(
    spark, numbered, job, hot_joins
):
    with settings(spark, TINY_TASKS_CONF):
        assert (
            get_final_plan(job(spark, numbered)).count("Join(skew=true)") >= hot_joins
        )
