"""Predefined revenue queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.text import translate
from tallylake.revenue import commission, customers, measures, movements
from tallylake.revenue.measures import CUSTOMER_COLUMN
from tallylake.sources.tables import read_table

_MONTH_PRODUCT_COLUMNS = ("revenue_month", "product")
_GRAIN_LABELS = {0: "month_product", 1: "month", 2: "product", 3: "total"}


def _read_subscription_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.with_periods(read_table(spark, data_dir, "subscription_facts"))


def _read_payments_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "commission_facts"), read_table(
        spark, data_dir, "fx_rates"
    )


def _with_grain_labels(cube: DataFrame) -> DataFrame:
    return cube.withColumn("grain", translate(F.col("grain"), _GRAIN_LABELS))


def current_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual recurring revenue (ARR) by month and product, with subtotals and a grand total."""
    return _with_grain_labels(
        measures.current_arr(
            _read_subscription_facts(spark, data_dir),
            _MONTH_PRODUCT_COLUMNS,
            subtotals=True,
        )
    )


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers flagged as churned while still paying, by month and product, with subtotals."""
    return _with_grain_labels(
        measures.churned_customers(
            _read_subscription_facts(spark, data_dir),
            _MONTH_PRODUCT_COLUMNS,
            subtotals=True,
        )
    )


def cohort_acquisition_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's all-time first billable date for each customer and product present in 2025."""
    in_2025 = F.col("revenue_date").between(dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    return measures.cohort_acquisition_month(
        _read_subscription_facts(spark, data_dir), [CUSTOMER_COLUMN, "product"], in_2025
    )


def last_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churned ARR per customer and month, booked as a negative amount."""
    return measures.last_arr(
        _read_subscription_facts(spark, data_dir), [CUSTOMER_COLUMN, "revenue_month"]
    )


def last_revenue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last paid month per customer and product, through the end of 2024."""
    through_2024 = F.col("revenue_date") <= dt.date(2024, 12, 31)
    return measures.last_revenue_month(
        _read_subscription_facts(spark, data_dir),
        [CUSTOMER_COLUMN, "product"],
        through_2024,
    )


def top_n_arr_value(
    spark: SparkSession, data_dir: str, n: int = measures.TOP_N
) -> DataFrame:
    """Compute the ARR of each month's top `n` customers, including ties, and its share of the monthly total."""
    return measures.summarize_top_customers(
        _read_subscription_facts(spark, data_dir), ["revenue_month"], n=n
    )


def customer_against_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and year with that year's top-ten summary, ranked across all customers."""
    return measures.summarize_top_customers(
        _read_subscription_facts(spark, data_dir), ["revenue_year", CUSTOMER_COLUMN]
    )


def top_customers_by_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by ARR for each month and product, including ties."""
    return measures.top_customers(
        _read_subscription_facts(spark, data_dir), _MONTH_PRODUCT_COLUMNS
    )


def yoy_arr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year ARR growth per product and month."""
    return measures.yoy_arr_growth(
        _read_subscription_facts(spark, data_dir), ["product"]
    )


def subscription_measure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all customer measures per ERP account and year; a group may contain multiple customers."""
    return measures.build_measure_matrix(
        _read_subscription_facts(spark, data_dir), ["erp_id", "revenue_year"]
    )


def arr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's ARR change by movement type."""
    return movements.arr_bridge(_read_subscription_facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort triangle: customer retention by acquisition month and months since acquisition."""
    return movements.build_cohort_triangle(_read_subscription_facts(spark, data_dir))


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net and gross revenue retention over twelve months."""
    return movements.compute_revenue_retention(
        _read_subscription_facts(spark, data_dir)
    )


def derive_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive churn events from monthly revenue, and report whether billing flagged each one."""
    return movements.find_churn_events(_read_subscription_facts(spark, data_dir))


def commission_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commission in US dollars per month and payment type, with counts of unconvertible payments."""
    return commission.convert_commission(
        *_read_payments_and_rates(spark, data_dir), by=["payment_month", "payment_type"]
    )


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and currencies whose FX rate is missing, misdated or conflicting."""
    return commission.find_rate_gaps(*_read_payments_and_rates(spark, data_dir))


def customer_revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscription revenue and converted commission per parent company and year."""
    return customers.aggregate_revenue_by_parent(
        _read_subscription_facts(spark, data_dir),
        *_read_payments_and_rates(spark, data_dir),
        read_table(spark, data_dir, "dim_customer")
    )


def customer_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each business's ultimate parent company, flagging cycles in the hierarchy."""
    return customers.resolve_ultimate_parents(
        read_table(spark, data_dir, "dim_customer")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer names by shared ERP ids, so that renames and mergers are not mistaken for churn."""
    return customers.build_identity_groups(_read_subscription_facts(spark, data_dir))
