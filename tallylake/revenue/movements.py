"""Month-over-month revenue movements: the ARR bridge, cohorts, retention and churn.

Facts are first aggregated to one row per customer and month, so each customer's window partition
is bounded by the number of months, regardless of how many subscription lines it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_end_from_index, month_index
from tallylake.functions.money import (
    TOTAL,
    annualize,
    coalesce_zero,
    ratio_or_null,
    total,
)
from tallylake.operators.calendar import fill_gaps, value_at_period_offset
from tallylake.operators.versions import drop_null_keys
from tallylake.revenue.measures import CUSTOMER_COLUMN, is_billable


def aggregate_customer_months(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per non-null customer and `month` index present in the facts.

    `mrr` is the month's revenue, or 0 if the total is null or negative. `billable` is true if any
    individual row exceeds the trial threshold, and `flagged` if any row has the billing churn flag.
    """
    return (
        drop_null_keys(facts, [CUSTOMER_COLUMN, "revenue_date"])
        .groupBy(CUSTOMER_COLUMN, month_index("revenue_date").alias("month"))
        .agg(
            F.greatest(F.sum("mrr"), F.lit(0)).cast(TOTAL).alias("mrr"),
            (F.count_if(is_billable()) > 0).alias("billable"),
            (F.count_if(F.col("churn_flag") == 1) > 0).alias("flagged"),
        )
    )


def _mrr_at_offset(offset: int) -> Column:
    return coalesce_zero(
        value_at_period_offset("mrr", [CUSTOMER_COLUMN], "month", offset)
    )


def _last_month() -> Column:
    """Return the latest month over a global window; input should already have one row per month or month pair."""
    return F.max("month").over(Window.partitionBy())


def arr_bridge(facts: DataFrame) -> DataFrame:
    """Break down each month's ARR change into new, reactivation, expansion, contraction and churn."""
    prior_months_window = (
        Window.partitionBy(CUSTOMER_COLUMN)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_months = aggregate_customer_months(facts).withColumns(
        {
            "before": _mrr_at_offset(-1),
            "after": _mrr_at_offset(1),
            "paid_earlier": coalesce_zero(F.max("mrr").over(prior_months_window)) > 0,
        }
    )
    mrr, prev_mrr = F.col("mrr"), F.col("before")
    mrr_changes = {
        "new_arr": F.when(~F.col("paid_earlier"), mrr),
        "reactivation_arr": F.when(F.col("paid_earlier") & (prev_mrr == 0), mrr),
        "expansion_arr": F.when((prev_mrr > 0) & (mrr > prev_mrr), mrr - prev_mrr),
        "contraction_arr": F.when((mrr > 0) & (mrr < prev_mrr), mrr - prev_mrr),
    }
    amounts = mrr_changes | {
        "leaving_arr": F.when(F.col("after") == 0, -mrr),
        "closing_arr": mrr,
    }
    monthly_totals = customer_months.groupBy("month").agg(
        *[annualize(total(amount)).alias(name) for name, amount in amounts.items()]
    )
    month_window = Window.orderBy("month")
    return fill_gaps(monthly_totals, [], "month").select(
        month_end_from_index("month").alias("revenue_month"),
        coalesce_zero(F.lag("closing_arr").over(month_window)).alias("opening_arr"),
        *[coalesce_zero(name).alias(name) for name in mrr_changes],
        coalesce_zero(F.lag("leaving_arr").over(month_window)).alias("churn_arr"),
        coalesce_zero("closing_arr").alias("closing_arr"),
    )


def build_cohort_triangle(facts: DataFrame) -> DataFrame:
    """Compute active customers, ARR and retention for each cohort in every month since acquisition."""
    cohort = F.min(F.when(F.col("billable"), F.col("month"))).over(
        Window.partitionBy(CUSTOMER_COLUMN)
    )
    cohort_totals = (
        aggregate_customer_months(facts)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("mrr") > 0).alias("paying"),
            total("mrr").alias("mrr"),
        )
        .withColumn("last_month", _last_month())
        .filter(F.col("month") >= F.col("cohort"))
    )
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    triangle = fill_gaps(
        cohort_totals, ["cohort"], "month", last=F.col("last_month")
    ).select(
        month_end_from_index("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        coalesce_zero("paying", "bigint").alias("active_customers"),
        annualize(coalesce_zero("mrr")).alias("arr"),
    )
    return triangle.withColumn(
        "retention", ratio_or_null(F.col("active_customers"), F.col("cohort_size"))
    )


def compute_revenue_retention(facts: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Compute net and gross revenue retention for customers who were paying `lookback_months` earlier.

    Gross retention caps each customer at its base-month revenue, so expansion cannot offset losses.
    """
    is_paying = F.col("mrr") > 0
    future_mrr = F.col("later")
    base_month_totals = (
        aggregate_customer_months(facts)
        .withColumn("later", _mrr_at_offset(lookback_months))
        .groupBy("month")
        .agg(
            F.count_if(is_paying).alias("base_customers"),
            F.count_if(is_paying & (future_mrr > 0)).alias("retained_customers"),
            total("mrr").alias("base_mrr"),
            total(F.when(is_paying, future_mrr)).alias("current_mrr"),
            total(F.least("mrr", future_mrr)).alias("kept_mrr"),
        )
        .withColumn("last_month", _last_month())
    )
    return base_month_totals.filter(
        (F.col("base_customers") > 0)
        & (F.col("month") + lookback_months <= F.col("last_month"))
    ).select(
        month_end_from_index(F.col("month") + lookback_months).alias("revenue_month"),
        "base_customers",
        "retained_customers",
        "base_mrr",
        "current_mrr",
        ratio_or_null(F.col("current_mrr"), F.col("base_mrr")).alias("net_retention"),
        ratio_or_null(F.col("kept_mrr"), F.col("base_mrr")).alias("gross_retention"),
    )


def find_churn_events(facts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive paid months that ends before the latest month in the data.

    `flagged` is true if the billing churn flag is set in the run's last month or the following month.
    """
    customer_window = Window.partitionBy(CUSTOMER_COLUMN).orderBy("month")
    paid_periods = (
        aggregate_customer_months(facts)
        .withColumn(
            "flagged", F.max("flagged").over(customer_window.rangeBetween(0, 1))
        )
        .filter(F.col("mrr") > 0)
        .withColumn("spell", F.col("month") - F.row_number().over(customer_window))
        .groupBy(CUSTOMER_COLUMN, "spell")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("month"),
            F.max_by("mrr", "month").alias("mrr"),
            F.max_by("flagged", "month").alias("flagged"),
        )
        .withColumn("returned", F.lead("first").over(customer_window))
    )
    latest_data_month = (
        drop_null_keys(facts, [CUSTOMER_COLUMN])
        .select(month_index(F.max("revenue_date")))
        .scalar()
    )
    return paid_periods.filter(F.col("month") < latest_data_month).select(
        CUSTOMER_COLUMN,
        month_end_from_index("month").alias("last_month"),
        month_end_from_index("first").alias("first_month"),
        (F.col("month") - F.col("first") + 1).alias("months_paid"),
        annualize(-F.col("mrr")).alias("lost_arr"),
        month_end_from_index("returned").alias("returned_month"),
        "flagged",
    )
