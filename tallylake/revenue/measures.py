"""Subscription measures at any grain.

A measure takes the subscription facts, the grouping columns `by`, and the report filter `where`.
It returns one row per group with rows matching the filter, so one query populates a whole report visual.
Null is a valid grouping value, and all rows with a null customer name count as one customer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index
from tallylake.functions.money import TOTAL, annualize, ratio_or_null, total
from tallylake.operators.calendar import value_at_period_offset
from tallylake.operators.joins import join_null_safe
from tallylake.operators.ranking import top_n_with_ties

CUSTOMER_COLUMN = "customer_name"

# MRR at or below this amount is treated as a trial and does not count as customer acquisition.
BILLABLE_THRESHOLD = 0.5

TOP_N = 10


def with_periods(facts: DataFrame) -> DataFrame:
    """Add `revenue_month` (the month-end date) and `revenue_year` for grouping and filtering."""
    return facts.withColumns(
        {
            "revenue_month": F.last_day("revenue_date"),
            "revenue_year": F.year("revenue_date"),
        }
    )


def is_billable(threshold: float = BILLABLE_THRESHOLD) -> Column:
    """Return whether an individual row's MRR exceeds the trial threshold."""
    return F.col("mrr") > F.lit(threshold).cast("decimal(20,4)")


def is_single_valued(col_name: str) -> Column:
    """Return whether a column has exactly one distinct value in the group; null counts as a value."""
    return (F.count(col_name) == 0) | (
        (F.count(col_name) == F.count("*")) & (F.min(col_name) == F.max(col_name))
    )


def selected_value(col_name: str, default: object = None) -> Column:
    """Return the column's value if the group has exactly one distinct value, otherwise `default`."""
    return F.when(is_single_valued(col_name), F.max(col_name)).otherwise(F.lit(default))


def current_arr(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Compute `arr` as 12 times the group's MRR. Without a month in `by` or `where`, all months are summed.

    With `subtotals`, every subset of `by` is reported; `grain` has a bit set for each rolled-up column.
    """
    aggregated = _apply_filter(facts, where).groupBy(*by).agg(_arr().alias("arr"))
    return (
        _with_subtotals(aggregated, by, total("arr").alias("arr"))
        if subtotals
        else aggregated
    )


def last_arr(
    facts: DataFrame, by: Sequence[str] = (), where: Column | None = None
) -> DataFrame:
    """Compute `last_arr`: the negated ARR of the whole group if its maximum churn flag is 1, otherwise 0."""
    return _apply_filter(facts, where).groupBy(*by).agg(_last_arr().alias("last_arr"))


def last_revenue_month(
    facts: DataFrame, by: Sequence[str] = (), where: Column | None = None
) -> DataFrame:
    """Return the month end of each group's latest paid row; null unless the group has a single customer."""
    return (
        _apply_filter(facts, where)
        .groupBy(*by)
        .agg(_last_revenue_month(by).alias("last_revenue_month"))
    )


def churned_customers(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Count distinct customers with a churn flag on a row with positive MRR; null if there are none.

    `subtotals` works as in `current_arr`, but subtotals are distinct counts and are not additive.
    """
    churn_rows = _apply_filter(facts, where).select(
        *by, _churned_customer().alias("churner")
    )
    churn_count = _count_distinct_or_null(F.col("churner")).alias("churned_customers")
    return (
        _with_subtotals(churn_rows.distinct(), by, churn_count)
        if subtotals
        else churn_rows.groupBy(*by).agg(churn_count)
    )


def cohort_acquisition_month(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    threshold: float = BILLABLE_THRESHOLD,
) -> DataFrame:
    """Compute `cohort_month`: the customer's first billable date; null if the group has multiple customers.

    The date is taken from the full history, ignoring `where` and the other columns in `by`.
    """
    aggregated = (
        _apply_filter(facts, where).groupBy(*by).agg(*_customer_selection_columns(by))
    )
    return _with_cohort(aggregated, facts, threshold).select(*by, "cohort_month")


def build_measure_matrix(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    threshold: float = BILLABLE_THRESHOLD,
) -> DataFrame:
    """Compute all the measures above per group, plus `selected_customer` for single-customer groups."""
    aggregated = (
        _apply_filter(facts, where)
        .groupBy(*by)
        .agg(
            _arr().alias("arr"),
            _last_arr().alias("last_arr"),
            _count_distinct_or_null(_churned_customer()).alias("churned_customers"),
            *_customer_selection_columns(by),
            _last_revenue_month(by).alias("last_revenue_month"),
        )
    )
    return _with_cohort(aggregated, facts, threshold).select(
        *by,
        "arr",
        "last_arr",
        "churned_customers",
        "selected_customer",
        "cohort_month",
        "last_revenue_month",
    )


def top_customers(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top `n` customers by `arr` in each group, including ties, with their `arr_rank`."""
    return top_n_with_ties(
        current_arr(facts, [*by, CUSTOMER_COLUMN], where), by, "arr", n, "arr_rank"
    )


def summarize_top_customers(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    n: int = TOP_N,
) -> DataFrame:
    """Compute the count, ARR and ARR share of each group's `top_customers`.

    The ranking is never partitioned by customer: if `by` includes the customer column, each
    customer's row repeats the summary for its group.
    """
    group_cols = [name for name in by if name != CUSTOMER_COLUMN]
    customer_arr = current_arr(facts, [*group_cols, CUSTOMER_COLUMN], where)
    top_customer_arr = top_n_with_ties(customer_arr, group_cols, "arr", n).select(
        *group_cols, F.col("arr").alias("top_arr")
    )
    summary = (
        customer_arr.unionByName(top_customer_arr, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("top_arr").alias("top_customers"),
            total("top_arr").alias("top_arr"),
            total("arr").alias("total_arr"),
        )
        .withColumn("top_share", ratio_or_null(F.col("top_arr"), F.col("total_arr")))
    )
    if CUSTOMER_COLUMN not in by:
        return summary
    measure_cols = [name for name in summary.columns if name not in group_cols]
    if not group_cols:
        return customer_arr.select(
            CUSTOMER_COLUMN,
            *[summary.select(name).scalar().alias(name) for name in measure_cols],
        )
    return join_null_safe(customer_arr, summary.hint("rebalance"), group_cols).select(
        *by, *measure_cols
    )


def build_monthly_customer_measures(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute each customer's monthly `arr`, first billable and last paid month, and monthly top-`n` measures.

    `in_top_n` flags the month's top `n` customers, including ties, and `top_n_arr` is their total ARR.
    """
    month_col = "revenue_month"
    top_n_by_month = top_customers(facts, [month_col], n=n).groupBy(month_col)
    top_n_by_month = top_n_by_month.agg(
        F.min("arr").alias("least_top_arr"), total("arr").alias("top_n_arr")
    )
    customer_history = facts.groupBy(CUSTOMER_COLUMN).agg(
        F.min(F.when(is_billable(), F.col("revenue_date"))).alias("cohort_month"),
        _last_revenue_month([CUSTOMER_COLUMN]).alias("last_revenue_month"),
    )
    customer_months = join_null_safe(
        current_arr(facts, [month_col, CUSTOMER_COLUMN]),
        customer_history,
        [CUSTOMER_COLUMN],
    )
    in_top_n = F.coalesce(F.col("arr") >= F.col("least_top_arr"), F.lit(False)).alias(
        "in_top_n"
    )
    return join_null_safe(
        customer_months, top_n_by_month.hint("rebalance"), [month_col]
    ).select(*customer_months.columns, in_top_n, "top_n_arr")


def yoy_arr_growth(
    facts: DataFrame, by: Sequence[str] = (), where: Column | None = None
) -> DataFrame:
    """Compute `arr`, prior-year ARR and year-over-year growth per group and `revenue_month`."""
    dated_facts = with_periods(_apply_filter(facts, where)).filter(
        F.col("revenue_date").isNotNull()
    )
    monthly_arr = current_arr(dated_facts, [*by, "revenue_month"])
    with_prior_arr = monthly_arr.withColumn(
        "month", month_index("revenue_month")
    ).withColumn("prior_arr", value_at_period_offset("arr", by, "month", -12))
    growth = F.try_divide(
        (F.col("arr") - F.col("prior_arr")).cast("double"),
        F.col("prior_arr").cast("double"),
    )
    return with_prior_arr.select(
        *monthly_arr.columns, "prior_arr", growth.alias("yoy_growth")
    )


def _apply_filter(facts: DataFrame, where: Column | None) -> DataFrame:
    return facts if where is None else facts.filter(where)


def _with_subtotals(
    aggregated: DataFrame, by: Sequence[str], measure: Column
) -> DataFrame:
    """Cube input already aggregated to the finest grain, so only those rows are expanded per grouping set."""
    cube = aggregated.cube(*by).agg(F.grouping_id().cast("int").alias("grain"), measure)
    return cube.select("grain", *by, cube.columns[-1])


def _arr() -> Column:
    return annualize(F.sum("mrr"))


def _last_arr() -> Column:
    return F.when(F.max("churn_flag") == 1, -_arr()).otherwise(0).cast(TOTAL)


def _churned_customer() -> Column:
    """Return the customer of a churn-flagged row with positive MRR, in a struct so that null names are counted."""
    return F.when(
        (F.col("mrr") > 0) & (F.col("churn_flag") == 1), F.struct(CUSTOMER_COLUMN)
    )


def _count_distinct_or_null(value: Column) -> Column:
    return F.nullif(F.count_distinct(value), F.lit(0))


def _is_single_customer(by: Sequence[str]) -> Column:
    return (
        F.count("*") > 0 if CUSTOMER_COLUMN in by else is_single_valued(CUSTOMER_COLUMN)
    )


def _last_revenue_month(by: Sequence[str]) -> Column:
    return F.when(
        _is_single_customer(by),
        F.last_day(F.max(F.when(F.col("mrr") > 0, F.col("revenue_date")))),
    )


def _customer_selection_columns(by: Sequence[str]) -> list[Column]:
    customer = (
        F.col(CUSTOMER_COLUMN)
        if CUSTOMER_COLUMN in by
        else selected_value(CUSTOMER_COLUMN)
    )
    return [
        _is_single_customer(by).alias("one_customer"),
        customer.alias("selected_customer"),
    ]


def _with_cohort(
    aggregated: DataFrame, facts: DataFrame, threshold: float
) -> DataFrame:
    customer_cohorts = (
        facts.filter(is_billable(threshold))
        .groupBy(F.col(CUSTOMER_COLUMN).alias("selected_customer"))
        .agg(F.min("revenue_date").alias("cohort_month"))
        .withColumn("one_customer", F.lit(True))
    )
    return join_null_safe(
        aggregated, customer_cohorts, ["one_customer", "selected_customer"]
    )
