"""Settlement metrics for dashboards. Transactions are aggregated per merchant before joining merchant attributes."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index, month_start, year_quarter
from tallylake.functions.money import TOTAL, coalesce_zero, ratio_or_null, total
from tallylake.operators.calendar import fill_gaps, value_at_period_offset
from tallylake.operators.joins import join_dimension, join_null_safe
from tallylake.operators.ranking import top_n_with_ties
from tallylake.operators.versions import drop_null_keys
from tallylake.payments.gold import MERCHANT_DAY, cost_margin, settlement_summary

TRAILING_DAYS = 28


def _summarize_by_merchant_month(transactions: DataFrame) -> DataFrame:
    with_month_df = transactions.withColumn(
        "activity_month", month_start("activity_date")
    )
    return settlement_summary(with_month_df, ["merchant_id", "activity_month"])


def kpi_cube(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute settlement, interchange percentage and cost margin in a cube over month, division and industry.

    `grain` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for month, 2 for division, 1 for industry.
    """
    dimensions = ["activity_month", "division_name", "industry_category"]
    cube_df = (
        join_dimension(
            _summarize_by_merchant_month(transactions), merchants, "merchant_id"
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grain"),
            F.sum("transaction_count").alias("transaction_count"),
            total("settlement_total").alias("total_settlement"),
            total("interchange_total").alias("total_interchange"),
        )
    )
    measures = ["transaction_count", "total_settlement", "total_interchange"]
    kpis_df = cube_df.select(
        "grain",
        *dimensions,
        *measures,
        cost_margin("total_interchange", "total_settlement")
    )
    return kpis_df.withColumn("interchange_pct", F.col("tcm") * 100)


def daily_division_totals(
    transactions: DataFrame, merchants: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return daily count and settlement from `start` to `end` inclusive, for each division with any transaction."""
    date_in_range = F.when(
        F.col("activity_date").between(start, end), F.col("activity_date")
    )
    merchant_daily_df = settlement_summary(
        transactions.withColumn("activity_date", date_in_range)
    )
    division_daily_df = (
        join_dimension(merchant_daily_df, merchants, "merchant_id")
        .groupBy("division_name", "activity_date")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            total("settlement_total").alias("settlement_total"),
        )
    )
    return fill_gaps(
        division_daily_df, ["division_name"], "activity_date", F.lit(start), F.lit(end)
    ).withColumns(
        {
            "transaction_count": coalesce_zero("transaction_count", "bigint"),
            "settlement_total": coalesce_zero("settlement_total"),
        }
    )


def daily_trend(
    transactions: DataFrame, merchants: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return gap-filled daily settlement per division, with trailing, month-to-date and year-to-date totals."""
    lookback_start = min(
        start - dt.timedelta(days=TRAILING_DAYS - 1), start.replace(month=1, day=1)
    )
    day = F.col("activity_date")
    windows = {
        "settlement_28d": Window.partitionBy("division_name")
        .orderBy(day)
        .rowsBetween(1 - TRAILING_DAYS, 0),
        "settlement_mtd": Window.partitionBy("division_name", month_start(day)).orderBy(
            day
        ),
        "settlement_ytd": Window.partitionBy("division_name", F.year(day)).orderBy(day),
    }
    running_totals = {
        name: F.sum("settlement_total").over(window).cast(TOTAL)
        for name, window in windows.items()
    }
    return (
        daily_division_totals(transactions, merchants, lookback_start, end)
        .withColumns(running_totals)
        .filter(day >= start)
    )


def monthly_growth(transactions: DataFrame) -> DataFrame:
    """Return each merchant's monthly settlement with month-over-month and year-over-year growth."""
    monthly_df = _summarize_by_merchant_month(
        drop_null_keys(transactions, MERCHANT_DAY)
    )
    indexed_df = monthly_df.withColumn("month", month_index("activity_month"))
    settlement = F.col("settlement_total")
    baselines = {
        name: value_at_period_offset(settlement, ["merchant_id"], "month", -lag_months)
        for name, lag_months in {"mom_growth": 1, "yoy_growth": 12}.items()
    }
    growth_rates = [
        ratio_or_null(settlement - F.col(name), F.col(name)).alias(name)
        for name in baselines
    ]
    return indexed_df.withColumns(baselines).select(
        "merchant_id", "activity_month", "transaction_count", settlement, *growth_rates
    )


def top_merchants(
    transactions: DataFrame, merchants: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` merchants by settlement in each division and quarter, including ties."""
    with_quarter_df = drop_null_keys(transactions, MERCHANT_DAY).withColumn(
        "year_quarter", year_quarter("activity_date")
    )
    totals_df = join_dimension(
        settlement_summary(with_quarter_df, ["year_quarter", "merchant_id"]),
        merchants,
        "merchant_id",
    )
    group_cols = ["year_quarter", "division_name"]
    division_totals_df = totals_df.groupBy(*group_cols).agg(
        total("settlement_total").alias("division_total")
    )
    top_n_df = top_n_with_ties(
        totals_df, group_cols, "settlement_total", n, "settlement_rank"
    )
    return join_null_safe(top_n_df, division_totals_df, group_cols).select(
        "year_quarter",
        "merchant_id",
        "division_name",
        "merchant_name",
        "settlement_total",
        "settlement_rank",
        ratio_or_null(F.col("settlement_total"), F.col("division_total")).alias(
            "division_share"
        ),
    )
