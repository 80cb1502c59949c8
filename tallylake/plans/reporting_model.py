"""Refresh all tables of the reporting model together."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.finance import profitability, rates, subscriptions
from tallylake.functions.dates import run_timestamp
from tallylake.functions.money import total
from tallylake.operators.calendar import calendar_table
from tallylake.payments import warehouse
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS, with_year_month
from tallylake.revenue import commission, measures
from tallylake.session import run_concurrently, create_small_df
from tallylake.sources.lakehouse import StagedWrite, Lakehouse

CALENDAR_TABLE = "reporting.calendar"
DAILY = "reporting.model_summary_daily"
FEED_TABLE = "reporting.model_payments_feed"

# Maps each job to its model table and the date column that joins the table to the calendar.
MODEL_TABLES = {
    "payments_report_feed": (FEED_TABLE, "activity_date"),
    "profitability_load": (profitability.TABLE.name, "report_date"),
    "fx_rates_load": (rates.TABLE.name, "rate_month"),
    "subscriptions_load": (subscriptions.TABLE.name, "revenue_date"),
    "calendar_dimension": (CALENDAR_TABLE, "calendar_date"),
}


def refresh_model(
    lake: Lakehouse,
    transactions: DataFrame,
    merchants: DataFrame,
    cells: DataFrame,
    dim_customer: DataFrame,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Overwrite every table in `MODEL_TABLES`, and return the `describe_model` summary.

    All writes are staged before any is published, so a failed write leaves the previous model intact.
    """
    run_time = run_timestamp(run_time)

    def stage_feed() -> list[StagedWrite]:
        daily_df = lake.replace(
            DAILY,
            with_year_month(warehouse.summary_daily(transactions, merchants, run_time)),
            MONTH_PARTITION_COLUMNS,
        )
        return [
            lake.draft(
                FEED_TABLE,
                warehouse.report_feed(daily_df, end=run_time.date()),
                MONTH_PARTITION_COLUMNS,
                rebalance=False,
            )
        ]

    staged_writes = run_concurrently(
        lake.spark,
        stage_feed,
        lambda: profitability.TABLE.draft(
            lake,
            profitability.with_parent_name(
                profitability.parse_profitability_rows(cells), dim_customer
            ),
        ),
        lambda: rates.TABLE.draft(lake, rates.rate_rows(cells)),
        lambda: subscriptions.TABLE.draft(lake, subscriptions.subscription_rows(cells)),
        lambda: [lake.draft(CALENDAR_TABLE, calendar_table(lake.spark))],
    )
    lake.publish(*[write for job_writes in staged_writes for write in job_writes])
    return describe_model(lake)


def describe_model(lake: Lakehouse) -> DataFrame:
    """Return each model table's row count, date range, and number of rows outside the calendar."""
    date_dfs = [
        lake.read(table).select(
            F.lit(job).alias("table_name"), F.col(date_column).alias("day")
        )
        for job, (table, date_column) in MODEL_TABLES.items()
    ]
    daily_counts_df = (
        reduce(DataFrame.union, date_dfs).groupBy("table_name", "day").count()
    )
    coverage_df = daily_counts_df.join(
        lake.read(CALENDAR_TABLE), F.col("day") == F.col("calendar_date"), "left"
    )
    stats_df = coverage_df.groupBy("table_name").agg(
        F.sum("count").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum(F.when(F.col("calendar_date").isNull(), F.col("count"))).alias(
            "outside_calendar"
        ),
    )
    jobs_df = create_small_df(
        lake.spark, [(job,) for job in MODEL_TABLES], "table_name string"
    )
    return jobs_df.join(stats_df, "table_name", "left").fillna(
        0, ["row_count", "outside_calendar"]
    )


def build_commission_by_parent(
    lake: Lakehouse, cells: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Store the profitability and FX rate sheets, and convert commission to USD per month and parent company."""
    profitability_df = profitability.with_parent_name(
        profitability.parse_profitability_rows(cells), dim_customer
    )
    payments_df, rates_df = run_concurrently(
        lake.spark,
        lambda: profitability.TABLE.store(lake, profitability_df),
        lambda: rates.TABLE.store(lake, rates.rate_rows(cells)),
    )
    payments_df = payments_df.withColumnRenamed("report_date", "payment_date")
    gross_total = total("gross_commission").alias("gross_commission")
    return commission.convert_commission(
        payments_df, rates_df, ["payment_month", "parent_name"], beside=[gross_total]
    )


def build_subscription_measures(
    lake: Lakehouse, cells: DataFrame, n: int = measures.TOP_N
) -> DataFrame:
    """Store the subscription sheets, and run `measures.build_monthly_customer_measures` on the stored table."""
    subscriptions_df = subscriptions.TABLE.store(
        lake, subscriptions.subscription_rows(cells)
    )
    return measures.build_monthly_customer_measures(
        measures.with_periods(subscriptions_df), n
    )
