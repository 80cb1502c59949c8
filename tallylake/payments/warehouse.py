"""Warehouse layer: daily and monthly payment summaries, and the report feed derived from them."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start, run_timestamp, year_month
from tallylake.functions.money import TOTAL, ratio_or_zero, coalesce_zero, total
from tallylake.functions.text import merchant_display
from tallylake.operators.joins import join_dimension
from tallylake.operators.shaping import enforce_types, filter_date_window
from tallylake.payments.gold import MERCHANT_DAY
from tallylake.payments.silver import MONTH_PARTITION_COLUMNS, with_year_month
from tallylake.sources.lakehouse import Lakehouse

SUMMARY_DAILY = "warehouse.summary_payments_daily"
SUMMARY_MONTHLY = "warehouse.summary_payments_monthly"
SUMMARY_WITH_FEES = "warehouse.payments_summary_with_fees"
REPORT_FEED = "reporting.payments_report_feed"

FEED_START = dt.date(2024, 1, 1)

# Maps each summary total to the transaction amount column it sums.
TOTAL_SOURCE_COLUMNS = {
    "gross_amount_total": "gross_amount",
    "settlement_total": "settlement_amount",
    "interchange_total": "interchange_amount",
    "processor_fee_total": "processor_fee",
    "network_fee_total": "network_fee",
    "merchant_fee_total": "merchant_fee",
}
RATIO_COLUMNS = ("settlement_rate", "interchange_rate", "transaction_margin")

FEED_TYPES = {
    "merchant_id": "string",
    "merchant_name": "string",
    "activity_date": "date",
    "division_name": "string",
    "industry_category": "string",
    "transaction_count": "bigint",
    **dict.fromkeys((*TOTAL_SOURCE_COLUMNS, *RATIO_COLUMNS), "double"),
    "created_at": "timestamp",
}


def payment_ratios() -> list[Column]:
    """Compute the three `RATIO_COLUMNS` from a group's totals; ratios are never averaged.

    The margin is the share of settlement remaining after interchange and processor fees.
    """
    gross, settlement, interchange = map(
        F.col, ("gross_amount_total", "settlement_total", "interchange_total")
    )
    net = settlement - interchange - F.col("processor_fee_total")
    ratios = (
        ratio_or_zero(settlement, gross),
        ratio_or_zero(interchange, settlement),
        ratio_or_zero(net, settlement),
    )
    return [ratio.alias(name) for name, ratio in zip(RATIO_COLUMNS, ratios)]


def summary_daily(
    fact: DataFrame,
    merchants: DataFrame,
    run_time: dt.datetime | None = None,
    unique_ids: bool = True,
) -> DataFrame:
    """Compute the transaction count, totals and ratios per merchant and day, with merchant attributes.

    Transactions are aggregated before the join to avoid skew: each merchant joins one row per day.
    Silver's key is unique, so a plain count replaces a distinct count and saves a shuffle;
    pass `unique_ids=False` for transactions from other sources.
    """
    count_fn = F.count if unique_ids else F.count_distinct
    totals = fact.groupBy(*MERCHANT_DAY).agg(
        count_fn("transaction_id").alias("transaction_count"),
        *[
            total(source_column).alias(name)
            for name, source_column in TOTAL_SOURCE_COLUMNS.items()
        ],
    )
    created_at = F.lit(run_timestamp(run_time)).alias("created_at")
    return join_dimension(totals, merchants, "merchant_id").select(
        *summary_columns("activity_date"), created_at
    )


def summary_monthly(daily: DataFrame) -> DataFrame:
    """Roll up the daily summary by month and recompute the ratios."""
    month = month_start("activity_date").alias("activity_month")
    totals = daily.groupBy(
        "merchant_id", "merchant_name", month, "division_name", "industry_category"
    ).agg(
        F.sum("transaction_count").alias("transaction_count"),
        *[total(name).alias(name) for name in TOTAL_SOURCE_COLUMNS],
        F.max("created_at").alias("last_updated"),
    )
    return totals.select(*summary_columns("activity_month"), "last_updated")


def summary_columns(period_column: str) -> list[Column | str]:
    """Return a summary's output columns: grouping attributes, transaction count, totals and ratios."""
    attributes = (
        "merchant_id",
        "merchant_name",
        period_column,
        "division_name",
        "industry_category",
    )
    return [*attributes, "transaction_count", *TOTAL_SOURCE_COLUMNS, *payment_ratios()]


def write_daily_summary(
    lake: Lakehouse,
    fact: DataFrame,
    merchants: DataFrame,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Overwrite the daily summary table."""
    return lake.replace(
        SUMMARY_DAILY,
        with_year_month(summary_daily(fact, merchants, run_time)),
        MONTH_PARTITION_COLUMNS,
    )


def write_monthly_summary(lake: Lakehouse) -> DataFrame:
    """Overwrite the monthly summary table with a rollup of the stored daily summary."""
    monthly = summary_monthly(lake.read(SUMMARY_DAILY))
    return lake.replace(
        SUMMARY_MONTHLY,
        with_year_month(monthly, "activity_month"),
        MONTH_PARTITION_COLUMNS,
    )


def report_feed(
    daily: DataFrame,
    start: dt.date = FEED_START,
    end: dt.date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast the daily summary to the feed schema, filter it to the refresh window and add display labels.

    The window runs from `start` (inclusive) to `end` (exclusive). `end` defaults to today, which
    excludes the incomplete current day. A value that cannot be cast to its type in `FEED_TYPES`
    fails the job. Other summary columns are dropped unless listed in `keep`.
    """
    end = end or run_timestamp().date()
    if "year_month" in daily.columns:
        daily = daily.filter(
            F.col("year_month").between(start.isoformat()[:7], end.isoformat()[:7])
        )
    typed = enforce_types(daily, FEED_TYPES).select(*FEED_TYPES, *keep)
    return filter_date_window(typed, "activity_date", start, end).withColumns(
        {
            "year_month": year_month("activity_date"),
            "merchant_display": merchant_display("merchant_name", "merchant_id"),
        }
    )


def write_report_feed(lake: Lakehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Rebuild the report feed table from the stored daily summary, and return it."""
    lake.publish(
        lake.draft(
            REPORT_FEED,
            report_feed(lake.read(SUMMARY_DAILY), start, end),
            MONTH_PARTITION_COLUMNS,
            rebalance=False,
        )
    )
    return read_report_feed(lake)


def read_report_feed(lake: Lakehouse) -> DataFrame:
    return lake.read(REPORT_FEED).select(*FEED_TYPES, "year_month", "merchant_display")


def summary_with_fees(
    transactions: DataFrame, fees: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compare the fees charged on transactions with the fees billed, per merchant and month.

    The two inputs are unioned and aggregated once, which avoids join fan-out.
    """
    keys = ["merchant_id", month_start("activity_date").alias("activity_month")]
    charged = transactions.select(
        *keys, "settlement_amount", "merchant_fee", F.lit(False).alias("billed")
    )
    billed = fees.select(*keys, "fee_amount", F.lit(True).alias("billed"))
    totals = (
        charged.unionByName(billed, allowMissingColumns=True)
        .groupBy("merchant_id", "activity_month")
        .agg(
            F.count_if(~F.col("billed")).alias("transaction_count"),
            F.count_if("billed").alias("fee_count"),
            total("settlement_amount").alias("settlement_total"),
            total("merchant_fee").alias("merchant_fee_total"),
            total("fee_amount").alias("billed_fee_total"),
        )
    )
    difference = (
        (coalesce_zero("billed_fee_total") - coalesce_zero("merchant_fee_total"))
        .cast(TOTAL)
        .alias("fee_difference")
    )
    return join_dimension(totals, merchants, "merchant_id").select(
        "merchant_id",
        "activity_month",
        "merchant_name",
        "division_name",
        *totals.columns[2:],
        difference,
    )
