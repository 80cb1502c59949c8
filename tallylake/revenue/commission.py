"""Commission conversion to US dollars, using the FX rate dated the last day of each payment's month.

The rate lookup is an exact match: it never falls back to an earlier rate, and USD payments also
need a rate. Conflicting rates are reported as errors, never resolved automatically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import CONVERTED, total
from tallylake.operators.joins import lookup_value

RATE_JOIN_KEY = ("payment_month", "currency")


def with_payment_month(payments: DataFrame) -> DataFrame:
    """Add `payment_month` as the month-end date of `payment_date`."""
    return payments.withColumn("payment_month", F.last_day("payment_date"))


def with_rate(df: DataFrame, rates: DataFrame, strict: bool = False) -> DataFrame:
    """Look up `rate_to_usd` by month and currency, and add the number of matching rates as `match_count`."""
    return lookup_value(
        df,
        rates.withColumnRenamed("rate_month", "payment_month"),
        RATE_JOIN_KEY,
        "rate_to_usd",
        strict,
    )


def convert_commission(
    payments: DataFrame,
    rates: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    strict: bool = False,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Compute the exact `commission_usd` per group, and count payments with missing or conflicting rates.

    Those payments are excluded from the sum. With `strict`, a conflict fails the job. `beside` lists
    additional aggregate expressions.
    """
    payments = with_payment_month(payments)
    payments_with_rates = with_rate(
        payments if where is None else payments.filter(where), rates, strict
    )
    return payments_with_rates.groupBy(*by).agg(
        *beside,
        F.sum(F.col("gross_commission") * F.col("rate_to_usd"))
        .cast(CONVERTED)
        .alias("commission_usd"),
        F.count("*").alias("payment_rows"),
        F.count_if(F.col("match_count") == 0).alias("unconverted_rows"),
        F.count_if(F.col("match_count") > 1).alias("conflict_rows"),
    )


def find_rate_gaps(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the months and currencies whose commission cannot be converted, with the reason.

    `problem` is `conflict` (multiple distinct month-end rates), `misdated` (rates exist in the month,
    but not at month end) or `missing` (no rate in the month).
    """
    payment_totals = (
        with_payment_month(payments)
        .groupBy(*RATE_JOIN_KEY)
        .agg(
            F.count("*").alias("payment_rows"),
            total("gross_commission").alias("commission_local"),
        )
    )
    month_end = F.last_day("rate_month")
    monthly_rate_counts = (
        rates.filter(F.col("rate_to_usd").isNotNull())
        .groupBy(month_end.alias("payment_month"), "currency")
        .agg(
            F.count_distinct(
                F.when(F.col("rate_month") == month_end, F.col("rate_to_usd"))
            ).alias("rate_count")
        )
    )
    rate_count = F.col("rate_count")
    problem = (
        F.when(rate_count.isNull(), "missing")
        .when(rate_count == 0, "misdated")
        .when(rate_count > 1, "conflict")
    )
    gaps = payment_totals.join(monthly_rate_counts, list(RATE_JOIN_KEY), "left").select(
        *RATE_JOIN_KEY,
        F.coalesce(rate_count, F.lit(0)).alias("rate_count"),
        problem.alias("problem"),
        *payment_totals.columns[2:],
    )
    return gaps.filter(F.col("problem").isNotNull())
