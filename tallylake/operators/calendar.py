"""Date spines, gap filling for daily and monthly series, and the calendar dimension."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import quarter_label, year_quarter

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def date_spine(
    spark: SparkSession, start: dt.date, end: dt.date, date_col: str = "calendar_date"
) -> DataFrame:
    """Return one row per day from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}.")
    return spark.range((end - start).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(date_col)
    )


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row for each group's missing periods, with nulls in the other columns.

    `df` must have one row per group and `period_col` (a date or month index), so group size is bounded
    by the calendar. Each group is filled from `first` to `last`, which default to its own first and
    last period. A row with a null period is a placeholder that only marks its group as present.
    """
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    period = F.col(period_col)
    start = (
        period
        if first is None
        else F.when(F.row_number().over(window) == 1, first).otherwise(period)
    )
    stop = F.coalesce(
        F.lead(period_col).over(window) - 1, period if last is None else last
    )
    ranges_df = df.withColumns({"_start": start, "_stop": stop}).filter(
        F.col("_start") <= F.col("_stop")
    )
    filled_df = ranges_df.withColumn(
        "_period", F.explode(F.sequence("_start", "_stop"))
    )
    value_cols = [name for name in df.columns if name not in (*group_cols, period_col)]
    return filled_df.select(
        *group_cols,
        F.col("_period").alias(period_col),
        *[
            F.when(period == F.col("_period"), F.col(name)).alias(name)
            for name in value_cols
        ],
    )


def value_at_period_offset(
    value_col: Column | str, group_cols: Sequence[str], period_col: str, offset: int
) -> Column:
    """Return the group's value `offset` periods later (earlier if negative), or null if that period is missing.

    Unlike `lag`, this offsets by period rather than by row, so gaps never return another period's value.
    """
    return F.max(value_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col).rangeBetween(offset, offset)
    )


def with_calendar_columns(dates_df: DataFrame) -> DataFrame:
    """Add the period and label columns that reports group by, derived from `calendar_date`."""
    calendar_date = F.col("calendar_date")
    return dates_df.withColumns(
        {
            "year": F.year(calendar_date).cast("bigint"),
            "month": F.month(calendar_date).cast("bigint"),
            "month_name": F.date_format(calendar_date, "MMMM"),
            "month_short": F.date_format(calendar_date, "MMM"),
            "quarter": quarter_label(calendar_date),
            "year_quarter": year_quarter(calendar_date),
            "month_year": F.date_format(calendar_date, "MMMyy"),
            "end_of_month": F.last_day(calendar_date),
        }
    )


def calendar_table(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension of the reporting model."""
    return with_calendar_columns(date_spine(spark, start, end))
