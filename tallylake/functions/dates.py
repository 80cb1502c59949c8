"""Date parsing, date arithmetic and calendar labels. Day boundaries are in UTC, regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
UNDATED_PARTITION = "undated"

_EXPORT_DATE_PATTERN = r"(?s)^ *(?!0000)\d{4}-\d{1,2}-\d{1,2}(?:[T ].*)?\z"

# Supported worksheet date formats: each Spark datetime pattern maps to a regex that the whole string must match.
DATE_FORMATS = {
    "yyyy-MM-dd": r"^(?!0000)\d{4}-\d{2}-\d{2}\z",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z",
}
MONTH_FORMATS = {
    "MMM yyyy": r"^[A-Za-z]{3} (?!0000)\d{4}\z",
    "MMMM yyyy": r"^[A-Za-z]{4,9} (?!0000)\d{4}\z",
}


def parse_date(text: Column) -> Column:
    """Parse an exported `yyyy-M-d` date, ignoring surrounding spaces and any time part. Return null if invalid."""
    return F.when(text.rlike(_EXPORT_DATE_PATTERN), text.try_cast("date"))


def parse_sheet_date(text: Column, formats: dict[str, str] | None = None) -> Column:
    """Parse a worksheet date. A month such as `Jan 2024` parses to its first day; a bare year returns null."""
    formats = formats or DATE_FORMATS | MONTH_FORMATS
    return F.coalesce(
        *[
            F.when(text.rlike(regex), F.try_to_date(text, pattern))
            for pattern, regex in formats.items()
        ]
    )


def from_day_serial(serial: Column) -> Column:
    """Convert an Excel serial number (days since 1899-12-30) to a date. Return null outside years 1899-9999."""
    days = serial.try_cast("double")
    return F.when(
        (days >= 0) & (days < 2_958_466),
        F.date_add(F.lit(dt.date(1899, 12, 30)), days.cast("int")),
    )


def start_of_day(day: dt.date) -> dt.datetime:
    """Return midnight UTC on the given date as a timezone-aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def run_timestamp(now: dt.datetime | None = None) -> dt.datetime:
    """Return the run timestamp in UTC: `now` if given (treated as UTC if naive), otherwise the current time."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc)
    return (
        now.astimezone(dt.timezone.utc)
        if now.tzinfo
        else now.replace(tzinfo=dt.timezone.utc)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. The result is unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end_from_index(index: Column | str) -> Column:
    """Return the last day of the month with the given `month_index`."""
    index = F.col(index) if isinstance(index, str) else index
    return F.last_day(
        F.add_months(F.lit(dt.date(1970, 1, 1)), (index - 1970 * 12).cast("int"))
    )


def year_month(day: Column | str) -> Column:
    """Format a date as a year-month label, such as `2024-01`."""
    return F.date_format(day, "yyyy-MM")


def month_partition(day: Column | str) -> Column:
    """Return a date's monthly partition value: its `year_month`, or `undated` if the date is null."""
    return F.coalesce(year_month(day), F.lit(UNDATED_PARTITION))


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, such as `Q1`."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def year_quarter(day: Column | str) -> Column:
    """Format a date as a year-quarter label, such as `2024 Q1`."""
    return F.concat(F.year(day).cast("string"), F.lit(" "), quarter_label(day))
