"""SQL fragments for the DuckDB reference queries that the tests compare Spark results against.

Each package's `sql` module computes the expected results from the input tables as simply as possible,
without regard for performance, so that it stays independent of the Spark implementation.
"""

from tallylake.sources.tables import AMOUNT_COLUMNS

RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

LATEST_FIRST_ORDER = "ingestion_ts DESC, CASE load_type WHEN 'corrections' THEN 2 WHEN 'daily' THEN 1 ELSE 0 END DESC, record_id DESC"


def parse_date(text: str) -> str:
    return rf"TRY_CAST(regexp_extract(trim({text}, ' '), '(?s)^(\d{{4}}-\d\d?-\d\d?)([T ].*)?$', 1) AS DATE)"


def parse_amount(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        f"THEN TRY_CAST(trim({text}) AS DECIMAL(18,2)) END"
    )


TYPED_FIELDS = ", ".join(
    [
        f"{parse_date('activity_date')} AS activity_date",
        *[f"{parse_amount(name)} AS {name}" for name in AMOUNT_COLUMNS],
    ]
)


def total(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(28,2))"


def sum_or_zero(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28,2))"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def safe_ratio(numerator: str, denominator: str, default: str = "0") -> str:
    return (
        f"CASE WHEN {denominator} > 0 THEN CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) "
        f"ELSE {default} END"
    )


def same(left: str, right: str, *columns: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def utc_date(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def first_of_month(date: str) -> str:
    return f"CAST(date_trunc('month', {date}) AS DATE)"


def quarter(date: str) -> str:
    return f"year({date}) || ' Q' || quarter({date})"


def seconds(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000000) AS BIGINT)"


def date_series(start_date: str, end_date: str, step: str = "1 DAY") -> str:
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL {step})) AS DATE)"


def json_items(document: str) -> str:
    return (
        f"CASE WHEN json_valid({document}) THEN CASE json_type({document}) "
        f"WHEN 'ARRAY' THEN json_extract({document}, '$[*]') WHEN 'OBJECT' THEN [CAST({document} AS JSON)] END END"
    )


def json_text(name: str) -> str:
    return (
        f"CASE WHEN json_type(record, '$.{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string(record, '$.{name}') END AS {name}"
    )


def quote_amounts(document: str) -> str:
    """Quote JSON amounts to preserve their precision, since DuckDB parses JSON decimals as floating point."""
    return rf"""regexp_replace({document}, '("\w+(?:mount|_fee)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')"""


TRANSACTION_TEXT_FIELDS = ", ".join(
    json_text(name) for name in ("id", "merchant_id", "activity_date", *AMOUNT_COLUMNS)
)
