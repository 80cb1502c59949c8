"""DuckDB SQL equivalents of the multi-stage jobs, each written as a full rebuild from its inputs."""

from tallylake.finance.sql import FX_RATES_LOAD, PROFITABILITY_LOAD, SUBSCRIPTIONS_LOAD
from tallylake.functions.sql import (
    RUN_TIME,
    TRANSACTION_TEXT_FIELDS,
    TYPED_FIELDS,
    quote_amounts,
    date_series,
    json_items,
    json_text,
    count_where,
    same,
    parse_amount,
    parse_date,
)
from tallylake.ingest.sql import (
    FILE_RECORDS_WITH_EXACT_AMOUNTS,
    VALIDATED_REQUESTS,
    UPLOAD_INTAKE,
)
from tallylake.operations.sql import RETENTION_PLAN
from tallylake.payments.sql import (
    MONTH,
    PAYMENTS_REPORT_FEED,
    SILVER_TRANSACTIONS_MERGE,
    daily_totals,
    report_feed,
    merged_transactions,
    summary,
    with_attributes,
)
from tallylake.payments.warehouse import TOTAL_SOURCE_COLUMNS


def _current_records_sql(
    area: str, run_order: str = RUN_TIME, files: str = "true"
) -> str:
    return f"""
SELECT record, path, json_extract_string(record, key_path) AS record_key FROM ({FILE_RECORDS_WITH_EXACT_AMOUNTS})
WHERE source_area = '{area}' AND json_type(record, key_path) IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND {files}
QUALIFY row_number() OVER (
    PARTITION BY json_extract_string(record, key_path)
    ORDER BY {run_order} DESC, list_position(['corrections', 'daily', 'initial'], load_type),
             modified_at DESC, path DESC, position DESC
) = 1
"""


_ENTITY_TEXT_COLUMNS = ", ".join(
    map(json_text, ("entity_id", "merchant_name", "division_name", "industry_category"))
)


def _feed_from_files_sql(run_order: str) -> str:
    """Build the report feed query. The SQL expression `run_order` orders the runs that loaded the files."""
    text_fields_sql = f"SELECT {TRANSACTION_TEXT_FIELDS} FROM ({_current_records_sql('transaction', run_order)})"
    transactions_sql = f"SELECT id AS transaction_id, merchant_id, {TYPED_FIELDS} FROM ({text_fields_sql})"
    return report_feed(
        with_attributes(
            transactions_sql,
            f"SELECT {_ENTITY_TEXT_COLUMNS} FROM ({_current_records_sql('entity', run_order)})",
        )
    )


FULL_REFRESH_FILES_TO_REPORT = _feed_from_files_sql(RUN_TIME)

DAILY_LOAD_FROM_FILES = f"""
SELECT * EXCLUDE (created_at) FROM ({_feed_from_files_sql(f"modified_at >= {RUN_TIME} - INTERVAL 168 HOUR")})
"""


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(record, '{path}') = 'VARCHAR' THEN json_extract_string(record, '{path}') END"


SILVER_SCHEMA_EVOLUTION = f"""
WITH texts AS (
    SELECT record, path, {TRANSACTION_TEXT_FIELDS}, {json_text("settlementAmount")} FROM ({_current_records_sql("transaction")})
)
SELECT id AS transaction_id, merchant_id, {TYPED_FIELDS}, {_json_string_sql("$.channel")} AS channel,
       CASE WHEN json_type(record, '$.is_test') = 'BOOLEAN' THEN CAST(record ->> 'is_test' AS BOOLEAN) END AS is_test,
       {_json_string_sql("$.terminal.id")} AS terminal_id,
       CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN
           [json_extract_string(tag, '$') FOR tag IN json_extract(record, '$.tags[*]') IF json_type(tag) = 'VARCHAR']
       END AS tags,
       path AS source_file
FROM (
    SELECT * REPLACE (
        CASE WHEN coalesce(json_type(record, '$.settlement_amount'), 'NULL') = 'NULL' THEN settlementAmount
             ELSE settlement_amount END AS settlement_amount
    ) FROM texts
)
"""

_FEE_TEXT_COLUMNS = ", ".join(
    map(json_text, ("fee_id", "merchant_id", "activity_date", "fee_amount"))
)
_TYPED_FEE_COLUMNS = f"{parse_date('activity_date')} AS activity_date, {parse_amount('fee_amount')} AS fee_amount"

# Maps each area to its text columns, typed columns and main amount expression.
_AREA_FIELDS = {
    "transaction": (
        TRANSACTION_TEXT_FIELDS,
        f"merchant_id, {TYPED_FIELDS}",
        "settlement_amount",
    ),
    "merchant_fee": (
        _FEE_TEXT_COLUMNS,
        f"merchant_id, {_TYPED_FEE_COLUMNS}",
        "fee_amount",
    ),
    "entity": (
        _ENTITY_TEXT_COLUMNS,
        "merchant_name, division_name, industry_category",
        "CAST(NULL AS DECIMAL(18,2))",
    ),
}


def _silver_from_files_sql(files: str) -> str:
    return " UNION ALL ".join(f"""
SELECT '{area}' AS area, record_key, path, {amount_expr} AS amount,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (record_key, path)))) AS fields
FROM (SELECT record_key, path, {typed_columns} FROM (SELECT *, {text_columns} FROM ({_current_records_sql(area, files=files)})))
""" for area, (text_columns, typed_columns, amount_expr) in _AREA_FIELDS.items())


REBUILD_FROM_RETAINED_FILES = f"""
WITH actions AS ({RETENTION_PLAN})
SELECT area, record_key,
       CASE WHEN r.path IS NULL THEN 'lost' WHEN c.fields <> r.fields THEN 'changed' ELSE 'recovered' END AS outcome,
       c.path AS current_file, r.path AS rebuilt_file, coalesce(action = 'archive', false) AS from_archive,
       c.amount AS current_amount, r.amount AS rebuilt_amount
FROM ({_silver_from_files_sql("true")}) c
LEFT JOIN ({_silver_from_files_sql("path IN (SELECT path FROM actions WHERE action <> 'delete')")}) r USING (area, record_key)
LEFT JOIN actions ON actions.path = r.path
"""


def uploaded_records_sql(
    area: str,
    key: str,
    text_columns: str,
    output_columns: str,
    envelopes: str = UPLOAD_INTAKE,
) -> str:
    """Build a query for the latest record per key in an area's loadable `envelopes`."""
    return f"""
WITH envelopes AS (
    SELECT *, json_extract({quote_amounts("body")}, '$.records') AS records
    FROM ({envelopes}) WHERE area = '{area}' AND loadable
),
records AS (
    SELECT blob_path, request_id, received_at, unnest(items) AS record, generate_subscripts(items, 1) AS position
    FROM (SELECT *, {json_items("records")} AS items FROM envelopes)
)
SELECT {output_columns}, blob_path, request_id FROM (SELECT *, {text_columns} FROM records) WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, request_id DESC, position DESC) = 1
"""


TRANSACTION_UPLOAD_SPEC = (
    "transaction",
    "id",
    TRANSACTION_TEXT_FIELDS,
    f"id AS transaction_id, merchant_id, {TYPED_FIELDS}",
)

UPLOADS_TO_SILVER = uploaded_records_sql(*TRANSACTION_UPLOAD_SPEC)

FEE_UPLOAD_SPEC = (
    "merchant_fee",
    "fee_id",
    _FEE_TEXT_COLUMNS,
    f"fee_id, merchant_id, {_TYPED_FEE_COLUMNS}",
)

UPLOADED_FEES_TO_SILVER = uploaded_records_sql(*FEE_UPLOAD_SPEC)

ENTITY_UPLOAD_SPEC = (
    "entity",
    "entity_id",
    _ENTITY_TEXT_COLUMNS,
    "entity_id, merchant_name, division_name, industry_category",
)

UPLOADED_ENTITIES_TO_SILVER = uploaded_records_sql(*ENTITY_UPLOAD_SPEC)

ACCEPTED_UPLOADS = f"""
SELECT *, ends_with(filename, '.json') AND NOT contains(filename, '/') AS loadable
FROM ({VALIDATED_REQUESTS}) WHERE reason = 'accepted'
"""

_TWO_RUN_ENVELOPES = f"""
FROM ({ACCEPTED_UPLOADS}) QUALIFY row_number() OVER (
    PARTITION BY blob_path, received_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    ORDER BY received_at DESC, request_id DESC
) = 1
"""
_TWO_RUN_RECORD_QUERIES = [
    uploaded_records_sql(*spec, _TWO_RUN_ENVELOPES)
    for spec in (TRANSACTION_UPLOAD_SPEC, ENTITY_UPLOAD_SPEC)
]

# Exclude `created_at`: rows unchanged by the second run may have either run's timestamp.
FEED_FROM_UPLOADS = f"SELECT * EXCLUDE (created_at) FROM ({report_feed(with_attributes(*_TWO_RUN_RECORD_QUERIES))})"

SHEETS_TO_CONVERTED_COMMISSION = f"""
WITH quotes AS (
    SELECT rate_month, currency, count(DISTINCT rate_to_usd) AS rates, max(rate_to_usd) AS rate
    FROM ({FX_RATES_LOAD}) GROUP BY ALL
)
SELECT last_day(report_date) AS payment_month, parent_name,
       CAST(sum(gross_commission) AS DECIMAL(28,2)) AS gross_commission,
       CAST(sum(CAST(gross_commission AS DECIMAL(28,2)) * rate) FILTER (WHERE rates = 1) AS DECIMAL(38,8))
           AS commission_usd,
       count(*) AS payment_rows, count(*) FILTER (WHERE coalesce(rates, 0) = 0) AS unconverted_rows,
       count(*) FILTER (WHERE rates > 1) AS conflict_rows
FROM ({PROFITABILITY_LOAD}) p LEFT JOIN quotes q ON q.rate_month = last_day(report_date) AND q.currency = p.currency
GROUP BY ALL
"""

SHEETS_TO_SUBSCRIPTION_MEASURES = f"""
WITH months AS (
    SELECT revenue_date AS revenue_month, customer_name, CAST(12 * sum(mrr) AS DECIMAL(28,2)) AS arr, max(mrr) AS most
    FROM ({SUBSCRIPTIONS_LOAD}) GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY revenue_month ORDER BY arr DESC) <= 10 AS in_top_n FROM months)
SELECT revenue_month, customer_name, arr,
       min(revenue_month) FILTER (WHERE most > 0.5) OVER (PARTITION BY customer_name) AS cohort_month,
       max(revenue_month) FILTER (WHERE most > 0) OVER (PARTITION BY customer_name) AS last_revenue_month,
       in_top_n, CAST(sum(arr) FILTER (WHERE in_top_n) OVER (PARTITION BY revenue_month) AS DECIMAL(28,2)) AS top_n_arr
FROM ranked
"""

DAILY_INCREMENTAL_RUN = summary(
    with_attributes(SILVER_TRANSACTIONS_MERGE), f"{MONTH} AS activity_month"
)

_FEED_DATE_FILTER = "activity_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'"

LAYER_AUDIT = f"""
WITH silver AS ({SILVER_TRANSACTIONS_MERGE}), keys AS (
    SELECT 'gold.fact_transactions' AS layer, transaction_id, activity_date FROM silver
    UNION SELECT 'gold.dim_merchant', merchant_id, NULL FROM silver WHERE merchant_id IS NOT NULL
    UNION SELECT 'warehouse.summary_payments_daily', merchant_id, activity_date FROM silver
    UNION SELECT 'warehouse.summary_payments_monthly', merchant_id, {MONTH} FROM silver
    UNION SELECT 'reporting.payments_report_feed', merchant_id, activity_date FROM silver WHERE {_FEED_DATE_FILTER}
)
SELECT layer, coalesce(strftime(activity_date, '%Y-%m'), 'undated') AS year_month, count(*) AS stored_rows,
       count(*) AS rebuilt_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows, true AS agrees
FROM keys GROUP BY 1, 2
"""

_NIGHTLY_RUN_FILTERS = [
    "false",
    *(
        f"ingestion_ts < TIMESTAMPTZ '2025-06-{day} 00:00:00+00'"
        for day in (28, 29, 30)
    ),
    "true",
]
_NIGHTLY_SUMMARIES = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, '{grain}' AS grain, * FROM ({summary(with_attributes(merged_transactions(run_filter)), period)})"
    for run_no, run_filter in enumerate(_NIGHTLY_RUN_FILTERS)
    for grain, period in (
        ("day", "activity_date AS period"),
        ("month", f"{MONTH} AS period"),
    )
)
_CONSECUTIVE_RUN_JOIN_CONDITION = f"earlier.run_no + 1 = later.run_no AND {same('earlier', 'later', 'grain', 'merchant_id', 'period')}"

NIGHTLY_CHANGE_FEED = f"""
WITH summaries AS MATERIALIZED ({_NIGHTLY_SUMMARIES}),
changes AS (
    SELECT later.*, CASE WHEN earlier.run_no IS NULL THEN 'insert' ELSE 'update' END AS change_type
    FROM summaries later LEFT JOIN summaries earlier ON {_CONSECUTIVE_RUN_JOIN_CONDITION}
    WHERE NOT ({same("earlier", "later", "transaction_count", *TOTAL_SOURCE_COLUMNS)})
    UNION ALL
    SELECT * REPLACE (run_no + 1 AS run_no), 'delete'
    FROM summaries earlier ANTI JOIN summaries later ON {_CONSECUTIVE_RUN_JOIN_CONDITION}
)
SELECT run_no, grain, merchant_id, period, change_type, * EXCLUDE (run_no, grain, merchant_id, period, change_type)
FROM changes WHERE run_no BETWEEN 1 AND 4
"""

_LAST_WEEK_FILTER = "ingestion_ts >= TIMESTAMPTZ '2025-06-24 00:00:00+00'"

INCREMENTAL_SUMMARY_REFRESH = f"""
WITH affected AS (
    SELECT DISTINCT activity_date
    FROM (SELECT * FROM ({merged_transactions(f"NOT {_LAST_WEEK_FILTER}")}) UNION ALL SELECT * FROM ({SILVER_TRANSACTIONS_MERGE}))
    WHERE transaction_id IN (SELECT id FROM transaction_raw WHERE {_LAST_WEEK_FILTER})
)
SELECT s.* FROM ({daily_totals(SILVER_TRANSACTIONS_MERGE)}) s
JOIN affected a ON s.activity_date IS NOT DISTINCT FROM a.activity_date
"""

REPORT_FEED_WINDOW_REFRESH = f"""
SELECT merchant_id, activity_date, strftime(activity_date, '%Y-%m') AS year_month, transaction_count, settlement_total,
       refreshed
FROM (
    SELECT *, false AS refreshed FROM ({daily_totals("FROM posted_transactions")})
    WHERE activity_date BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'
    UNION ALL
    SELECT *, true FROM ({daily_totals(SILVER_TRANSACTIONS_MERGE)})
    WHERE activity_date BETWEEN DATE '2024-12-01' AND DATE '2025-06-30'
)
"""

_MODEL_DATE_QUERIES = {
    "payments_report_feed": f"SELECT activity_date AS day FROM ({PAYMENTS_REPORT_FEED})",
    "profitability_load": f"SELECT report_date AS day FROM ({PROFITABILITY_LOAD})",
    "fx_rates_load": f"SELECT rate_month AS day FROM ({FX_RATES_LOAD})",
    "subscriptions_load": f"SELECT revenue_date AS day FROM ({SUBSCRIPTIONS_LOAD})",
    "calendar_dimension": "SELECT "
    + date_series("DATE '2021-01-01'", "DATE '2026-12-31'")
    + " AS day",
}

REPORTING_MODEL_REFRESH = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date,
       {count_where("day IS NULL OR year(day) NOT BETWEEN 2021 AND 2026")} AS outside_calendar
FROM ({dates_sql})
""" for name, dates_sql in _MODEL_DATE_QUERIES.items())
