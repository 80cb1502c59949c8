"""Reference implementations of the payment queries in DuckDB SQL."""

from tallylake.functions.sql import (
    LATEST_FIRST_ORDER,
    RUN_TIME,
    TYPED_FIELDS,
    date_series,
    first_of_month,
    quarter,
    safe_ratio,
    count_where,
    same,
    total,
    sum_or_zero,
    parse_amount,
    parse_date,
)
from tallylake.sources.tables import AMOUNT_COLUMNS

MONTH = first_of_month("activity_date")


def latest(table: str, key: str, condition: str = "true") -> str:
    return f"""
SELECT * FROM {table} WHERE {key} IS NOT NULL AND {condition}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_FIRST_ORDER}) = 1
"""


def typed_transactions(condition: str = "true") -> str:
    return f"""
SELECT id AS transaction_id, merchant_id, {TYPED_FIELDS}, ingestion_ts, record_id
FROM ({latest("transaction_raw", "id", condition)})
"""


def merged_transactions(condition: str = "true") -> str:
    return f"""
WITH loaded AS ({typed_transactions(condition)})
SELECT * EXCLUDE (record_id) FROM loaded
UNION ALL SELECT * FROM posted_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded)
"""


SILVER_TRANSACTIONS_MERGE = merged_transactions()

SILVER_MERCHANT_FEE_MERGE = f"""
SELECT fee_id, merchant_id, {parse_date("activity_date")} AS activity_date,
       {parse_amount("fee_amount")} AS fee_amount, ingestion_ts
FROM ({latest("merchant_fee_raw", "fee_id")})
"""

SILVER_ENTITY_OVERWRITE = f"""
SELECT entity_id, merchant_name, division_name, industry_category, ingestion_ts
FROM ({latest("entity_raw", "entity_id")})
"""


def with_attributes(
    transactions: str = "FROM posted_transactions",
    entities: str = SILVER_ENTITY_OVERWRITE,
) -> str:
    return f"""
SELECT t.*, merchant_name, division_name, industry_category
FROM ({transactions}) t LEFT JOIN ({entities}) e ON t.merchant_id = e.entity_id
"""


def summary(transactions: str, period: str) -> str:
    return f"""
SELECT *, {safe_ratio("settlement_total", "gross_amount_total")} AS settlement_rate,
       {safe_ratio("interchange_total", "settlement_total")} AS interchange_rate,
       {safe_ratio("settlement_total - interchange_total - processor_fee_total", "settlement_total")} AS transaction_margin
FROM (
    SELECT merchant_id, merchant_name, {period}, division_name, industry_category,
           count(DISTINCT transaction_id) AS transaction_count, {total("gross_amount")} AS gross_amount_total,
           {total("settlement_amount")} AS settlement_total, {total("interchange_amount")} AS interchange_total,
           {total("processor_fee")} AS processor_fee_total, {total("network_fee")} AS network_fee_total,
           {total("merchant_fee")} AS merchant_fee_total
    FROM ({transactions}) GROUP BY ALL
)
"""


def report_feed(transactions: str) -> str:
    return f"""
SELECT merchant_id, merchant_name, activity_date, division_name, industry_category, transaction_count,
       CAST(COLUMNS('_total$') AS DOUBLE), settlement_rate, interchange_rate, transaction_margin,
       {RUN_TIME} AS created_at, strftime(activity_date, '%Y-%m') AS year_month,
       concat(merchant_name, ' (', merchant_id, ')') AS merchant_display
FROM ({summary(transactions, "activity_date")})
WHERE activity_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
"""


def daily_totals(transactions: str) -> str:
    return f"""
SELECT merchant_id, activity_date, count(*) AS transaction_count, {total("settlement_amount")} AS settlement_total,
       {total("interchange_amount")} AS interchange_total,
       {safe_ratio("sum(interchange_amount)", "sum(settlement_amount)")} AS tcm
FROM ({transactions}) GROUP BY merchant_id, activity_date
"""


GOLD_FACT_TRANSACTIONS = f"""
SELECT * EXCLUDE (ingestion_ts), {safe_ratio("interchange_amount", "settlement_amount")} AS tcm FROM posted_transactions
"""

GOLD_DIM_MERCHANT = f"""
SELECT DISTINCT merchant_id, merchant_name, division_name, industry_category
FROM ({with_attributes()}) WHERE merchant_id IS NOT NULL
"""

GOLD_DIM_FEE_PROFILE = f"""
WITH charged AS (
    SELECT merchant_id, count(*) AS n, sum(gross_amount) AS gross, sum(merchant_fee) AS fee,
           sum(coalesce(interchange_amount, 0) + coalesce(processor_fee, 0) + coalesce(network_fee, 0)) AS cost
    FROM posted_transactions WHERE merchant_id IS NOT NULL GROUP BY ALL
),
billed AS (
    SELECT merchant_id, count(*) AS n, sum(fee_amount) AS fee, min(activity_date) AS first_day,
           max(activity_date) AS last_day
    FROM ({SILVER_MERCHANT_FEE_MERGE}) WHERE merchant_id IS NOT NULL GROUP BY ALL
),
profile AS (
    SELECT merchant_id, coalesce(c.n, 0) AS transaction_count,
           CAST(coalesce(gross, 0) AS DECIMAL(28,2)) AS gross_amount_total,
           CAST(coalesce(c.fee, 0) AS DECIMAL(28,2)) AS merchant_fee_total,
           CAST(coalesce(cost, 0) AS DECIMAL(28,2)) AS cost_total, coalesce(b.n, 0) AS billed_fee_count,
           CAST(coalesce(b.fee, 0) AS DECIMAL(28,2)) AS billed_fee_total,
           first_day AS first_fee_date, last_day AS last_fee_date
    FROM charged c FULL JOIN billed b USING (merchant_id)
)
SELECT *, {safe_ratio("merchant_fee_total", "gross_amount_total", "NULL")} AS merchant_fee_rate,
       {safe_ratio("cost_total", "gross_amount_total", "NULL")} AS cost_rate,
       {safe_ratio("billed_fee_total", "merchant_fee_total", "NULL")} AS billed_share,
       CASE WHEN merchant_fee_rate IS NULL THEN 'unrated' WHEN merchant_fee_rate < 0.025 THEN 'low'
            WHEN merchant_fee_rate < 0.03 THEN 'standard' ELSE 'high' END AS fee_tier
FROM profile
"""

GOLD_PAYMENTS_SUMMARY_DAILY = f"SELECT * EXCLUDE (transaction_count) FROM ({daily_totals('FROM posted_transactions')})"

WAREHOUSE_SUMMARY_DAILY = f"SELECT *, {RUN_TIME} AS created_at FROM ({summary(with_attributes(), 'activity_date')})"

WAREHOUSE_SUMMARY_MONTHLY = f"""
SELECT *, {RUN_TIME} AS last_updated FROM ({summary(with_attributes(), f"{MONTH} AS activity_month")})
"""

PAYMENTS_REPORT_FEED = report_feed(with_attributes())

PAYMENTS_SUMMARY_WITH_FEES = f"""
WITH t AS (
    SELECT merchant_id, {MONTH} AS activity_month, count(*) AS n,
           {total("settlement_amount")} AS settlement, {total("merchant_fee")} AS fee
    FROM posted_transactions GROUP BY ALL
),
f AS (
    SELECT merchant_id, {MONTH} AS activity_month, count(*) AS n, {total("fee_amount")} AS fee
    FROM ({SILVER_MERCHANT_FEE_MERGE}) GROUP BY ALL
)
SELECT coalesce(t.merchant_id, f.merchant_id) AS merchant_id,
       coalesce(t.activity_month, f.activity_month) AS activity_month, merchant_name, division_name,
       coalesce(t.n, 0) AS transaction_count, coalesce(f.n, 0) AS fee_count, settlement AS settlement_total,
       t.fee AS merchant_fee_total, f.fee AS billed_fee_total,
       CAST(coalesce(f.fee, 0) - coalesce(t.fee, 0) AS DECIMAL(28,2)) AS fee_difference
FROM t FULL JOIN f ON {same("t", "f", "merchant_id", "activity_month")}
LEFT JOIN ({SILVER_ENTITY_OVERWRITE}) e ON e.entity_id = coalesce(t.merchant_id, f.merchant_id)
"""

SETTLEMENT_KPIS = f"""
SELECT *, tcm * 100 AS interchange_pct FROM (
    SELECT CAST(grouping(activity_month, division_name, industry_category) AS INT) AS grain,
           activity_month, division_name, industry_category, count(*) AS transaction_count,
           {total("settlement_amount")} AS total_settlement, {total("interchange_amount")} AS total_interchange,
           {safe_ratio("sum(interchange_amount)", "sum(settlement_amount)")} AS tcm
    FROM (SELECT *, {MONTH} AS activity_month FROM ({with_attributes()}))
    GROUP BY CUBE (activity_month, division_name, industry_category) HAVING count(*) > 0
)
"""

DAILY_KPI_TREND = f"""
WITH t AS (
    SELECT division_name, activity_date AS day, count(*) AS n, sum(settlement_amount) AS amount
    FROM ({with_attributes()}) GROUP BY ALL
),
days AS (SELECT {date_series("DATE '2024-01-01'", "DATE '2024-12-31'")} AS activity_date)
SELECT division_name, activity_date,
       CAST(sum(CASE WHEN day = activity_date THEN n ELSE 0 END) AS BIGINT) AS transaction_count,
       {sum_or_zero("CASE WHEN day = activity_date THEN amount END")} AS settlement_total,
       {sum_or_zero("CASE WHEN day BETWEEN activity_date - 27 AND activity_date THEN amount END")} AS settlement_28d,
       {sum_or_zero(f"CASE WHEN day BETWEEN {MONTH} AND activity_date THEN amount END")} AS settlement_mtd,
       {sum_or_zero("CASE WHEN day BETWEEN DATE '2024-01-01' AND activity_date THEN amount END")} AS settlement_ytd
FROM t, days GROUP BY division_name, activity_date
"""

MERCHANT_MONTHLY_GROWTH = f"""
WITH m AS (
    SELECT merchant_id, {MONTH} AS activity_month, count(*) AS transaction_count,
           {total("settlement_amount")} AS settlement_total
    FROM posted_transactions WHERE merchant_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, {safe_ratio("m.settlement_total - p.settlement_total", "p.settlement_total", "NULL")} AS mom_growth,
       {safe_ratio("m.settlement_total - y.settlement_total", "y.settlement_total", "NULL")} AS yoy_growth
FROM m LEFT JOIN m p ON p.merchant_id = m.merchant_id AND p.activity_month = m.activity_month - INTERVAL 1 MONTH
LEFT JOIN m y ON y.merchant_id = m.merchant_id AND y.activity_month = m.activity_month - INTERVAL 1 YEAR
"""

TOP_MERCHANTS_BY_DIVISION = f"""
WITH q AS (
    SELECT {quarter("activity_date")} AS year_quarter, merchant_id, division_name, merchant_name,
           {total("settlement_amount")} AS settlement_total
    FROM ({with_attributes()})
    WHERE merchant_id IS NOT NULL AND activity_date IS NOT NULL AND settlement_amount IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(rank() OVER (division ORDER BY settlement_total DESC) AS INT) AS settlement_rank,
       {safe_ratio("settlement_total", "sum(settlement_total) OVER division", "NULL")} AS division_share
FROM q WINDOW division AS (PARTITION BY year_quarter, division_name) QUALIFY settlement_rank <= 10
"""

SILVER_MONTH_START_SNAPSHOTS = " UNION ALL ".join(f"""
SELECT DATE '2025-0{month}-01' AS as_of, {MONTH} AS activity_month, count(*) AS transaction_count,
       {total("settlement_amount")} AS settlement_total
FROM ({typed_transactions(f"ingestion_ts < TIMESTAMPTZ '2025-0{month}-01 00:00:00+00'")}) GROUP BY activity_month
""" for month in range(2, 8))

TRANSACTION_LINEAGE = f"""
SELECT id AS transaction_id, record_id, source_file, load_type, ingestion_ts, delivery_count, correction_count,
       source_files, first_ingested_at, id IN (SELECT transaction_id FROM posted_transactions) AS replaces_posted
FROM ({latest("transaction_raw", "id")}) JOIN (
    SELECT id, count(*) AS delivery_count, {count_where("load_type = 'corrections'")} AS correction_count,
           list_sort(list(DISTINCT source_file)) AS source_files, min(ingestion_ts) AS first_ingested_at
    FROM transaction_raw GROUP BY id
) USING (id)
"""


def _merchant_months(transactions: str) -> str:
    return f"""
SELECT merchant_id, {MONTH} AS activity_month, count(*) AS n, {sum_or_zero("settlement_amount")} AS amount
FROM ({transactions}) GROUP BY ALL
"""


CORRECTION_RESTATEMENT = f"""
SELECT *, CAST(settlement_after - settlement_before AS DECIMAL(28,2)) AS settlement_change FROM (
    SELECT coalesce(b.merchant_id, a.merchant_id) AS merchant_id,
           coalesce(b.activity_month, a.activity_month) AS activity_month,
           coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after,
           coalesce(b.amount, 0) AS settlement_before, coalesce(a.amount, 0) AS settlement_after
    FROM ({_merchant_months("FROM posted_transactions")}) b FULL JOIN ({_merchant_months(SILVER_TRANSACTIONS_MERGE)}) a
      ON {same("a", "b", "merchant_id", "activity_month")}
) WHERE count_before <> count_after OR settlement_before <> settlement_after
"""

_VALUES_UNCHANGED = same("run", "old", "merchant_id", "activity_date", *AMOUNT_COLUMNS)

MERGE_CHANGE_COUNTS = f"""
WITH run AS (
    SELECT id AS transaction_id, merchant_id, {TYPED_FIELDS}, ingestion_ts FROM transaction_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingestion_ts ORDER BY {LATEST_FIRST_ORDER}) = 1
),
old AS (
    SELECT * FROM run
    UNION ALL SELECT * REPLACE (TIMESTAMPTZ '0001-01-01 00:00:00+00' AS ingestion_ts) FROM posted_transactions
),
outcomes AS (
    SELECT run.ingestion_ts,
           CASE WHEN old.transaction_id IS NULL THEN 'inserted' WHEN {_VALUES_UNCHANGED} THEN 'unchanged' ELSE 'changed' END
               AS outcome
    FROM run ASOF LEFT JOIN old ON run.transaction_id = old.transaction_id AND run.ingestion_ts > old.ingestion_ts
),
first_seen AS (SELECT min(ingestion_ts) AS since FROM old GROUP BY transaction_id)
SELECT r.ingestion_ts, {count_where("outcome = 'inserted'")} AS inserted, {count_where("outcome = 'changed'")} AS changed,
       {count_where("outcome = 'unchanged'")} AS unchanged,
       (SELECT count(*) FROM first_seen WHERE since <= r.ingestion_ts) AS silver_rows
FROM (SELECT DISTINCT ingestion_ts FROM transaction_raw) r LEFT JOIN outcomes o ON o.ingestion_ts = r.ingestion_ts
GROUP BY r.ingestion_ts
"""

MERCHANT_ATTRIBUTE_HISTORY = f"""
WITH kept AS (
    SELECT * FROM entity_raw WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, ingestion_ts ORDER BY {LATEST_FIRST_ORDER}) = 1
),
starts AS (
    SELECT k.* FROM kept k ASOF LEFT JOIN kept p ON k.entity_id = p.entity_id AND k.ingestion_ts > p.ingestion_ts
    WHERE p.entity_id IS NULL OR NOT ({same("k", "p", "merchant_name", "division_name", "industry_category")})
)
SELECT entity_id, CAST(row_number() OVER w AS INT) AS version, merchant_name, division_name, industry_category,
       ingestion_ts AS valid_from, lead(ingestion_ts) OVER w AS valid_to,
       lead(ingestion_ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY entity_id ORDER BY ingestion_ts)
"""
