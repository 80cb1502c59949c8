"""Reference implementations of the worksheet queries in DuckDB SQL."""

from tallylake.functions.sql import (
    first_of_month,
    quarter,
    safe_ratio,
    count_where,
    total,
    sum_or_zero,
)


def _parse_number(expr: str, data_type: str = "DECIMAL(18,2)") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN TRY_CAST({expr} AS {data_type}) END"


def _parse_date(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}') "
        f"THEN CAST(try_strptime({expr}, ['%Y-%m-%d', '%m/%d/%Y']) AS DATE) END"
    )


def _parse_date_or_month(expr: str) -> str:
    return (
        rf"coalesce({_parse_date(expr)}, CASE WHEN regexp_full_match({expr}, '[A-Za-z]+ \d{{4}}') "
        f"THEN CAST(try_strptime({expr}, ['%b %Y', '%B %Y']) AS DATE) END)"
    )


def _sheet_ctes(sheet_name: str) -> str:
    """Build CTEs for a sheet's non-null `cells`, its `headers` and its `body` (data cells with their headers).

    When a header is duplicated, only its leftmost column gets a `header` in `body`.
    """
    return f"""
cells AS (SELECT * FROM sheet_cells WHERE sheet = '{sheet_name}' AND value IS NOT NULL),
headers AS (
    SELECT workbook, col_no, value AS header, {_parse_date_or_month("value")} AS header_date,
           col_no = min(col_no) OVER (PARTITION BY workbook, value) AS leftmost
    FROM cells WHERE row_no = 1
),
body AS (
    SELECT workbook, row_no, col_no, value, header_date, CASE WHEN leftmost THEN header END AS header
    FROM cells LEFT JOIN headers USING (workbook, col_no) WHERE row_no > 1
)"""


def _value_for_header(header: str) -> str:
    return f"max(value) FILTER (WHERE header = '{header}')"


_NUMERIC_COLUMN_HEADERS = {
    "gross_txn_volume": "Gross Txn Volume",
    "net_txn_count": "Txn Count",
    "gross_commission": "Gross Commission",
    "interchange": "Interchange",
    "other_fees": "Other Fees",
    "net_commission": "Net Commission",
}

ACCEPTED_PROFITABILITY_ROWS = f"""
WITH {_sheet_ctes("Updated Variance by MID")},
texts AS (
    SELECT workbook, row_no, {_value_for_header("Account Name")} AS business,
           CASE WHEN workbook IN (SELECT workbook FROM headers WHERE header = 'ODIN_ID')
                THEN {_value_for_header("ODIN_ID")} ELSE {_value_for_header("BusinessKey")} END AS business_key,
           {_value_for_header("Payment Type")} AS payment_type, {_value_for_header("Month")} AS month,
           {", ".join(f"coalesce({_value_for_header(header)}, '0') AS {name}" for name, header in _NUMERIC_COLUMN_HEADERS.items())}
    FROM body GROUP BY workbook, row_no
)
SELECT * EXCLUDE (month) FROM (
    SELECT workbook, row_no, business, business_key, payment_type,
           {", ".join(f"{_parse_number(name)} AS {name}" for name in _NUMERIC_COLUMN_HEADERS)}, {_parse_date("month")} AS report_date, month
    FROM texts
) WHERE (month IS NULL OR report_date IS NOT NULL) AND {" AND ".join(f"{name} IS NOT NULL" for name in _NUMERIC_COLUMN_HEADERS)}
"""

PROFITABILITY_LOAD = f"""
SELECT r.*, business AS business_group, 'DEBIT' AS payment_method, 'SALE' AS transaction_type,
       CAST(CASE WHEN abs(net_txn_count) % 2 = 0.5 THEN trunc(net_txn_count) ELSE round(net_txn_count) END AS BIGINT)
           AS txn_count,
       'USD' AS currency, parent_name, 'Business Unit A-ProductA' AS product_id
FROM ({ACCEPTED_PROFITABILITY_ROWS}) r LEFT JOIN dim_customer d ON r.business_key IS NOT DISTINCT FROM d.business_key
"""

PROFITABILITY_BY_PARENT = f"""
SELECT year_quarter, grouping(parent_name) = 1 AS is_total, parent_name, count(DISTINCT business_key) AS businesses,
       CAST(sum(txn_count) AS BIGINT) AS txn_count, {total("gross_txn_volume")} AS gross_txn_volume,
       {total("gross_commission")} AS gross_commission, {total("net_commission")} AS net_commission,
       {safe_ratio("sum(net_commission)", "sum(gross_txn_volume)")} AS net_margin
FROM (SELECT *, {quarter("report_date")} AS year_quarter FROM ({PROFITABILITY_LOAD}))
GROUP BY GROUPING SETS ((year_quarter, parent_name), (year_quarter))
"""

PROFITABILITY_VARIANCE = f"""
WITH m AS (
    SELECT business_key, {first_of_month("report_date")} AS report_month,
           {total("gross_txn_volume")} AS gross_txn_volume, {total("net_commission")} AS net_commission
    FROM ({ACCEPTED_PROFITABILITY_ROWS}) WHERE business_key IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
),
cents AS (
    SELECT m.*, CAST(m.net_commission - p.net_commission AS DECIMAL(28,2)) AS variance,
           CAST((m.gross_txn_volume - p.gross_txn_volume) * 100 AS HUGEINT) * CAST(p.net_commission * 100 AS HUGEINT)
               AS top,
           CAST(p.gross_txn_volume * 100 AS HUGEINT) AS bottom
    FROM m LEFT JOIN m p ON p.business_key = m.business_key AND p.report_month = m.report_month - INTERVAL 1 MONTH
)
SELECT * EXCLUDE (top, bottom),
       CASE WHEN bottom > 0 THEN CAST(CAST(sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)) AS DECIMAL(28,0))
           * 0.01
                                      AS DECIMAL(28,2)) END AS volume_effect,
       CAST(variance - volume_effect AS DECIMAL(28,2)) AS rate_effect
FROM cents
"""

FX_RATES_LOAD = f"""
WITH {_sheet_ctes("FXTable")},
layouts AS (
    SELECT workbook, {count_where("header IN ('Curr', 'Currency')")} AS currencies, count(header_date) > 0 AS wide,
           {count_where("header IN ('CCRate(USD)', 'RateToUSD')")} AS rate_columns,
           bool_or(header = 'Month') AS has_month
    FROM headers GROUP BY workbook
),
lines AS (
    SELECT workbook, row_no, wide, {_value_for_header("Month")} AS month,
           CASE WHEN currencies = 0 THEN 'USD' ELSE coalesce({_value_for_header("Curr")}, {_value_for_header("Currency")}) END AS currency,
           coalesce({_value_for_header("CCRate(USD)")}, {_value_for_header("RateToUSD")}) AS rate
    FROM body JOIN layouts USING (workbook)
    WHERE currencies < 2 AND rate_columns + CAST(wide AS INT) < 2 AND (wide OR has_month)
    GROUP BY workbook, row_no, wide, currencies
),
rates AS (
    SELECT workbook, row_no, currency, {_parse_date_or_month("month")} AS rate_month, rate FROM lines WHERE NOT wide
    UNION ALL
    SELECT workbook, row_no, currency, header_date, value FROM lines JOIN body USING (workbook, row_no)
    WHERE header_date IS NOT NULL
)
SELECT workbook, row_no, currency, rate_month, {_parse_number("rate", "DECIMAL(18,6)")} AS rate_to_usd FROM rates
WHERE rate_month >= DATE '2021-12-31' AND (rate IS NULL OR rate_to_usd IS NOT NULL)
"""

_SUBSCRIPTION_SHEET_CTES = f"""{_sheet_ctes("Summary Subscriptions")},
lines AS (
    SELECT workbook, row_no, {_value_for_header("Account")} AS account, {_value_for_header("ERP_ID")} AS erp_id,
           {_value_for_header("Product")} AS product
    FROM body GROUP BY workbook, row_no
),
details AS (
    SELECT *, {_parse_number("value")} AS mrr FROM lines JOIN body USING (workbook, row_no)
    WHERE account <> 'Total' AND product IS NOT NULL AND header_date IS NOT NULL
)"""

SUBSCRIPTIONS_LOAD = f"""
WITH {_SUBSCRIPTION_SHEET_CTES}
SELECT workbook, row_no, col_no, account AS customer_name, product, coalesce(erp_id, account) AS customer_key,
       last_day(header_date) AS revenue_date, mrr, 'Brand A' AS brand, 'USD' AS currency,
       'Subscription' AS revenue_type, 'Excel' AS source, 'ProductA-' || product AS product_id,
       coalesce(erp_id, account) AS unique_id
FROM details WHERE mrr IS NOT NULL
"""

SUBSCRIPTION_SHEET_TOTALS_CHECK = f"""
WITH {_SUBSCRIPTION_SHEET_CTES},
stated AS (
    SELECT workbook, col_no, CAST({_parse_number("value")} AS DECIMAL(28,2)) AS stated_total
    FROM body JOIN (SELECT workbook, max(row_no) AS row_no FROM lines WHERE account = 'Total' GROUP BY workbook)
    USING (workbook, row_no)
)
SELECT workbook, col_no, last_day(h.header_date) AS revenue_month, {sum_or_zero("mrr")} AS detail_total,
       count(value) - count(mrr) AS bad_cells, stated_total,
       CAST(stated_total - coalesce(sum(mrr), 0) AS DECIMAL(28,2)) AS difference
FROM headers h LEFT JOIN details USING (workbook, col_no) LEFT JOIN stated USING (workbook, col_no)
WHERE h.header_date IS NOT NULL GROUP BY workbook, col_no, h.header_date, stated_total
"""

_REVIEW_HEADERS = (
    "Account ID",
    "Account Name",
    "ODIN_ID",
    "BusinessKey",
    "Payment Type",
    "Month",
    "Comment",
)
_REVIEW_HEADERS += tuple(_NUMERIC_COLUMN_HEADERS.values())

PROFITABILITY_SHEET_REVIEW = f"""
WITH {_sheet_ctes("Updated Variance by MID")}
SELECT workbook, row_no, {_value_for_header("Account ID")} AS account_id, {_value_for_header("Account Name")} AS business,
       coalesce({_value_for_header("ODIN_ID")}, {_value_for_header("BusinessKey")}) AS business_key, {_value_for_header("Payment Type")} AS payment_type,
       {_value_for_header("Month")} AS report_date,
       {", ".join(f"{_value_for_header(header)} AS {name}" for name, header in _NUMERIC_COLUMN_HEADERS.items())},
       {_value_for_header("Comment")} AS comment,
       coalesce(list_sort(list(header) FILTER (WHERE header NOT IN {_REVIEW_HEADERS})), []) AS other_headers
FROM body WHERE header IS NOT NULL GROUP BY workbook, row_no
"""
