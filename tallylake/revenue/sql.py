"""DuckDB SQL reference implementations of the revenue queries."""

from tallylake.functions.sql import (
    date_series,
    first_of_month,
    safe_ratio,
    count_where,
    same,
    total,
    sum_or_zero,
)

_FACTS = """(
SELECT *, last_day(revenue_date) AS revenue_month, CAST(year(revenue_date) AS INT) AS revenue_year
FROM subscription_facts
)"""
_ARR = total("12 * CAST(mrr AS DECIMAL(28,2))")
_CHURNED_CUSTOMER_COUNT = "nullif(count(DISTINCT [customer_name]) FILTER (WHERE mrr > 0 AND churn_flag = 1), 0)"
_LAST_ARR = (
    f"CAST(CASE WHEN max(churn_flag) = 1 THEN -{_ARR} ELSE 0 END AS DECIMAL(28,2))"
)
_LAST_PAID_MONTH = "last_day(max(revenue_date) FILTER (WHERE mrr > 0))"


def _subtotals_sql(measure_expr: str) -> str:
    return f"""
SELECT ['month_product', 'month', 'product', 'total'][grouping(revenue_month, product) + 1] AS grain,
       revenue_month, product, {measure_expr}
FROM {_FACTS} GROUP BY CUBE (revenue_month, product) HAVING count(*) > 0
"""


def _first_billed_date_sql(customer_col: str) -> str:
    return (
        "(SELECT min(revenue_date) FROM subscription_facts a "
        f"WHERE a.mrr > 0.5 AND a.customer_name IS NOT DISTINCT FROM {customer_col})"
    )


CURRENT_ARR = _subtotals_sql(f"{_ARR} AS arr")

CHURNED_CUSTOMERS = _subtotals_sql(f"{_CHURNED_CUSTOMER_COUNT} AS churned_customers")

COHORT_ACQUISITION_MONTH = f"""
SELECT *, {_first_billed_date_sql("g.customer_name")} AS cohort_month
FROM (SELECT DISTINCT customer_name, product FROM subscription_facts WHERE year(revenue_date) = 2025) g
"""

LAST_ARR = f"SELECT customer_name, revenue_month, {_LAST_ARR} AS last_arr FROM {_FACTS} GROUP BY ALL"

LAST_REVENUE_MONTH = f"""
SELECT customer_name, product, {_LAST_PAID_MONTH} AS last_revenue_month
FROM subscription_facts WHERE revenue_date <= DATE '2024-12-31' GROUP BY ALL
"""


def _top_ten_sql(period_col: str) -> str:
    return f"""
WITH ranked AS (
    SELECT *, arr IS NOT NULL AND rank() OVER (PARTITION BY {period_col} ORDER BY arr DESC NULLS LAST) <= 10 AS leads
    FROM (SELECT {period_col}, customer_name, {_ARR} AS arr FROM {_FACTS} GROUP BY ALL)
)
SELECT *, {safe_ratio("top_arr", "total_arr", "NULL")} AS top_share FROM (
    SELECT {period_col}, {count_where("leads")} AS top_customers, {total("CASE WHEN leads THEN arr END")} AS top_arr,
           {total("arr")} AS total_arr
    FROM ranked GROUP BY ALL
)
"""


TOP_N_ARR_VALUE = _top_ten_sql("revenue_month")

CUSTOMER_AGAINST_TOP_TEN = f"""
SELECT c.*, t.* EXCLUDE (revenue_year) FROM (SELECT DISTINCT revenue_year, customer_name FROM {_FACTS}) c
JOIN ({_top_ten_sql("revenue_year")}) t ON {same("c", "t", "revenue_year")}
"""

TOP_CUSTOMERS_BY_ARR = f"""
SELECT *, CAST(rank() OVER (PARTITION BY revenue_month, product ORDER BY arr DESC) AS INT) AS arr_rank
FROM (SELECT revenue_month, product, customer_name, {_ARR} AS arr FROM {_FACTS} WHERE mrr IS NOT NULL GROUP BY ALL)
QUALIFY arr_rank <= 10
"""

YOY_ARR_GROWTH = f"""
WITH m AS (SELECT product, revenue_month, {_ARR} AS arr FROM {_FACTS} WHERE revenue_date IS NOT NULL GROUP BY ALL)
SELECT m.*, p.arr AS prior_arr, CAST(m.arr - p.arr AS DOUBLE) / nullif(CAST(p.arr AS DOUBLE), 0) AS yoy_growth
FROM m LEFT JOIN m p ON {same("m", "p", "product")} AND p.revenue_month = last_day(m.revenue_month - INTERVAL 1 YEAR)
"""

SUBSCRIPTION_MEASURE_MATRIX = f"""
SELECT erp_id, revenue_year, arr, last_arr, churned_customers, CASE WHEN single THEN name END AS selected_customer,
       CASE WHEN single THEN {_first_billed_date_sql("g.name")} END AS cohort_month,
       CASE WHEN single THEN last_paid END AS last_revenue_month
FROM (
    SELECT erp_id, CAST(year(revenue_date) AS INT) AS revenue_year, {_ARR} AS arr, {_LAST_ARR} AS last_arr,
           {_CHURNED_CUSTOMER_COUNT} AS churned_customers, count(DISTINCT [customer_name]) = 1 AS single,
           min(customer_name) AS name, {_LAST_PAID_MONTH} AS last_paid
    FROM subscription_facts GROUP BY ALL
) g
"""

# Dense customer-by-month series over the full date range; months are keyed by their first day.
_MONTHLY_SERIES_CTES = f"""
named AS (
    SELECT *, {first_of_month("revenue_date")} AS month FROM subscription_facts
    WHERE customer_name IS NOT NULL AND revenue_date IS NOT NULL
),
months AS (SELECT {date_series("min(month)", "max(month)", "1 MONTH")} AS month FROM named),
series AS (
    SELECT customer_name, month, greatest({sum_or_zero("mrr")}, 0) AS mrr,
           {count_where("churn_flag = 1")} > 0 AS flagged
    FROM (SELECT * FROM (SELECT DISTINCT customer_name FROM named), months) LEFT JOIN named USING (customer_name, month)
    GROUP BY customer_name, month
)"""

ARR_BRIDGE = f"""
WITH {_MONTHLY_SERIES_CTES},
steps AS (
    SELECT month, 12 * mrr AS now, 12 * coalesce(lag(mrr) OVER w, 0) AS was,
           {count_where("mrr > 0")} OVER w AS paid_months
    FROM series WINDOW w AS (PARTITION BY customer_name ORDER BY month)
)
SELECT last_day(month) AS revenue_month, {total("was")} AS opening_arr,
       {sum_or_zero("CASE WHEN was = 0 AND paid_months = 1 THEN now END")} AS new_arr,
       {sum_or_zero("CASE WHEN was = 0 AND paid_months > 1 THEN now END")} AS reactivation_arr,
       {sum_or_zero("CASE WHEN was > 0 AND now > was THEN now - was END")} AS expansion_arr,
       {sum_or_zero("CASE WHEN now > 0 AND now < was THEN now - was END")} AS contraction_arr,
       {sum_or_zero("CASE WHEN now = 0 THEN -was END")} AS churn_arr, {total("now")} AS closing_arr
FROM steps GROUP BY month
"""

COHORT_RETENTION = f"""
WITH {_MONTHLY_SERIES_CTES},
cohorts AS (SELECT customer_name, min(month) AS cohort FROM named WHERE mrr > 0.5 GROUP BY ALL)
SELECT last_day(cohort) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       count(*) AS cohort_size, {count_where("mrr > 0")} AS active_customers, {_ARR} AS arr,
       {count_where("mrr > 0")} / count(*) AS retention
FROM series JOIN cohorts USING (customer_name) WHERE month >= cohort GROUP BY cohort, month
"""

NET_REVENUE_RETENTION = f"""
WITH {_MONTHLY_SERIES_CTES}
SELECT last_day(now.month) AS revenue_month, count(*) AS base_customers,
       {count_where("now.mrr > 0")} AS retained_customers,
       {total("base.mrr")} AS base_mrr, {total("now.mrr")} AS current_mrr,
       {safe_ratio("sum(now.mrr)", "sum(base.mrr)")} AS net_retention,
       {safe_ratio("sum(least(now.mrr, base.mrr))", "sum(base.mrr)")} AS gross_retention
FROM series now JOIN series base ON now.customer_name = base.customer_name AND base.month = now.month - INTERVAL 1 YEAR
WHERE base.mrr > 0 GROUP BY now.month
"""

DERIVE_CHURN_EVENTS = f"""
WITH {_MONTHLY_SERIES_CTES},
steps AS (
    SELECT *, lead(mrr) OVER w AS next_mrr, flagged OR lead(flagged) OVER w AS marked,
           coalesce(max(month) FILTER (WHERE mrr = 0) OVER w + INTERVAL 1 MONTH, min(month) OVER w) AS since,
           min(month) FILTER (WHERE mrr > 0) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back
    FROM series WINDOW w AS (PARTITION BY customer_name ORDER BY month)
)
SELECT customer_name, last_day(month) AS last_month, last_day(since) AS first_month,
       CAST(date_diff('month', since, month) + 1 AS INT) AS months_paid, CAST(-12 * mrr AS DECIMAL(28,2)) AS lost_arr,
       last_day(back) AS returned_month, marked AS flagged
FROM steps WHERE mrr > 0 AND next_mrr = 0
"""

PAYMENTS_WITH_RATES = """
SELECT *, CASE WHEN len(rates) = 1 THEN CAST(gross_commission AS DECIMAL(20,2)) * rates[1] END AS usd FROM (
    SELECT *, last_day(payment_date) AS payment_month,
           coalesce((SELECT list(DISTINCT rate_to_usd) FROM fx_rates r
                     WHERE r.currency = p.currency AND r.rate_month = last_day(p.payment_date)
                       AND rate_to_usd IS NOT NULL), []) AS rates
    FROM commission_facts p
)
"""

COMMISSION_CONVERTED = f"""
SELECT payment_month, payment_type, CAST(sum(usd) AS DECIMAL(38,8)) AS commission_usd, count(*) AS payment_rows,
       {count_where("len(rates) = 0")} AS unconverted_rows, {count_where("len(rates) > 1")} AS conflict_rows
FROM ({PAYMENTS_WITH_RATES}) GROUP BY ALL
"""

FX_RATE_GAPS = f"""
SELECT payment_month, currency, rate_count,
       CASE WHEN rate_count > 1 THEN 'conflict'
            WHEN EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = g.currency AND rate_to_usd IS NOT NULL
                                                   AND last_day(rate_month) = g.payment_month) THEN 'misdated'
            ELSE 'missing' END AS problem, payment_rows, commission_local
FROM (
    SELECT payment_month, currency, len(rates) AS rate_count, count(*) AS payment_rows,
           {total("gross_commission")} AS commission_local
    FROM ({PAYMENTS_WITH_RATES}) WHERE len(rates) <> 1 GROUP BY ALL
) g
"""

CUSTOMER_REVENUE_OVERVIEW = f"""
SELECT parent_name, revenue_year, {sum_or_zero("mrr")} AS subscription_usd,
       CAST(coalesce(sum(usd), 0) AS DECIMAL(38,8)) AS commission_usd, {count_where("unrated")} AS unconverted_rows
FROM (
    SELECT *, (SELECT min(parent_name) FROM dim_customer d WHERE d.business_key = f.business_key) AS parent_name,
           CAST(year(day) AS INT) AS revenue_year
    FROM (
        SELECT erp_id AS business_key, revenue_date AS day, mrr, NULL AS usd, false AS unrated FROM subscription_facts
        UNION ALL SELECT business_key, payment_date, NULL, usd, len(rates) <> 1 FROM ({PAYMENTS_WITH_RATES})
    ) f
) GROUP BY ALL
"""

CUSTOMER_ULTIMATE_PARENT = """
WITH RECURSIVE parents AS (
    SELECT business_name, min(parent_name) FILTER (WHERE parent_name <> business_name) AS parent_name
    FROM dim_customer WHERE business_name IS NOT NULL GROUP BY ALL
),
reach AS (
    SELECT business_name, business_name AS ancestor FROM parents
    UNION
    SELECT r.business_name, p.parent_name FROM reach r JOIN parents p ON p.business_name = r.ancestor
    WHERE p.parent_name IS NOT NULL
),
tops AS (
    SELECT r.business_name, min(ancestor) FILTER (WHERE p.parent_name IS NULL) AS top, count(*) - 1 AS steps
    FROM reach r LEFT JOIN parents p ON p.business_name = r.ancestor GROUP BY r.business_name
)
SELECT business_name, parent_name, top AS ultimate_parent,
       CAST(CASE WHEN top IS NOT NULL THEN steps END AS INT) AS depth,
       top IS NULL AS in_loop
FROM parents JOIN tops USING (business_name)
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE accounts AS (SELECT DISTINCT customer_name,
erp_id FROM subscription_facts WHERE customer_name IS NOT NULL),
reach AS (
    SELECT customer_name, customer_name AS other FROM accounts
    UNION
    SELECT r.customer_name, b.customer_name
    FROM reach r JOIN accounts a ON a.customer_name = r.other JOIN accounts b ON a.erp_id = b.erp_id
),
billed AS (SELECT customer_name AS other,
min(revenue_date) AS since FROM subscription_facts WHERE mrr > 0.5 GROUP BY ALL)
SELECT customer_name, min(other) AS group_name, count(DISTINCT other) AS group_size, min(since) AS group_cohort_month
FROM reach LEFT JOIN billed USING (other) GROUP BY customer_name
"""
