"""DuckDB SQL reference implementations of the monitoring and retention queries."""

from tallylake.functions.sql import (
    RUN_TIME,
    date_series,
    first_of_month,
    count_where,
    seconds,
    parse_date,
    utc_date,
)
from tallylake.ingest.sql import ROUTED_FILES

MISSING_LOADS = f"""
WITH days AS (
    SELECT area, load_date,
           EXISTS (SELECT 1 FROM ({ROUTED_FILES})
                   WHERE load_type = 'daily' AND source_area = area AND {utc_date("modified_at")} = load_date)
                       AS delivered
    FROM (SELECT unnest(['transaction', 'merchant_fee', 'entity']) AS area),
         (SELECT {date_series("DATE '2024-01-01'", "DATE '2025-06-30'")} AS load_date)
),
bounded AS (
    SELECT *, coalesce(max(load_date) FILTER (WHERE delivered) OVER (PARTITION BY area ORDER BY load_date) + 1,
                       DATE '2024-01-01') AS outage_start,
           coalesce(min(load_date) FILTER (WHERE delivered) OVER (PARTITION BY area ORDER BY load_date DESC),
                    DATE '2025-07-01') AS resumed
    FROM days
)
SELECT area, load_date, outage_start, CAST(resumed - outage_start AS INT) AS outage_days FROM bounded
WHERE NOT delivered
"""


def _percentile(list_expr: str, percent: int) -> str:
    return f"list_sort({list_expr})[(len({list_expr}) * {percent} + 99) // 100]"


LOAD_METRICS = f"""
WITH runs AS (
    SELECT *, {first_of_month(utc_date("started_at"))} AS load_month,
           CASE WHEN status = 'succeeded' THEN duration_s END AS took
    FROM load_runs
),
months AS (
    SELECT area, load_month, count(run_id) AS run_count, {count_where("status = 'failed'")} AS failed_runs,
           CAST(coalesce(sum(row_count) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS rows_loaded,
           {count_where("took >= 600")} AS slow_runs, avg(took) AS avg_duration_s,
           list(took) FILTER (WHERE took IS NOT NULL) AS durations
    FROM (SELECT * FROM (SELECT DISTINCT area FROM runs),
                        (SELECT {date_series("min(load_month)", "max(load_month)", "1 MONTH")}
                            AS load_month FROM runs))
    LEFT JOIN runs USING (area, load_month) GROUP BY area, load_month
)
SELECT * EXCLUDE (durations), {_percentile("durations", 95)} AS p95_duration_s,
       rows_loaded / nullif(lag(rows_loaded) OVER (PARTITION BY area ORDER BY load_month), 0) - 1 AS row_growth
FROM months
"""

FAILED_LOAD_RECOVERY = f"""
WITH runs AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY started_at, run_id) AS place FROM load_runs),
failures AS (
    SELECT path, min(place) AS first_place, max(place) AS last_place, min(started_at) AS first_failed_at,
           count(*) AS failures
    FROM runs WHERE status = 'failed' GROUP BY path
),
paths AS (
    SELECT path, first_failed_at, count(*) AS attempts, failures,
           min(started_at) FILTER (WHERE status = 'succeeded' AND place > first_place) AS recovered_at,
           list(status ORDER BY place DESC)[1] AS last_status,
           {count_where("status = 'succeeded' AND place > last_place")} = 0 AS needs_retry
    FROM failures JOIN runs USING (path) GROUP BY path, first_failed_at, failures
)
SELECT path, first_failed_at, attempts, failures, recovered_at,
       {seconds("first_failed_at", "recovered_at")} AS recovery_s,
       last_status, needs_retry
FROM paths
"""

INGESTION_VOLUME_ANOMALIES = f"""
WITH raw AS (SELECT {utc_date("ingestion_ts")} AS ingestion_date, record_id FROM transaction_raw),
days AS (
    SELECT ingestion_date, count(record_id) AS row_count
    FROM (SELECT {date_series("min(ingestion_date)", "max(ingestion_date)")} AS ingestion_date FROM raw)
    LEFT JOIN raw USING (ingestion_date) GROUP BY ingestion_date
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count < baseline / 2 THEN 'low'
               WHEN row_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM (
    SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(CAST(e.row_count AS DOUBLE)) END FROM days e
               WHERE d.ingestion_date - e.ingestion_date IN (7, 14, 21, 28)) AS baseline
    FROM days d
)
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT {first_of_month("day")} AS ingestion_month, load_type, count(*) AS transaction_count,
       {count_where("lag > 1")} AS late_count, {_percentile("list(lag)", 50)} AS median_lag_days,
       {_percentile("list(lag)", 99)} AS p99_lag_days, max(lag) AS max_lag_days
FROM (
    SELECT load_type, {utc_date("ingestion_ts")} AS day, CAST(day - {parse_date("activity_date")} AS INT) AS lag
    FROM transaction_raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_ts, record_id) = 1
) WHERE lag IS NOT NULL GROUP BY ingestion_month, load_type
"""

_FOLDER = "coalesce(nullif(regexp_extract(path, '^(daily|initial|corrections)/', 1), ''), 'other')"
_RETENTION_DAYS = f"""
CASE WHEN blob_type = 'blockBlob' THEN CASE {_FOLDER} WHEN 'daily' THEN 180 WHEN 'initial' THEN 365
    WHEN 'corrections' THEN 14 END END
"""
_ACTION = f"""
CASE WHEN blob_type <> 'blockBlob' THEN 'keep' WHEN age_days > {_RETENTION_DAYS} THEN 'delete'
     WHEN {_FOLDER} = 'daily' AND age_days > 30 THEN 'cool' WHEN {_FOLDER} = 'initial' AND age_days > 60 THEN 'archive'
     ELSE 'keep' END
"""


def _age_days(as_of: str) -> str:
    return f"CAST(floor({seconds('modified_at', as_of)} / 86400) AS INT) AS age_days"


RETENTION_PLAN = f"SELECT path, size_bytes, {_age_days(RUN_TIME)}, {_ACTION} AS action FROM landing_files"

RETENTION_STORAGE_OUTLOOK = f"""
SELECT as_of, {_FOLDER} AS folder, {_ACTION} AS action, count(*) AS file_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM (
    SELECT *, {_age_days("as_of")}
    FROM landing_files, (SELECT {date_series("DATE '2025-07-01'", "DATE '2026-07-01'", "1 MONTH")} AS as_of)
) GROUP BY ALL
"""

RETENTION_UNLOADED_AT_RISK = f"""
SELECT path, size_bytes, delete_at, delete_at <= {RUN_TIME} AS overdue,
       (SELECT count(*) FROM load_runs r WHERE r.path = f.path) AS attempts
FROM (SELECT *, modified_at + to_hours(24 * ({_RETENTION_DAYS} + 1)) AS delete_at FROM landing_files) f
WHERE delete_at <= {RUN_TIME} + INTERVAL 720 HOUR
  AND NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.path = f.path AND status = 'succeeded'
      AND started_at >= modified_at)
"""
