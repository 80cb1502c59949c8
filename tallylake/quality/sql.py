"""DuckDB SQL reference queries for the data quality checks."""

from tallylake.areas import AREAS
from tallylake.functions.sql import (
    LATEST_FIRST_ORDER,
    date_series,
    first_of_month,
    json_items,
    quarter,
    count_where,
    total,
    parse_amount,
    parse_date,
    utc_date,
)
from tallylake.ingest.sql import (
    FILE_RECORDS,
    FILE_RECORDS_WITH_EXACT_AMOUNTS,
    ROUTED_FILES,
)
from tallylake.sources.tables import AMOUNT_COLUMNS

KEY_VIOLATIONS = " UNION ALL ".join(f"""
SELECT '{area.name}' AS area, {area.raw_key} AS key_value,
       CASE WHEN {area.raw_key} IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
       count(*) AS row_count, count(DISTINCT [{", ".join(area.fields)}]) AS distinct_versions
FROM {area.name}_raw GROUP BY {area.raw_key} HAVING {area.raw_key} IS NULL OR count(*) > 1
""" for area in AREAS)

_FAILED_CHECKS = [
    *[
        f"CASE WHEN {name} IS NULL THEN 'missing_{name}' END"
        for name in ("id", "merchant_id", "activity_date", "settlement_amount")
    ],
    f"CASE WHEN activity_date IS NOT NULL AND {parse_date('activity_date')} IS NULL THEN 'bad_activity_date' END",
    *[
        f"CASE WHEN {name} IS NOT NULL AND {parse_amount(name)} IS NULL THEN 'bad_{name}' END"
        for name in AMOUNT_COLUMNS
    ],
]

VALIDATE_AND_QUARANTINE = f"""
SELECT * FROM (
    SELECT record_id, id, source_file,
           list_sort(list_filter([{", ".join(_FAILED_CHECKS)}], lambda reason: reason IS NOT NULL)) AS reasons
    FROM transaction_raw
) WHERE len(reasons) > 0
"""

FILE_RECORD_COUNTS = f"""
SELECT path, count(record) AS records,
       {count_where("record IS NOT NULL AND coalesce(json_type(record, r.key_path), 'NULL') = 'NULL'")} AS keyless
FROM ({ROUTED_FILES}) LEFT JOIN ({FILE_RECORDS}) r USING (path) GROUP BY path
"""

LANDING_FILE_VALIDATION = rf"""
SELECT path,
       CASE WHEN records IS NULL THEN 'bad_path' WHEN regexp_full_match(coalesce(content, ''), '\s*') THEN 'empty_file'
            WHEN NOT json_valid(content) THEN 'invalid_json' WHEN items IS NULL THEN 'not_records'
            WHEN len(items) = 0 THEN 'no_records' WHEN len(items) > records THEN 'bad_elements'
            WHEN keyless > 0 THEN 'missing_keys' ELSE 'ok' END AS verdict,
       CASE WHEN items IS NOT NULL THEN records END AS record_count,
       CASE WHEN items IS NOT NULL THEN keyless END AS missing_key_count
FROM (SELECT *, {json_items("content")} AS items FROM landing_files WHERE workbook IS NULL)
LEFT JOIN ({FILE_RECORD_COUNTS}) USING (path)
"""

_EXPECTED_FIELDS = ", ".join(
    str((area.name, *field_spec))
    for area in AREAS
    for field_spec in area.json_types.items()
)

SCHEMA_DRIFT_REPORT = f"""
WITH expected (source_area, field_name, json_kind) AS (VALUES {_EXPECTED_FIELDS}),
records AS ({FILE_RECORDS}),
findings AS (
    SELECT source_area, modified_at, path, field_name, 'added' AS drift
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
    ANTI JOIN expected USING (source_area, field_name)
    UNION ALL
    SELECT source_area, modified_at, path, field_name,
           CASE WHEN found IS NULL THEN 'missing' WHEN found = 'NULL' THEN NULL
                WHEN found = 'VARCHAR' AND json_kind = 'string' THEN NULL
                WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_kind = 'number' THEN NULL ELSE 'retyped' END
    FROM (SELECT *, json_type(record, '$.' || field_name) AS found FROM records JOIN expected USING (source_area))
)
SELECT source_area AS area, {utc_date("modified_at")} AS load_date, field_name, drift, count(*) AS record_count,
       count(DISTINCT path) AS file_count
FROM findings WHERE drift IS NOT NULL GROUP BY ALL
"""

RECONCILE_LANDED_LOADED = f"""
WITH loaded AS (
    SELECT path, count(*) OVER (PARTITION BY path) AS runs, row_count FROM load_runs WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT path, records AS landed_records, coalesce(runs, 0) AS succeeded_runs, row_count AS loaded_records,
       CASE WHEN records IS NULL THEN 'not_landed' WHEN runs IS NULL THEN 'not_loaded'
            WHEN row_count IS NULL THEN 'count_unknown' WHEN row_count <> records THEN 'mismatch'
            WHEN runs > 1 THEN 'loaded_twice' ELSE 'ok' END AS outcome
FROM ({FILE_RECORD_COUNTS}) FULL JOIN loaded USING (path)
"""

LAYER_COUNT_RECONCILIATION = f"""
SELECT {utc_date("ingestion_ts")} AS ingestion_date, load_type, count(*) AS raw_rows,
       {count_where("fate = 'null_key'")} AS null_key_rows, {count_where("fate = 'superseded'")} AS superseded_rows,
       {count_where("fate = 'updated'")} AS updated_rows, {count_where("fate = 'inserted'")} AS inserted_rows
FROM (
    SELECT *, CASE WHEN id IS NULL THEN 'null_key'
                   WHEN row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}) > 1 THEN 'superseded'
                   WHEN id IN (SELECT transaction_id FROM posted_transactions) THEN 'updated' ELSE 'inserted' END
                       AS fate
    FROM transaction_raw
) GROUP BY ALL
"""

ORPHAN_MERCHANTS = f"""
SELECT *, (SELECT min(entity_id) FROM entity_raw
           WHERE upper(trim(entity_id, ' ')) = upper(trim(merchant_id, ' '))) AS likely_entity_id
FROM (
    SELECT merchant_id, count(*) AS transaction_count, {total("settlement_amount")} AS settlement_total,
           min(activity_date) AS first_date, max(activity_date) AS last_date
    FROM posted_transactions WHERE NOT EXISTS (SELECT 1 FROM entity_raw WHERE entity_id = merchant_id) GROUP BY ALL
)
"""

RENAMED_FIELD_REPORT = f"""
WITH expected (source_area, field_name, json_kind) AS (VALUES {_EXPECTED_FIELDS}),
fields AS (SELECT *, unnest(json_keys(record)) AS found_as FROM ({FILE_RECORDS_WITH_EXACT_AMOUNTS}))
SELECT f.source_area AS area, {first_of_month(utc_date("modified_at"))} AS load_month, field_name, found_as,
       count(*) AS record_count, count(DISTINCT path) AS file_count,
       {total(f"CASE WHEN json_kind = 'number' THEN {parse_amount('json_extract_string(record, found_as)')} END")}
           AS amount_missed
FROM fields f JOIN expected e
  ON f.source_area = e.source_area AND regexp_replace(lower(found_as), '[^a-z0-9]', '', 'g') = replace(field_name, '_',
  '')
WHERE NOT list_contains(json_keys(record), field_name) GROUP BY ALL
"""

CALENDAR_COVERAGE = f"""
WITH days AS (
    SELECT {date_series("DATE '2021-01-01'", "DATE '2026-12-31'")} AS day UNION SELECT activity_date
    FROM posted_transactions
    UNION SELECT revenue_date FROM subscription_facts UNION SELECT payment_date FROM commission_facts
)
SELECT day AS calendar_date, coalesce(year(day) BETWEEN 2021 AND 2026, false) AS in_calendar,
       (SELECT count(*) FROM posted_transactions WHERE activity_date IS NOT DISTINCT FROM day) AS transactions,
       (SELECT count(*) FROM subscription_facts WHERE revenue_date IS NOT DISTINCT FROM day) AS subscription_rows,
       (SELECT count(*) FROM commission_facts WHERE payment_date IS NOT DISTINCT FROM day) AS commission_rows,
       year(day) AS year, month(day) AS month, monthname(day) AS month_name, strftime(day, '%b') AS month_short,
       'Q' || quarter(day) AS quarter, {quarter("day")} AS year_quarter, strftime(day, '%b%y') AS month_year,
       last_day(day) AS end_of_month
FROM days
"""
