"""DuckDB SQL reference implementations of the ingestion queries."""

from tallylake.functions.sql import (
    TRANSACTION_TEXT_FIELDS,
    TYPED_FIELDS,
    quote_amounts,
    json_items,
)
from tallylake.sources.tables import AMOUNT_COLUMNS

ROUTED_FILES = r"""
SELECT *, split_part(path, '/', 1) AS load_type, split_part(path, '/', 2) AS source_area,
       CASE split_part(path, '/', 2) WHEN 'transaction' THEN '$.id' WHEN 'merchant_fee' THEN '$.fee_id'
            ELSE '$.entity_id' END AS key_path
FROM landing_files
WHERE regexp_full_match(path, '(initial|daily|corrections)/(transaction|merchant_fee|entity)/[^/]*\.json')
"""


def _file_records_sql(content: str) -> str:
    return f"""
SELECT * FROM (
    SELECT path, modified_at, load_type, source_area, key_path,
           unnest(items) AS record, CAST(generate_subscripts(items, 1) - 1 AS INT) AS position
    FROM (SELECT *, {json_items("document")} AS items FROM (SELECT *, {content} AS document FROM ({ROUTED_FILES})))
) WHERE json_type(record) = 'OBJECT'
"""


FILE_RECORDS = _file_records_sql("content")
FILE_RECORDS_WITH_EXACT_AMOUNTS = _file_records_sql(quote_amounts("content"))

REQUEST_ROLES = """
WITH decoded AS (SELECT request_id, TRY(decode(from_base64(principal))) AS identity FROM upload_requests),
claims AS (
    SELECT request_id, CASE WHEN json_valid(identity) THEN json_extract(identity, '$.claims[*]') END AS claims
    FROM decoded
),
each_claim AS (
    SELECT request_id, unnest(claims) AS claim FROM claims
    WHERE len(list_filter(claims, lambda c: coalesce(json_type(c), '') <> 'OBJECT')) = 0
),
roles AS (
    SELECT request_id, list_sort(list(DISTINCT json_extract_string(claim, '$.val'))) AS roles FROM each_claim
    WHERE lower(json_extract_string(claim, '$.typ')) LIKE '%role'
      AND json_type(claim, '$.val') = 'VARCHAR' AND json_extract_string(claim, '$.val') <> ''
    GROUP BY request_id
)
SELECT request_id, coalesce(roles, []) AS roles, coalesce(list_contains(roles, 'DataIngest.Write'), false) AS can_write
FROM upload_requests LEFT JOIN roles USING (request_id)
"""


def _envelope_text(name: str) -> str:
    return rf"regexp_replace(coalesce(json_extract_string(envelope, '$.{name}'), ''), '^\s+|\s+$', '', 'g')"


VALIDATED_REQUESTS = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS envelope
    FROM upload_requests JOIN ({REQUEST_ROLES}) USING (request_id)
),
cleaned AS (
    SELECT *, {_envelope_text("filename")} AS filename, lower({_envelope_text("upload_type")}) AS upload_type,
           lower({_envelope_text("table")}) AS area
    FROM parsed
),
judged AS (
    SELECT *, CASE WHEN NOT can_write THEN 'forbidden' WHEN envelope IS NULL THEN 'invalid_json'
                   WHEN json_type(envelope) <> 'OBJECT' THEN 'server_error'
                   WHEN filename = '' OR upload_type NOT IN ('initial', 'daily')
                        OR area NOT IN ('transaction', 'merchant_fee', 'entity') THEN 'bad_request'
                   ELSE 'accepted' END AS reason
    FROM cleaned
)
SELECT *, CASE reason WHEN 'accepted' THEN 200 WHEN 'forbidden' THEN 403 WHEN 'server_error' THEN 500
               ELSE 400 END AS status,
       CASE WHEN reason = 'accepted' THEN upload_type || '/' || area || '/' || filename END AS blob_path
FROM judged
"""

UPLOAD_REQUEST_STATUS = (
    f"SELECT request_id, status, reason, blob_path FROM ({VALIDATED_REQUESTS})"
)

UPLOAD_INTAKE = f"""
SELECT blob_path, upload_type, area, request_id, received_at, body,
       count(*) OVER (PARTITION BY blob_path) AS upload_count,
       filename LIKE '%.json' AND filename NOT LIKE '%/%' AS loadable
FROM ({VALIDATED_REQUESTS}) WHERE reason = 'accepted'
QUALIFY row_number() OVER (PARTITION BY blob_path ORDER BY received_at DESC, request_id DESC) = 1
"""

_DECLARED_FIELDS = ("id", "merchant_id", "activity_date", *AMOUNT_COLUMNS)

DRIFTED_JSON_NORMALIZE = f"""
SELECT path AS source_file, position, id AS transaction_id, merchant_id, {TYPED_FIELDS},
       list_sort(list_filter(json_keys(record), lambda name: name NOT IN {_DECLARED_FIELDS})) AS extra_fields
FROM (
    SELECT path, position, record, {TRANSACTION_TEXT_FIELDS}
    FROM ({FILE_RECORDS_WITH_EXACT_AMOUNTS}) WHERE source_area = 'transaction'
)
"""
