"""Authorize, validate, route and store logged requests according to the upload endpoint's rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.areas import AREA_NAMES
from tallylake.functions.documents import (
    as_array,
    field,
    field_text,
    is_object,
    scalar_text,
    with_parsed_json,
)
from tallylake.functions.text import decode_base64, normalize_token, strip, translate
from tallylake.operators.versions import latest_per_key
from tallylake.session import materialized, run_concurrently
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.merge import MergedTable, unseen_rows

ENVELOPES_TABLE = "landing.envelopes"
REQUEST_LOG_TABLE = "landing.request_log"

WRITER_ROLE = "DataIngest.Write"
UPLOAD_TYPES = ("initial", "daily")

# HTTP status code for each validation outcome.
HTTP_STATUS_CODES = {
    "forbidden": 403,
    "invalid_json": 400,
    "server_error": 500,
    "bad_request": 400,
    "accepted": 200,
}

_LOG_COLUMNS = ("request_id", "received_at", "status", "reason", "blob_path")
_ENVELOPE_COLUMNS = (
    "blob_path",
    "upload_type",
    "area",
    "request_id",
    "received_at",
    "body",
    "loadable",
    "load_id",
)
_ENVELOPE_SCHEMA = (
    "blob_path string, upload_type string, area string, request_id bigint, received_at timestamp, body string, "
    "loadable boolean, load_id bigint, upload_count bigint, counted_in bigint, count_before bigint"
)


def with_roles(requests: DataFrame, writer_role: str = WRITER_ROLE) -> DataFrame:
    """Add the sorted, distinct `roles` of each request's principal, and a `can_write` flag.

    A principal is Base64-encoded JSON containing a list of claims. A role is the value of a claim
    whose type ends in "role". A missing or malformed principal has no roles.
    """

    def extract_role(claim: Column) -> Column:
        claim_type, value = (
            scalar_text(field(claim, name), ("string",)) for name in ("typ", "val")
        )
        return F.when(F.lower(claim_type).endswith("role"), F.nullif(value, F.lit("")))

    decoded = requests.withColumn("_principal", decode_base64(F.col("principal")))
    parsed = with_parsed_json(decoded, F.col("_principal"), "_identity")
    claims = as_array(field(F.col("_identity"), "claims"))
    role_names = F.array_sort(
        F.array_distinct(F.array_compact(F.transform(claims, extract_role)))
    )
    roles = F.when(F.forall(claims, is_object), role_names).otherwise(
        F.array().cast("array<string>")
    )
    return (
        parsed.withColumn("roles", roles)
        .withColumn("can_write", F.array_contains("roles", writer_role))
        .drop("_principal", "_identity")
    )


def validate_requests(
    requests: DataFrame,
    writer_role: str = WRITER_ROLE,
    upload_types: Sequence[str] = UPLOAD_TYPES,
    areas: Sequence[str] = AREA_NAMES,
) -> DataFrame:
    """Add each request's `reason` and HTTP `status`, and the destination path of accepted requests.

    The destination, `blob_path`, is built from `upload_type`, `area` and the file name. A stored file
    is `loadable` only if its name ends in `.json` and contains no slash. Bodies of unauthorized
    requests are not parsed.
    """
    requests_with_roles = with_roles(requests, writer_role)
    parsed = with_parsed_json(
        requests_with_roles, F.when(F.col("can_write"), F.col("body")), "_envelope"
    )
    envelope = F.col("_envelope")
    filename = F.col("_filename")
    cleaned = parsed.withColumns(
        {
            "_filename": strip(field_text(envelope, "filename")),
            "upload_type": normalize_token(field_text(envelope, "upload_type")),
            "area": normalize_token(field_text(envelope, "table")),
        }
    )
    is_routable = (
        (filename != "")
        & F.col("upload_type").isin(*upload_types)
        & F.col("area").isin(*areas)
    )
    reason = (
        F.when(~F.col("can_write"), "forbidden")
        .when(envelope.isNull(), "invalid_json")
        .when(~is_object(envelope), "server_error")
        .when(is_routable, "accepted")
        .otherwise("bad_request")
    )
    is_accepted = F.col("reason") == "accepted"
    return (
        cleaned.withColumn("reason", reason)
        .withColumns(
            {
                "status": translate(F.col("reason"), HTTP_STATUS_CODES),
                "blob_path": F.when(
                    is_accepted, F.concat_ws("/", "upload_type", "area", filename)
                ),
                "loadable": is_accepted
                & filename.endswith(".json")
                & ~filename.contains("/"),
            }
        )
        .drop("_envelope", "_filename")
    )


def store_uploads(
    lake: Lakehouse, requests: DataFrame, **validation_options
) -> DataFrame:
    """Upsert the envelopes of new, accepted requests, and return all stored envelopes.

    Envelopes are stored unmodified, partitioned by load type and area, and a later upload to a path
    replaces the earlier one. File names are treated only as data, never as output paths. Every request
    is logged with its status, without its body or principal. The log is committed last and tracks
    which requests have been processed, so a rerun after an interruption neither loses nor
    double-counts an upload. `validation_options` are passed to `validate_requests`.
    """
    with unseen_rows(
        lake, requests, REQUEST_LOG_TABLE, ["request_id"], "received_at"
    ) as new_requests:
        if new_requests is not None:
            _write_requests(lake, validate_requests(new_requests, **validation_options))
    return lake.read(ENVELOPES_TABLE)


def store_validated_requests(lake: Lakehouse, validated: DataFrame) -> None:
    """Store the output of `validate_requests` as `store_uploads` does, without validating it again."""
    with unseen_rows(
        lake, validated, REQUEST_LOG_TABLE, ["request_id"], "received_at"
    ) as new_requests:
        if new_requests is not None:
            _write_requests(lake, new_requests)


def _write_requests(lake: Lakehouse, validated: DataFrame) -> None:
    load_id = lake.next_load_id(REQUEST_LOG_TABLE)
    is_accepted = F.col("reason") == "accepted"
    prepared = validated.withColumns(
        {
            "body": F.when(is_accepted, F.col("body")),
            "load_id": F.lit(load_id).cast("bigint"),
        }
    )
    with materialized(
        prepared.select(*dict.fromkeys(_LOG_COLUMNS + _ENVELOPE_COLUMNS)), lake.spark
    ) as requests:
        envelope_table = get_or_create_envelope_table(lake)
        updates = _build_envelope_updates(
            envelope_table, requests.filter(is_accepted), load_id
        )
        staged_envelopes, staged_log = run_concurrently(
            lake.spark,
            lambda: envelope_table.draft(updates, check_key=False),
            lambda: lake.draft(REQUEST_LOG_TABLE, requests.select(*_LOG_COLUMNS)),
        )
    envelope_table.publish(staged_envelopes)
    envelope_table.fold()
    lake.attach(staged_log, {"load_id": load_id})


def get_or_create_envelope_table(lake: Lakehouse) -> MergedTable:
    """Return the envelope table, keyed by `blob_path`, creating it if it does not exist."""
    partition_columns = ("upload_type", "area", "load_id")
    hidden_columns = ("counted_in", "count_before")
    table = MergedTable(
        lake, ENVELOPES_TABLE, ("blob_path",), partition_columns, hidden_columns
    )
    table.ensure(_ENVELOPE_SCHEMA)
    return table


def _build_envelope_updates(
    table: MergedTable, accepted_requests: DataFrame, load_id: int
) -> DataFrame:
    """Return the latest envelope and cumulative `upload_count` for each uploaded path.

    New uploads are added to the stored row's count. That row also records the count before the last
    load that incremented it. A retry of the same load restarts from that value, so it is idempotent.
    """
    candidates = accepted_requests.select(*_ENVELOPE_COLUMNS)
    count_inputs = accepted_requests.select(
        "blob_path", F.lit(1).alias("new"), F.lit(0).cast("bigint").alias("before")
    )
    if table.last_merge():
        existing = table.matching(accepted_requests.select("blob_path").distinct())
        previous_count = F.when(
            F.col("counted_in") == load_id, F.col("count_before")
        ).otherwise(F.col("upload_count"))
        candidates = candidates.unionByName(existing.select(*_ENVELOPE_COLUMNS))
        count_inputs = count_inputs.union(
            existing.select("blob_path", F.lit(0), previous_count)
        )
    counts = count_inputs.groupBy("blob_path").agg(
        (F.sum("before") + F.sum("new")).alias("upload_count"),
        F.lit(load_id).cast("bigint").alias("counted_in"),
        F.sum("before").alias("count_before"),
    )
    return latest_per_key(
        candidates, ["blob_path"], ["received_at", "request_id"]
    ).join(counts, "blob_path")
