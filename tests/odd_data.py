"""Edge-case input tables, built from the smallest sample tables plus synthetic test rows."""

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.sources.tables import AMOUNT_COLUMNS, SCHEMAS
from tests.support import (
    WRITER_PRINCIPAL,
    instant,
    landed,
    principal,
    raw_transaction,
    sheet,
    table,
    make_upload_request,
)

NON_NULLABLE_COLUMNS = {
    "upload_requests": {"request_id", "received_at"},
    "landing_files": {"path", "blob_type", "modified_at", "size_bytes"},
    "load_runs": {"run_id", "area", "path", "started_at"},
    "transaction_raw": {"record_id", "load_type", "source_file", "ingestion_ts"},
    "merchant_fee_raw": {"record_id", "load_type", "source_file", "ingestion_ts"},
    "entity_raw": {"record_id", "load_type", "source_file", "ingestion_ts"},
    "posted_transactions": {"transaction_id", "ingestion_ts"},
    "sheet_cells": {"workbook", "sheet", "row_no", "col_no"},
}

EDGE_CASE_DATES = [
    "2024-2-29",
    "2025-02-29",
    " 2024-12-31T23:59:59Z ",
    "2024-06-01 noon",
    "2024-06",
    "20240601",
    "2024-06-01x",
    "",
]
EDGE_CASE_NUMBERS = [
    "1.005",
    "-1.005",
    " 2e2 ",
    ".5",
    "5.",
    "+7",
    "1e-3",
    "9999999999999999.99",
    "9999999999999999.995",
    "NaN",
    "1_0",
]

_EXTRA_ID_OFFSET = 10**9


def _build_edge_case_rows():
    record = {"merchant_id": "", "activity_date": "2024-03-01", "settlement_amount": 5}
    profit_header = [
        "Account Name",
        "BusinessKey",
        "ODIN_ID",
        "Month",
        "Txn Count",
        "Gross Txn Volume",
        "Net Commission",
        "Month",
    ]
    return {
        "transaction_raw": [
            *[
                raw_transaction(_EXTRA_ID_OFFSET + n, f"date{n}", activity_date=text)
                for n, text in enumerate(EDGE_CASE_DATES)
            ],
            *[
                raw_transaction(
                    _EXTRA_ID_OFFSET + 20 + n,
                    f"number{n}",
                    **dict.fromkeys(AMOUNT_COLUMNS, text),
                )
                for n, text in enumerate(EDGE_CASE_NUMBERS)
            ],
            raw_transaction(
                _EXTRA_ID_OFFSET + 41,
                "tie",
                "2025-06-24",
                "corrections",
                activity_date="2019-01-01",
            ),
            raw_transaction(
                _EXTRA_ID_OFFSET + 42,
                "tie",
                "2025-06-24",
                "daily",
                activity_date="2019-02-01",
            ),
            raw_transaction(
                _EXTRA_ID_OFFSET + 43,
                "tie",
                "2025-03-01",
                "backfill",
                activity_date="2019-03-01",
            ),
            raw_transaction(_EXTRA_ID_OFFSET + 44, None, "2025-07-09"),
        ],
        "entity_raw": [
            {
                "record_id": _EXTRA_ID_OFFSET + n,
                "entity_id": entity_id,
                "load_type": "daily",
                "source_file": "e",
                "ingestion_ts": ingested_at,
                **extra_fields,
            }
            for n, (entity_id, ingested_at, extra_fields) in enumerate(
                [
                    ("", "2024-01-01", {"division_name": ""}),
                    ("m", "2024-01-01", {}),
                    ("m", "2024-02-01", {}),
                    (" M", "2024-01-01", {}),
                ]
            )
        ],
        "upload_requests": [
            make_upload_request(
                _EXTRA_ID_OFFSET,
                "2025-01-01",
                "same.json",
                [{"id": 7, **record}, 3, {"id": "7", "merchant_id": True}],
            ),
            make_upload_request(
                _EXTRA_ID_OFFSET + 1, "2025-01-01", "same.json", {"id": "8", **record}
            ),
            make_upload_request(
                _EXTRA_ID_OFFSET + 2, "2024-01-01", "same.json", {"id": "9"}
            ),
            make_upload_request(
                _EXTRA_ID_OFFSET + 3,
                "2025-01-01",
                "other.json",
                [{"id": "8", "merchant_id": {"a": 1}}, {"id": False}, {"id": 8}],
            ),
            make_upload_request(
                _EXTRA_ID_OFFSET + 4, "2025-01-01", "../up.json", "text"
            ),
            *[
                (_EXTRA_ID_OFFSET + 10 + n, "2025-01-01", WRITER_PRINCIPAL, body)
                for n, body in enumerate(["{}}", "{},{}", "1,2", "1] x", " {} ", "[]"])
            ],
            (
                _EXTRA_ID_OFFSET + 20,
                "2025-01-01",
                principal({"typ": "role", "val": "DataIngest.Write"}, "stray"),
                "{}",
            ),
            (
                _EXTRA_ID_OFFSET + 21,
                "2025-01-01",
                principal(
                    {"typ": "ROLE", "val": 5},
                    {"typ": "Role", "val": "é"},
                    {"typ": "role", "val": "z"},
                ),
                "{}",
            ),
        ],
        "landing_files": [
            landed(
                "daily/transaction/odd.json",
                [
                    {"id": "a", **record},
                    None,
                    [1],
                    {"id": 1.5},
                    {"ID": "b"},
                    {"id": {}},
                ],
            ),
            landed(
                "corrections/transaction/odd.json",
                {"id": "a", **record, "gross_amount": True, "note": None},
                "2024-01-01",
            ),
            landed(
                "daily/entity/.json",
                {"entity_id": "", "merchant_name": 12},
                "2025-06-30T23:59:59.999999",
            ),
            landed("daily/entity/blank.json", " \n\t", "2025-05-31T00:00:00.000001"),
            landed(
                "daily/entity/twice.json",
                json.dumps({"entity_id": "x"}) * 2,
                "2025-05-31",
            ),
            landed("daily/entity/closed.json", '[{"entity_id": "x"}]]', "2026-01-01"),
            landed("daily/entity/break.json\n", {}),
        ],
        "load_runs": [
            (
                _EXTRA_ID_OFFSET + n,
                "lonely",
                "daily/transaction/odd.json",
                started_at,
                duration,
                status,
                row_count,
            )
            for n, (started_at, duration, status, row_count) in enumerate(
                [
                    ("2025-01-01T02:00:00", 600, "succeeded", 4),
                    ("2025-01-01T02:00:00", 1, "failed", 0),
                    ("2025-01-01T02:00:00", None, "succeeded", None),
                    ("2025-01-01T03:00:00.5", 3, "failed", None),
                    ("2025-09-30T23:59:59", None, None, None),
                ]
            )
        ],
        "sheet_cells": [
            *sheet(
                "odd",
                "Updated Variance by MID",
                profit_header,
                ["a", "ignored", "k", "1/31/2024", "2.5", "3", "0.01", "junk"],
                ["a", None, "k", "2024-02-01", "-3.5", "1.5", "9", None],
                ["a", None, "k", "2024-03-01", "2.504", "0", "1", None],
                ["a", None, "k", "2024-04-01", None, "7", "-2.005", None],
                ["b", None, None, None, None, None, None, None],
                ["c", None, "k", "Jan 2024", "1", "1", "1", None],
                ["d", None, "k", "2024-01-01", "1e2", "1", "1", None],
                [None] * 8,
                [None] * 8 + ["stray"],
            ),
            *sheet("headless", "Updated Variance by MID", [None], ["x"]),
            *sheet(
                "wide",
                "FXTable",
                ["Month", "Dec 2021", "12/31/2021", "March 2022", "2022"],
                ["x", "1", "2", "bad", "4"],
                [None, None, "0.1234565"],
            ),
            *sheet(
                "long",
                "FXTable",
                ["Month", "Curr"],
                ["Feb 2024", None],
                ["TBD", "EUR"],
                [None, "EUR"],
            ),
            *sheet(
                "clash", "FXTable", ["Curr", "Curr", "Month"], ["A", "B", "2024-01-31"]
            ),
            *sheet("sources", "FXTable", ["RateToUSD", "2024-01-31"], ["1", "2"]),
            *sheet(
                "odd",
                "Summary Subscriptions",
                [
                    "Product",
                    "Account",
                    "Jan 2024",
                    "1/15/2024",
                    "2024-02-30",
                    "Account",
                    "May 2024",
                ],
                ["P", "Total", "9", "9"],
                ["P", "A", "0", "1.005", "5", "Total"],
                ["P", "total", "", "n/a"],
                [None, "B", "1"],
                [None, "Total", "1"],
            ),
            *sheet(
                "bare total",
                "Summary Subscriptions",
                ["Account", "Product", "May 2024"],
                ["Total", None, "1"],
                ["Total"],
            ),
        ],
        "dim_customer": [
            ("k", "Self", "Self"),
            ("k", "Tail", "Ring1"),
            (None, "Ring1", "Ring2"),
            (None, "Ring2", "Ring1"),
            *[(None, f"Chain{n}", f"Chain{n + 1}") for n in range(20)],
        ],
        "subscription_facts": [
            *[
                (f"Link{n * 7 % 23:02}", f"E{n + offset}", "P", "2024-02-29", 0.5, 2)
                for n in range(23)
                for offset in (0, 1)
            ],
            *[(f"Tie{n}", None, "Ties", "2023-02-28", 10**6, 1) for n in range(12)],
            ("Tie0", None, "Ties", "2024-02-29", -5, None),
            (None, "only null", None, "2022-01-15", 3, 1),
            ("Silent", "", "", "2020-06-30", None, None),
        ],
        "commission_facts": [
            ("k", "2024-01-05", None, "ZZZ", "9999999999999999.99"),
            (None, "2024-02-05", "", "ZZZ", 1),
        ],
        "fx_rates": [
            ("2024-01-31", "ZZZ", "123456.654321"),
            ("2024-02-29", "ZZZ", 1),
            ("2024-02-29", "ZZZ", 2),
            (None, None, 1),
        ],
        "posted_transactions": [
            {
                "transaction_id": "",
                "merchant_id": "",
                "activity_date": "2024-12-01",
                "ingestion_ts": "2026-01-01",
            },
            {
                "transaction_id": "tie",
                "merchant_id": "m ",
                "activity_date": "2018-01-01",
                "ingestion_ts": instant("2026-01-01"),
            },
        ],
    }


def write_edge_case_tables(spark, source_dir, output_dir):
    """Copy the input tables, injecting random nulls and duplicates and appending the edge-case rows."""
    rng = random.Random(7)
    edge_cases = _build_edge_case_rows()
    for name in SCHEMAS:
        source_table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        non_nullable = NON_NULLABLE_COLUMNS.get(name, set())
        rows_with_nulls = [
            {
                column: value if column in non_nullable or rng.random() > 0.03 else None
                for column, value in row.items()
            }
            for row in source_table.to_pylist()
        ]
        duplicate_rows = (
            []
            if non_nullable
            else rng.sample(rows_with_nulls, len(rows_with_nulls) // 20)
        )
        edge_case_rows = (
            table(spark, name, edge_cases.get(name, [])).toArrow().to_pylist()
        )
        output_table = pa.Table.from_pylist(
            rows_with_nulls + duplicate_rows + edge_case_rows, source_table.schema
        )
        pq.write_table(output_table, os.path.join(output_dir, f"{name}.parquet"))
    return str(output_dir)
