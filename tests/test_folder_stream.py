"""Tests for streaming ingestion from a landing folder and for micro-batch logging."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from tallylake.areas import ENTITY, TRANSACTION
from tallylake.ingest import bronze
from tallylake.operations.run_log import RUN_LOG
from tallylake.payments import silver
from tallylake.streaming import batch_log, folder_load, loads
from tests.support import (
    collect_by_key,
    raw_transaction,
    rows,
    stopped_before,
    write_files,
)
from tests.test_streaming import StreamHarness


def test_loads_each_file_version_once_across_restarts_including_hidden_files(
    lake, tmp_path
):
    def write_and_load(label, modified_s, files):
        root = write_files(
            tmp_path / "landing",
            {path: json.dumps(records) for path, records in files.items()},
        )
        for path in files:
            os.utime(f"{root}/{path}", (modified_s, modified_s))
        folder_load.load_available_files(
            lake, root, str(tmp_path / "checkpoint"), label=label
        )

    def make_transactions(**amounts):
        return [
            {"id": key, "settlement_amount": amount} for key, amount in amounts.items()
        ]

    write_and_load("nothing yet", 0, {})
    first_batch = {
        "daily/transaction/a.json": make_transactions(t=1, dropped=10),
        "daily/transaction/_hidden: 100%.json": [*make_transactions(h=100), {}],
        "daily/transaction/notes.txt": "no export",
        "daily/entity/.m.json": {"entity_id": "m"},
    }
    write_and_load("first", 1_700_000_000, first_batch)
    with stopped_before("set_bookmark", TRANSACTION.silver_table), pytest.raises(
        StreamingQueryException
    ):
        write_and_load(
            "second",
            1_700_000_001,
            {"daily/transaction/a.json": make_transactions(t=2, u=None)},
        )
    write_and_load(
        "second",
        1_000_000_000,
        {"initial/transaction/old.json": make_transactions(t=5000, v=1000)},
    )
    write_and_load("idle", 0, {})

    assert collect_by_key(
        silver.read(lake, TRANSACTION), "transaction_id", "settlement_amount"
    ) == {"t": 2, "dropped": 10, "h": 100, "u": None, "v": 1000}
    assert (
        rows(silver.read(lake, ENTITY), "entity_id") == [("m",)]
        and bronze.read_raw_records(lake).count() == 9
    )
    assert rows(lake.read(bronze.QUARANTINE_TABLE), "source_file", "reason") == [
        ("daily/transaction/notes.txt", "bad_path")
    ]
    report = folder_load.build_load_report(lake.read(RUN_LOG))
    assert report.filter("duration_s >= 0").count() == 4 * 3
    assert collect_by_key(
        report.filter("area = 'transaction'"), "label", *report.columns[2:-1]
    ) == {
        "nothing yet": (0, 0, 0, 0, 0, 0, 0, None, 1),
        "first": (2, 0, 1, 4, 3, 0, 3, 111, 1),
        "second": (1, 1, 0, 4, 2, 2, 5, 1112, 3),
        "idle": (0, 0, 0, 0, 0, 0, 5, 1112, 0),
    }


def test_run_log_records_stream_batches_and_failures(lake, tmp_path):
    harness = StreamHarness(lake, tmp_path, loads.apply_corrections, "transaction_raw")
    with batch_log.logged_batches(lake, "corrections"):
        harness.deliver([raw_transaction(1, "t"), raw_transaction(2, "u")])
        with stopped_before(
            "attach", silver.table(lake, loads.LIVE_AREA).changes
        ), pytest.raises(StreamingQueryException):
            harness.deliver([raw_transaction(3, "t")])
        harness.deliver()
    harness.deliver([raw_transaction(4, "unlogged")])
    report = batch_log.build_stream_report(lake.read(RUN_LOG)).filter("duration_s > 0")
    assert rows(report, "job", "batches", "failures", "input_rows", "over_target") == [
        ("corrections", 2, 1, 3, False)
    ]
