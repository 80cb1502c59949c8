import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.areas import ENTITY, TRANSACTION
from tallylake.functions.documents import parse_json
from tallylake.ingest import bronze, exports, queries, uploads
from tallylake.ingest.compaction import compact_past_days, compact_raw_table
from tallylake.ingest.explore import explore_area, infer_columns
from tallylake.ingest.initial_export import export_history
from tallylake.payments import silver
from tallylake.plans.upload_load import load_uploads
from tallylake.sources import folders, storage
from tallylake.sources.file_versions import stream_file_versions
from tallylake.sources.landing import read_landing, stream_landing
from tallylake.streaming.loads import ingest_files
from tests.support import (
    WRITER_PRINCIPAL,
    SimulatedCrash,
    collect_by_key,
    day,
    make_df,
    input_rows,
    instant,
    landed,
    principal,
    rows,
    stopped_before,
    table,
    make_upload_request,
    write_files,
)


def test_first_matching_rule_determines_request_status(spark):
    valid = '{"filename": " a.json\\t", "upload_type": "DAILY", "table": "Entity"}'
    cases = [
        (WRITER_PRINCIPAL, valid, (200, "daily/entity/a.json")),
        (principal({"typ": "roles", "val": "DataIngest.Write"}), valid, (403, None)),
        (None, "{bad", (403, None)),
        (WRITER_PRINCIPAL, valid + valid, (400, None)),
        (WRITER_PRINCIPAL, "[1]", (500, None)),
        (WRITER_PRINCIPAL, valid.replace("DAILY", "corrections"), (400, None)),
        (
            WRITER_PRINCIPAL,
            '{"filename": null, "upload_type": "daily", "table": "entity"}',
            (400, None),
        ),
        (
            WRITER_PRINCIPAL,
            '{"filename": 12, "upload_type": "initial", "table": "entity"}',
            (200, "initial/entity/12"),
        ),
    ]
    requests = table(
        spark,
        "upload_requests",
        [(n, "2025-01-01", caller, body) for n, (caller, body, _) in enumerate(cases)],
    )
    assert collect_by_key(
        uploads.validate_requests(requests), "request_id", "status", "blob_path"
    ) == {n: expected for n, (_, _, expected) in enumerate(cases)}


def test_uploads_are_upserted_and_counted_once_across_retries(spark, lake):
    first = [
        make_upload_request(1, "2025-01-02", "a.json"),
        make_upload_request(2, "2025-01-02", "b.json"),
        (3, "2025-01-02", None, "secret"),
    ]
    second = [
        *first,
        make_upload_request(4, "2025-01-03", "a.json"),
        make_upload_request(5, "2025-01-01", "b.json"),
    ]
    uploads.store_uploads(lake, table(spark, "upload_requests", first))
    with stopped_before("attach", uploads.REQUEST_LOG_TABLE), pytest.raises(
        SimulatedCrash
    ):
        uploads.store_uploads(lake, table(spark, "upload_requests", second))
    stored = uploads.store_uploads(lake, table(spark, "upload_requests", second))
    expected = [("daily/transaction/a.json", 4, 2), ("daily/transaction/b.json", 2, 2)]
    assert rows(stored, "blob_path", "request_id", "upload_count") == expected

    files = stored.inputFiles()
    assert (
        uploads.store_uploads(
            lake, table(spark, "upload_requests", second)
        ).inputFiles()
        == files
    )
    assert all("upload_type=daily/area=transaction" in path for path in files)
    log = lake.read(uploads.REQUEST_LOG_TABLE)
    assert collect_by_key(log, "request_id", "status") == {
        1: 200,
        2: 200,
        3: 403,
        4: 200,
        5: 200,
    }
    assert not {"body", "principal"} & set(log.columns)


def test_upload_count_increments_from_stored_row_even_if_retry_adds_requests(
    spark, lake
):
    def store_requests(*request_ids):
        requests = table(
            spark,
            "upload_requests",
            [make_upload_request(n, "2025-01-02", "a.json") for n in request_ids],
        )
        return rows(uploads.store_uploads(lake, requests), "request_id", "upload_count")

    store_requests(1, 2)
    assert store_requests(3) == [(3, 3)]
    lake.detach(uploads.REQUEST_LOG_TABLE, ["load_id"], [("1",)])
    with stopped_before("attach", uploads.REQUEST_LOG_TABLE), pytest.raises(
        SimulatedCrash
    ):
        store_requests(4)
    assert store_requests(3, 4, 5) == [(5, 5)]


def test_landing_load_is_idempotent_and_quarantines_invalid_files(
    spark, lake, tmp_path
):
    # The malformed files are synthetic test data.
    root = write_files(
        tmp_path,
        {
            "daily/transaction/a b%.json": '\ufeff[{"id": 7, "extra": {"n": 90000000000080.01}}, 5, {"id": 1.5}]',
            "corrections/entity/one.json": '{"entity_id": ""}',
            "daily/entity/cut.json": '[{"entity_id": "x"',
            "daily/entity/lines.json": "{}\n{}",
            "daily/entity/bytes.json": b'{"entity_id": "\xff"}',
            "daily/entity/deeper/skipped.json": "{}",
            "daily/refund/skipped.json": "{}",
        },
    )
    for _ in range(2):
        bronze.load_landing(lake, root, instant("2025-07-01T23:30"))
    assert rows(
        bronze.read_raw_records(lake),
        "source_file",
        "position",
        "record_key",
        "payload",
    ) == [
        ("corrections/entity/one.json", 0, "", '{"entity_id":""}'),
        (
            "daily/transaction/a b%.json",
            0,
            "7",
            '{"extra":{"n":90000000000080.01},"id":7}',
        ),
        ("daily/transaction/a b%.json", 2, None, '{"id":1.5}'),
    ]
    assert rows(
        lake.read(bronze.QUARANTINE_TABLE), "source_file", "position", "reason"
    ) == [
        ("daily/entity/bytes.json", None, "invalid_json"),
        ("daily/entity/cut.json", None, "invalid_json"),
        ("daily/entity/lines.json", None, "invalid_json"),
        ("daily/transaction/a b%.json", 1, "not_an_object"),
    ]
    assert lake.partitions(TRANSACTION.raw_table) == [("2025-07-01", "1")]


def test_missing_landing_folder_produces_empty_tables(spark, lake, tmp_path):
    bronze.load_landing(lake, str(tmp_path / "nothing yet"))
    assert bronze.read_raw_records(lake).isEmpty()
    assert read_landing(spark, str(tmp_path)).isEmpty()


def test_interrupted_load_is_retried_and_overwritten_file_is_reloaded(spark, lake):
    original = landed("daily/transaction/a.json", {"id": "old"})
    with stopped_before("attach", bronze.LOADED_FILES_TABLE), pytest.raises(
        SimulatedCrash
    ):
        bronze.append_exports(
            lake, table(spark, "landing_files", [original]), instant("2025-01-01")
        )
    bronze.append_exports(
        lake, table(spark, "landing_files", [original]), instant("2025-01-02")
    )
    overwritten = landed("daily/transaction/a.json", {"id": "new"}, "2025-01-03")
    bronze.append_exports(
        lake, table(spark, "landing_files", [overwritten]), instant("2025-01-03")
    )
    assert rows(lake.read(TRANSACTION.raw_table), "record_key", "load_id") == [
        ("new", 2),
        ("old", 1),
    ]


def test_bronze_preserves_all_records_and_values(spark, odd_data):
    expected = {}
    for file in input_rows(spark, odd_data, "landing_files"):
        if re.fullmatch(
            r"(initial|daily|corrections)/(transaction|merchant_fee|entity)/[^/]*\.json",
            file["path"],
        ):
            try:
                document = json.loads(file["content"] or "", parse_float=Decimal)
            except ValueError:
                continue
            elements = document if isinstance(document, list) else [document]
            expected |= {
                (file["path"], n): record
                for n, record in enumerate(elements)
                if isinstance(record, dict)
            }
    loaded = rows(
        queries.bronze_load(spark, odd_data), "source_file", "position", "payload"
    )
    assert len(loaded) == len(expected)
    assert {
        (path, n): json.loads(payload, parse_float=Decimal)
        for path, n, payload in loaded
    } == expected


def test_explore_area_unions_folders_with_different_schemas(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "initial/entity/a.json": '[{"entity_id": 1, "divisionName": "West", "since": 2020}]',
            "daily/entity/b.json": '{"entity_id": "M2", "division_name": "East"}',
            "daily/entity/lines.json": '{"entity_id": "L1"}\n{"entity_id": "L2"}',
            "daily/entity/stray.json": '[3, {"entity_id": "M3"}]',
            "daily/entity/_hidden.json": '{"entity_id": "H"}',
        },
    )
    result = explore_area(spark, root, ENTITY)
    assert result.columns[3:] == [
        "entity_id",
        "merchant_name",
        "division_name",
        "industry_category",
        "since",
    ]
    assert set(
        rows(result, "source_file", "problem", "entity_id", "division_name", "since")
    ) == {
        ("initial/entity/a.json", None, "1", "West", 2020),
        ("daily/entity/b.json", None, "M2", "East", None),
        ("daily/entity/stray.json", None, "M3", None, None),
        ("daily/entity/stray.json", "not_an_object", None, None, None),
        ("daily/entity/lines.json", "invalid_json", None, None, None),
        ("daily/entity/_hidden.json", "hidden_name", None, None, None),
    }


def test_fields_over_column_limit_stay_in_a_map(spark):
    input_df = make_df(
        spark,
        "n int, text string",
        [(1, '{"a": 1.5, "b": [1]}'), (2, '{"a": 2, "c": "x"}')],
    )
    result = infer_columns(
        input_df.withColumn("record", parse_json(F.col("text"))), ("n",), most_columns=1
    )
    assert result.orderBy("n").collect() == [(1, 1.5, {"b": "[1]"}), (2, 2, {"c": "x"})]


def test_ingestion_stream_can_reload_overwritten_files(spark, lake, tmp_path):
    for key in ("first", "second", None):
        root = write_files(
            tmp_path / "landing",
            {"daily/transaction/a.json": json.dumps({"id": key})} if key else {},
        )
        ingest_files(
            lake, stream_file_versions(spark, root), str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert rows(bronze.read_raw_records(lake), "record_key", "load_id") == [
        ("first", 1),
        ("second", 2),
    ]


def test_past_days_compact_to_one_partition_each_even_if_empty(spark, lake):
    for n, area in enumerate(["transaction", "entity", "entity", "entity"]):
        files = table(spark, "landing_files", [landed(f"daily/{area}/{n}.json", {})])
        bronze.append_exports(lake, files, instant(f"2025-07-0{1 + n // 2}"))
    before = rows(bronze.read_raw_records(lake).drop("last_load_id"))
    compact_past_days(lake, day("2025-07-02"))
    assert rows(bronze.read_raw_records(lake).drop("last_load_id")) == before
    for name in bronze.TABLES:
        assert sorted(lake.partitions(name)) == [
            ("2025-07-01", "2"),
            ("2025-07-02", "3"),
            ("2025-07-02", "4"),
        ]


def test_bronze_and_uploads_preserve_numeric_precision(spark, lake):
    first_record = '{"id": 1.50, "merchant_id": 1e2, "gross_amount": 1234567890123456.78e0, "size": 1e400}'
    records = f'[{first_record}, {{"id": {"7" * 40}}}]'
    expected = [("1.50", "1e2", Decimal("1234567890123456.78")), ("7" * 40, None, None)]
    columns = ("transaction_id", "merchant_id", "gross_amount")
    files = table(spark, "landing_files", [landed("daily/transaction/a.json", records)])
    bronze.append_exports(lake, files)
    stored = collect_by_key(lake.read(TRANSACTION.raw_table), "record_key", "payload")
    json_options = {"parse_int": str, "parse_float": str}
    assert [
        json.loads(stored[key], **json_options) for key in (None, "7" * 40)
    ] == json.loads(records, **json_options)
    normalized = exports.with_raw_fields(
        exports.file_records(exports.filter_loadable_files(files)), TRANSACTION
    )
    assert (
        rows(normalized.select(*silver.typed_columns(TRANSACTION)), *columns)
        == expected
    )
    body = f'{{"filename": "a.json", "upload_type": "daily", "table": "transaction", "records": {records}}}'
    uploaded = load_uploads(
        lake,
        table(spark, "upload_requests", [(1, "2025-01-01", WRITER_PRINCIPAL, body)]),
        [TRANSACTION],
    )
    assert rows(uploaded[TRANSACTION], *columns) == expected


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_export_over_variant_size_limit_loads_all_records(
    spark, lake, tmp_path, streamed
):
    record = json.dumps({"id": "t", "memo": "x" * 10_000})
    root = write_files(
        tmp_path / "landing",
        {"initial/transaction/a.json": f"[{','.join([record] * 14_000)}]"},
    )
    if streamed:
        ingest_files(
            lake, stream_landing(spark, root), str(tmp_path / "checkpoint")
        ).awaitTermination()
    else:
        bronze.load_landing(lake, root)
    assert rows(lake.read(bronze.LOADED_FILES_TABLE), "verdict", "record_count") == [
        ("ok", 14_000)
    ]
    assert (
        lake.read(TRANSACTION.raw_table).filter(F.length("payload") > 10_000).count()
        == 14_000
    )


def test_same_day_loads_compact_to_one_file_and_later_loads_append(spark, lake):
    def load_record(key):
        files = table(
            spark,
            "landing_files",
            [landed(f"daily/transaction/{key}.json", {"id": key})],
        )
        bronze.append_exports(lake, files, instant("2025-07-01"))

    def read_records(after=0):
        return rows(
            bronze.read(lake, TRANSACTION.raw_table).filter(
                bronze.in_load_range(after, 9)
            ),
            "record_key",
            "load_id",
        )

    for key in "abc":
        load_record(key)
    with stopped_before("detach", TRANSACTION.raw_table, 1), pytest.raises(
        SimulatedCrash
    ):
        compact_raw_table(lake, TRANSACTION.raw_table, "record_key")
    assert read_records() == [("a", 1), ("b", 2), ("c", 3)]
    assert rows(
        compact_raw_table(lake, TRANSACTION.raw_table, "record_key"),
        "row_count",
        "files_after",
    ) == [(3, 1)]
    assert lake.partitions(TRANSACTION.raw_table) == [("2025-07-01", "3")]
    load_record("d")
    assert read_records(after=2) == [("c", 3), ("d", 4)]


def test_initial_export_round_trips_after_crash(spark, tmp_path, monkeypatch):
    edge_cases = [
        {
            "transaction_id": "",
            "merchant_id": ' É"\n',
            "gross_amount": "-9999999999999999.99",
            "network_fee": 0,
        }
    ]
    regular_rows = [
        {"transaction_id": f"t{n}", "activity_date": "1970-01-01"} for n in range(11)
    ]
    posted = table(spark, "posted_transactions", edge_cases + regular_rows)
    original_move = folders.move_if_absent

    def move_then_crash(session, source, target):
        original_move(session, source, target)
        if target.endswith("-1.json"):
            raise SimulatedCrash(target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "is_reachable", lambda _: False)
        patch.setattr(folders, "move_if_absent", move_then_crash)
        export_history(posted, str(tmp_path), instant("2025-07-01"), 3)
    next(tmp_path.glob("initial/transaction/*-1.json")).unlink()
    exported = export_history(posted, str(tmp_path), instant("2025-07-01"), 3)
    assert rows(exported, *posted.columns[:-1]) == rows(posted, *posted.columns[:-1])
    assert os.listdir(tmp_path) == ["initial"]
    for path, record_count in set(rows(exported, "source_file", "file_records")):
        assert (
            "20250701T000000" in path
            and len(json.loads((tmp_path / path).read_text())) == record_count <= 3
        )
