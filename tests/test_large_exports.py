"""Tests that byte-range reads of exports match whole-file reads and that arbitrary JSON round-trips through bronze."""

import json
import random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.__main__ import main
from tallylake.areas import TRANSACTION
from tallylake.ingest import bronze
from tallylake.quality import files as checks
from tallylake.sources import json_ranges
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing
from tests.support import landed, money, rows, table, write_files

EDGE_CASE_STRINGS = st.lists(
    st.sampled_from([*'"\\,[]{}é😀1#!\x7f', "\x7f#", "\x7f#\x7f", "\\u007f"]),
    max_size=6,
).map("".join)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_STRINGS
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_STRINGS, children, max_size=3),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(JSON_VALUES, min_size=1, max_size=8), st.integers(1, 30))
def test_range_summaries_locate_top_level_commas(elements, range_bytes):
    encoded = [json.dumps(element, ensure_ascii=False).encode() for element in elements]
    data = b"[" + b",".join(encoded) + b"]"
    offsets = [len(b",".join(encoded[:n])) + 1 for n in range(1, len(encoded))]
    quote_count = depth = 0
    for start in range(0, len(data), range_bytes):
        escaped = (start - len(data[:start].rstrip(b"\\"))) % 2 == 1
        range_quote_count, summaries = json_ranges.outline(
            data[start : start + range_bytes], escaped
        )
        depth_delta, comma_depth, first_comma, comma_count = summaries[quote_count % 2]
        expected = [
            offset for offset in offsets if start <= offset < start + range_bytes
        ]
        actual = (
            (start + first_comma, comma_count)
            if comma_count and depth + comma_depth == 1
            else None
        )
        assert actual == ((expected[0], len(expected)) if expected else None)
        quote_count = quote_count + range_quote_count
        depth = depth + depth_delta


@pytest.fixture
def root(tmp_path):
    rng = random.Random(1)

    def make_record(n):
        return {
            "id": n,
            "memo": "".join(rng.choices('"\\,[]{}é😀 ', k=rng.randint(0, 60))),
            "n": [[n], {"a": 1}],
        }

    valid_array = json.dumps(
        list(map(make_record, range(40))), ensure_ascii=False, indent=1
    )
    record = json.dumps(make_record(1))
    # All but the first five files are deliberately malformed.
    contents = {
        "sound": "\ufeff \n" + valid_array,
        "strays": f'[{record},7,null,"a,b",[{record},{record}],{{}},{record}]',
        "keyless": f"[{record},{record},{{}}]",
        "one object": record,
        "backslashes": json.dumps([{"id": "\\" * 5000}, {"id": '\\",' * 9}]),
        "cut off": valid_array[:-30],
        "last comma": f"[{record},{' ' * 40}]",
        "two commas": f"[{record},{' ' * 40},{record}]",
        "two arrays": valid_array + valid_array,
        "arrays with comma": f"{valid_array},{valid_array}",
        "bad middle": f"[{record},{{nonsense}},{record}]",
        "not text": valid_array.encode().replace("é".encode(), b"\xff", 1),
    }
    return write_files(
        tmp_path,
        {f"daily/transaction/{name}.json": text for name, text in contents.items()},
    )


def test_byte_range_load_matches_whole_file_load(spark, root):
    whole = Lakehouse.scratch(spark)
    ranged = Lakehouse.scratch(spark)
    assert (
        bronze.load_landing(whole, root)
        == bronze.load_landing(ranged, root, range_bytes=17)
        == 49
    )
    columns_by_table = {
        TRANSACTION.raw_table: ("position", "record_key", "payload"),
        bronze.QUARANTINE_TABLE: ("position", "reason"),
        bronze.LOADED_FILES_TABLE: ("verdict", "record_count"),
    }
    for name, columns in columns_by_table.items():
        actual, expected = (
            rows(lake.read(name), "source_file", "modified_at", *columns)
            for lake in (ranged, whole)
        )
        assert actual == expected
    assert bronze.load_landing(ranged, root, range_bytes=17) == 0


def test_byte_range_validation_matches_whole_file_validation(spark, tmp_path, root):
    renamed = json.dumps(
        [{"id": str(n), "settlementAmount": "1.25"} for n in range(20)]
    )
    # The deliberately truncated copy must contribute no records, even though its first chunks are valid.
    contents = {
        "renamed": renamed,
        "renamed and cut": renamed[:-9],
        "blank": " " * 40,
        "none": f"[{' ' * 40}]",
    }
    write_files(
        tmp_path,
        {f"daily/transaction/{name}.json": text for name, text in contents.items()},
    )
    write_files(
        tmp_path, {"elsewhere/a.json": renamed, "daily/entity/small.json": "{}"}
    )
    whole = Lakehouse.scratch(spark)
    ranged = Lakehouse.scratch(spark)
    main(["exports", "--landing", root, "--root", whole.root, "--prefix", whole.prefix])
    verdicts = checks.validate_landing(ranged, root, range_bytes=17)
    for name in (
        checks.FILE_FINDINGS_TABLE,
        checks.SCHEMA_DRIFT_TABLE,
        checks.RENAMED_FIELDS_TABLE,
    ):
        assert rows(ranged.read(name)) == rows(whole.read(name)) != []
    expected_once = dict.fromkeys(
        ("bad_elements", "no_records", "empty_file", "bad_path"), 1
    )
    assert dict(rows(verdicts.groupBy("verdict").count())) == {
        "ok": 4,
        "missing_keys": 2,
        "invalid_json": 8,
        **expected_once,
    }
    assert rows(ranged.read(checks.RENAMED_FIELDS_TABLE).drop("load_month")) == [
        ("transaction", "settlement_amount", "settlementAmount", 20, 1, money("25.00"))
    ]


def test_reports_hidden_exports_skipped_by_spark(spark, tmp_path):
    hidden_paths = [f"daily/entity/{name}" for name in (".a.json", ".json", "_a.json")]
    files_df = read_landing(
        spark,
        write_files(
            tmp_path, dict.fromkeys([*hidden_paths, "daily/entity/.a.tmp"], "{}")
        ),
    )
    assert rows(checks.file_verdicts(files_df), "path", "verdict") == [
        (path, "hidden_name") for path in hidden_paths
    ]


def test_large_file_is_read_in_bounded_chunks_across_tasks(spark, tmp_path):
    text = json.dumps([{"id": n, "memo": "x" * 100} for n in range(10_000)])
    files_df = read_landing(
        spark,
        write_files(tmp_path, {"initial/transaction/a.json": text}),
        whole_up_to=20_000,
    )
    assert rows(files_df, "content") == [(None,)]
    chunks = rows(
        json_ranges.read_chunks(files_df, 20_000),
        "first_position",
        "content",
        F.spark_partition_id(),
    )
    assert (
        len({partition_id for _, _, partition_id in chunks})
        == spark.sparkContext.defaultParallelism
    )
    assert all(
        len(content) < 20_200 and json.loads(content)[0]["id"] == position
        for position, content, _ in chunks
    )
    assert [
        record for _, content, _ in chunks for record in json.loads(content)
    ] == json.loads(text)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_STRINGS,
            st.dictionaries(EDGE_CASE_STRINGS, JSON_VALUES, max_size=3),
        ),
        min_size=40,
        max_size=40,
    )
)
def test_arbitrary_records_round_trip_through_bronze(spark, samples):
    records = [
        fields | {"id": key}
        for key, fields in [
            *samples,
            ("\x7f#1", {"note": "\x7f#\x7fabc", "\x7f!": 1.5}),
        ]
    ]
    contents = [
        json.dumps(records, ensure_ascii=False).replace("\x7f", replacement)
        for replacement in ("\x7f", r"\u007F")
    ]
    files = [
        landed(f"daily/transaction/{n}.json", text) for n, text in enumerate(contents)
    ]
    lake = Lakehouse.scratch(spark)
    bronze.append_exports(lake, table(spark, "landing_files", files))
    stored = rows(
        lake.read(TRANSACTION.raw_table),
        "source_file",
        "position",
        "record_key",
        "payload",
    )
    assert [(key, json.loads(payload)) for _, _, key, payload in stored] == [
        (record["id"], record) for record in records
    ] * 2
