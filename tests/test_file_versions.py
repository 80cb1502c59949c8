"""Tests for the overhead of listing a watched directory and reading its files."""

import pyarrow as pa

from tallylake.sources import file_versions, json_ranges
from tests.support import write_files


def test_batch_planning_reuses_file_listing_except_on_replay(tmp_path, monkeypatch):
    root = f"file:{write_files(tmp_path, dict.fromkeys(['a/b/1.json', 'a/c/2.json'], '{}'))}"
    reader = file_versions._FileVersionsReader(root)
    restarted_reader = file_versions._FileVersionsReader(root)
    offset = reader.latestOffset()
    with monkeypatch.context() as patch:
        patch.setattr(reader, "_list", None)
        partitions = reader.partitions({}, offset)
    assert partitions == restarted_reader.partitions({}, offset)
    assert [
        batch["path"].to_pylist()
        for partition in partitions
        for batch in reader.read(partition)
    ] == [["a/b/1.json"], ["a/c/2.json"]]


def test_small_files_are_batched_and_large_file_flushes_batch():
    def read_file(row):
        return {"content": "x" * row["size"]} if row["size"] else None

    file_listing = pa.record_batch({"size": [1, 0, 2**20, *[1] * 1500]})
    batches = json_ranges._map_batches(
        [file_listing], read_file, pa.schema({"content": pa.string()})
    )
    assert [batch.num_rows for batch in batches] == [2, 1024, 476]
