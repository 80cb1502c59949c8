"""Tests that landing folders with many small files are listed on executors and read in few tasks."""

import json
import os

import pytest

from tallylake.areas import ENTITY
from tallylake.ingest import bronze
from tallylake.ingest.explore import explore_area
from tallylake.quality.files import file_verdicts
from tallylake.sources.landing import read_landing
from tallylake.sources.listing import list_files
from tests.support import rows, stage_sizes, write_files

FILE_COUNT = 1000


@pytest.fixture
def root(tmp_path):
    exports = {
        f"daily/entity/{n}.json": json.dumps([{"entity_id": f"{n}{x}"} for x in "ab"])
        for n in range(FILE_COUNT)
    }
    return write_files(tmp_path, exports)


def assert_few_tasks(spark, task_counts):
    assert max(task_counts) <= 3 * max(spark.sparkContext.defaultParallelism, 8)


@pytest.mark.parametrize("pattern", ["*.json", "*.{xlsx,txt}"])
def test_distributed_listing_matches_spark_reader(spark, tmp_path, pattern):
    paths = [
        "top.json",
        "a/b/c/d/deep.json",
        "a/b/é 100%.json",
        "a/b/_x.json",
        "a/b/.json",
        "a/_y.json",
        "a/b/up.JSON",
    ]
    paths += [
        "_tmp/b/c.json",
        "a/.b/c.json",
        "a/.b/_c.json",
        "_k=v/b/c.json",
        "a/dir.json/c.txt",
        "a/b/book.xlsx",
    ]
    # One file deliberately contains invalid UTF-8.
    edge_cases = {
        "a/b/empty.json": "",
        "a/b/_empty.json": "",
        "a/b/bytes.json": b"\xff" * 99,
        "a/b/mark.json": "\ufeff{}",
    }
    root = write_files(tmp_path, dict.fromkeys(paths, "{}") | edge_cases)
    actual_df = read_landing(spark, root, pattern, whole_up_to=100)
    expected_df = read_landing(spark, root, pattern)
    assert actual_df.drop("location").dtypes == expected_df.dtypes
    assert rows(actual_df.drop("location")) == rows(expected_df) != []


def test_listing_task_defers_subdirectories_after_reaching_entry_limit(spark, tmp_path):
    paths = ["a/b/c/1", "a/b/2", "a/3", "d/4", "5"]
    listing = list_files(
        spark, f"file:{write_files(tmp_path, dict.fromkeys(paths, 'xy'))}", share=1
    )
    assert rows(listing.files, "path", "size_bytes") == [
        (path, 2) for path in sorted(paths)
    ]
    assert (listing.count, listing.size) == (5, 10)


def test_byte_range_load_uses_few_tasks(spark, lake, root):
    with stage_sizes(spark) as task_counts:
        assert bronze.load_landing(lake, root, range_bytes=30) == 2 * FILE_COUNT
    assert_few_tasks(spark, task_counts)


def test_whole_file_load_uses_few_tasks_and_does_not_reopen_loaded_files(
    spark, lake, root, tmp_path
):
    with stage_sizes(spark) as task_counts:
        assert bronze.load_landing(lake, root) == 2 * FILE_COUNT
    assert_few_tasks(spark, task_counts)
    files_df = read_landing(
        spark, write_files(tmp_path, {"daily/entity/new.json": "{}"}), whole_up_to=100
    )
    os.remove(f"{root}/daily/entity/0.json")
    assert bronze.append_exports(lake, files_df) == 1


def test_explore_area_uses_few_tasks(spark, root):
    with stage_sizes(spark) as task_counts:
        assert (
            explore_area(spark, root, ENTITY).select("entity_id").distinct().count()
            == 2 * FILE_COUNT
        )
    assert_few_tasks(spark, task_counts)


def test_file_validation_uses_few_tasks(spark, root):
    with stage_sizes(spark) as task_counts:
        verdicts_df = file_verdicts(read_landing(spark, root, whole_up_to=44), 44)
        assert rows(verdicts_df, "verdict", "record_count") == [("ok", 2)] * FILE_COUNT
    assert_few_tasks(spark, task_counts)
