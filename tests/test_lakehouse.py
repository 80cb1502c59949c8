import os
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallylake import session
from tallylake.ingest import compaction
from tallylake.operations.retention import find_superseded_files
from tallylake.operators.versions import KeyViolationError
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.merge import MergedTable
from tests.support import SimulatedCrash, make_df, rows

TABLE = "test.items"
ITEMS_SCHEMA = "key string, value int, part string"


def test_failed_write_preserves_existing_table(spark, lake):
    stored = lake.replace(
        TABLE, make_df(spark, ITEMS_SCHEMA, [("a", 1, "x")]), ["part"]
    )
    with pytest.raises(Exception, match="made-up failure"):
        lake.replace(
            TABLE,
            stored.withColumn("value", F.raise_error("made-up failure").cast("int")),
            ["part"],
        )
    assert rows(lake.read(TABLE)) == [("a", 1, "x")]


def test_replace_supports_self_overwrite_and_layout_changes(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "it's here"), "quoted_")
    lake.replace(
        TABLE, make_df(spark, ITEMS_SCHEMA, [("a", 1, "x/=y"), ("b", 2, "z")]), ["part"]
    )
    lake.replace(TABLE, lake.read(TABLE).filter("value = 1"), ["part"])
    assert lake.partitions(TABLE) == [("x/=y",)]
    assert rows(lake.replace(TABLE, make_df(spark, ITEMS_SCHEMA, [("c", 3, "z")]))) == [
        ("c", 3, "z")
    ]
    assert rows(lake.replace(TABLE, lake.read(TABLE).drop("part"))) == [("c", 3)]


def make_merged_table(spark, lake, items):
    table = MergedTable(lake, TABLE, ("key",), ("part",))
    table.ensure(ITEMS_SCHEMA)
    table.publish(table.draft(make_df(spark, ITEMS_SCHEMA, items)))
    return table


def test_merge_writes_only_changes_and_compaction_rewrites_only_affected_partitions(
    spark, lake
):
    table = make_merged_table(spark, lake, [("a", 1, "left"), ("b", 2, "untouched")])
    before = set(lake.read(table.base).inputFiles())
    for value in (5, None):
        draft = table.draft(make_df(spark, ITEMS_SCHEMA, [("a", value, "entered")]))
        table.publish(draft)
    assert (
        rows(draft.rows) == [("a", None, "entered", None)]
        and set(lake.read(table.base).inputFiles()) == before
    )
    assert rows(table.read()) == [("a", None, "entered"), ("b", 2, "untouched")]
    assert table.fold() == 2 and not lake.partitions(table.changes)
    assert rows(table.read()) == [("a", None, "entered"), ("b", 2, "untouched")]
    assert sorted(lake.partitions(table.base)) == [("entered",), ("untouched",)]
    assert len(before & set(lake.read(table.base).inputFiles())) == 1
    assert (
        sum(
            "part=left" in path for (path,) in rows(find_superseded_files(lake), "path")
        )
        == 1
    )


def test_readers_see_consistent_snapshot_between_catalog_statements(
    spark, lake, monkeypatch
):
    old = [("a", 1, "x"), ("b", 2, "x"), ("c", 3, "y")]
    new = [("a", 9, "y"), ("b", 2, "x"), ("c", 9, "z")]
    table = make_merged_table(spark, lake, old)
    original_alter = lake._alter
    snapshots = []
    lock = threading.Lock()

    def alter_and_snapshot(name, change):
        with lock:
            original_alter(name, change)
            snapshots.append(rows(table.read()))

    draft = table.draft(make_df(spark, ITEMS_SCHEMA, [new[0], new[2]]))
    assert rows(table.read()) == old
    monkeypatch.setattr(lake, "_alter", alter_and_snapshot)
    table.publish(draft)
    table.fold()
    assert len(snapshots) >= 5 and all(snapshot == new for snapshot in snapshots)


def test_table_stays_readable_after_crash_during_schema_change(
    spark, lake, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    lake.replace(TABLE, make_df(spark, ITEMS_SCHEMA, [("a", 1, "x")]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake, "_alter", crash)
        lake.replace(TABLE, lake.read(TABLE).drop("part"))
    assert rows(lake.read(TABLE)) == [("a", 1)]


def test_merge_rejects_duplicate_keys(spark, lake):
    with pytest.raises(KeyViolationError):
        make_merged_table(spark, lake, [("a", 1, "x")]).draft(
            make_df(spark, ITEMS_SCHEMA, [("b", 1, "x"), ("b", 2, "y")])
        )


def test_replace_rejects_rows_outside_target_partitions(spark, lake):
    with pytest.raises(ValueError, match="outside"):
        lake.replace(
            TABLE, make_df(spark, ITEMS_SCHEMA, [("a", 1, "x")]), ["part"], [("y",)]
        )


def test_replace_rejects_externally_created_table(spark, lake):
    spark.sql(f"CREATE SCHEMA {lake.name('test')}")
    spark.range(1).write.saveAsTable(lake.name(TABLE))
    with pytest.raises(ValueError, match="not created by this library"):
        lake.replace(TABLE, make_df(spark, ITEMS_SCHEMA, []))
    assert rows(lake.read(TABLE)) == [(0,)]


def test_append_is_idempotent_per_load_id(spark, lake):
    for load_id in (1, 2, 2):
        lake.append(TABLE, make_df(spark, "value int", [(load_id,)]), load_id=load_id)
    assert rows(lake.read(TABLE)) == [(1, 1), (2, 2)]
    assert lake.next_load_id(TABLE) == 3


def make_fragmented_table(spark, lake):
    df = spark.range(0, 600, numPartitions=6).select(
        F.lit("copy").alias("key"),
        F.nullif(F.col("id") % 2, F.lit(0)).alias("value"),
        (F.col("id") < 500).cast("int").alias("part"),
    )
    lake.publish(lake.draft(TABLE, df, ["part"], rebalance=False))
    return rows(lake.read(TABLE))


def test_compaction_keeps_every_row_and_splits_by_size(spark, lake):
    before = make_fragmented_table(spark, lake)
    file_bytes = os.path.getsize(lake.read(TABLE).inputFiles()[0].removeprefix("file:"))
    assert rows(compaction.compact(lake, TABLE, ["part"], file_bytes * 3))[1][2] <= 2
    assert [
        file_count
        for _, _, file_count, _ in rows(compaction.compact(lake, TABLE, ["part"]))
    ] == [1, 1]
    assert rows(lake.read(TABLE)) == before


def test_compaction_aborts_on_row_loss_and_preserves_table(spark, lake, monkeypatch):
    before = make_fragmented_table(spark, lake)
    original_draft = lake.draft
    monkeypatch.setattr(
        lake,
        "draft",
        lambda name, df, *args, **kwargs: original_draft(
            name, df.dropna(), *args, **kwargs
        ),
    )
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact(lake, TABLE, ["part"])
    assert rows(lake.read(TABLE)) == before


def test_materialized_files_are_deleted_on_context_exit(spark):
    with session.materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        assert (
            session.get_shared_dir(spark).removeprefix("file:")
            in materialized_df.inputFiles()[0]
        )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        materialized_df.collect()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
