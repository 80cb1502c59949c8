"""Tests for MergedTable merge and read costs: base table shuffles and compaction of changes."""

import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.sources import lakehouse
from tallylake.sources.merge import TIER_SIZE_RATIO, MergedTable, find_compaction_start
from tests.support import collect_by_key, make_df, rows, settings

ITEMS_SCHEMA = "key string, value int, part string"


def items(spark, count, first=0):
    key = F.sha2(F.col("id").cast("string"), 512)
    part = (F.col("id") % 2).cast("string")
    return spark.range(first, first + count).select(
        key.alias("key"), F.lit(0).alias("value"), part.alias("part")
    )


def stored(lake, initial_df):
    table = MergedTable(lake, "test.items", ("key",), ("part",))
    table.ensure(ITEMS_SCHEMA)
    table.publish(table.draft(initial_df))
    return table


def find_scans_with_shuffle_flag(plan, below_shuffle=False):
    """Return each scan's node name in a physical plan and whether it has an Exchange ancestor."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    if not children:
        return [(plan.nodeName(), below_shuffle)]
    below_shuffle |= "Exchange" in plan.nodeName()
    return [
        scan
        for child in children
        for scan in find_scans_with_shuffle_flag(child, below_shuffle)
    ]


@pytest.mark.parametrize("bucket_bytes", [2**30, 2**12])
def test_merge_and_read_do_not_shuffle_base_table(
    spark, lake, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(lakehouse, "_BUCKET_BYTES", bucket_bytes)
    table = stored(lake, items(spark, 2000))
    table.publish(
        table.draft(
            items(spark, 20, first=1990).withColumn("value", F.lit(1)), ["value"]
        )
    )
    draft = table.draft(items(spark, 30, first=1980))
    assert lake.bucket_count(table.base) == (1 if bucket_bytes == 2**30 else 4)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        for df, row_count in (
            (table.read(), 2010),
            (table.matching(draft.rows), 30),
            (table.signed_changes(draft), 60),
        ):
            scans = find_scans_with_shuffle_flag(
                df._jdf.queryExecution().executedPlan()
            )
            assert [shuffled for name, shuffled in scans if "items_base" in name] == [
                False
            ]
            assert df.count() == row_count


def test_small_key_lookup_uses_bucket_pruning(spark, lake, monkeypatch):
    monkeypatch.setattr(lakehouse, "_BUCKET_BYTES", 2**10)
    table = stored(lake, items(spark, 2000))
    table.publish(
        table.draft(
            items(spark, 2, first=1999).withColumn("value", F.lit(1)), ["value"]
        )
    )
    matched_df = table.matching(items(spark, 4, first=1998))
    assert (
        rows(matched_df, "value") == [(0,), (1,), (1,)]
        and table.matching(items(spark, 16)).count() == 16
    )
    with settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        plan = matched_df.select("*")._jdf.queryExecution().executedPlan().toString()
    assert re.search("SelectedBucketsCount: [1-4] out of 16", plan)


def test_compaction_increases_bucket_count_as_table_grows(spark, lake, monkeypatch):
    table = stored(lake, items(spark, 10))
    monkeypatch.setattr(lakehouse, "_BUCKET_BYTES", 2**16)
    table.publish(table.draft(items(spark, 2000)))
    table.fold()
    assert lake.bucket_count(table.base) > 1 and table.last_merge() == 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(table.matching(items(spark, 3000))) == rows(items(spark, 2000))


@given(
    st.lists(st.integers(1, 10**6), min_size=1, max_size=300)
    | st.integers(1, 3000).map(lambda n: [1] * n)
)
def test_tiered_compaction_keeps_batch_count_and_write_amplification_logarithmic(
    batch_sizes,
):
    sizes, rewritten = [], 0
    for size in batch_sizes:
        sizes.append(size)
        if len(sizes) >= TIER_SIZE_RATIO and (
            tier := sizes[find_compaction_start(sizes) :]
        ):
            sizes[-len(tier) :], rewritten = [sum(tier)], rewritten + sum(tier)
    levels = 1 + math.log(
        sum(batch_sizes) / min(batch_sizes), TIER_SIZE_RATIO / (TIER_SIZE_RATIO - 1)
    )
    assert len(sizes) <= max(levels, TIER_SIZE_RATIO) and rewritten <= levels * sum(
        batch_sizes
    )


def test_small_upserts_and_deletes_auto_compact_without_rewriting_large_base(
    spark, lake
):
    table = stored(lake, items(spark, 20_000))
    rng = random.Random(1)
    expected, base_files = (
        collect_by_key(table.read(), "key", "value", "part"),
        lake.read(table.base).inputFiles(),
    )
    keys = [*list(expected)[:200], *map(str, range(200))]
    max_partitions = 0
    for batch_id in range(18):
        changes = [
            (key, batch_id, rng.choice("012"), rng.random() < 0.2)
            for key in rng.sample(keys, 20)
        ]
        table.publish(
            table.draft(
                make_df(spark, f"{ITEMS_SCHEMA}, deleted boolean", changes).coalesce(1),
                check_key=False,
            )
        )
        expected |= {
            key: None if deleted else (value, part)
            for key, value, part, deleted in changes
        }
        max_partitions = max(max_partitions, len(lake.partitions(table.changes)))
    assert max_partitions <= (TIER_SIZE_RATIO - 1) * 2 and table.last_merge() == 19
    assert sorted(lake.read(table.base).inputFiles()) == sorted(base_files)
    for _ in ("in tiers", "in the base"):
        assert collect_by_key(table.read(), "key", "value", "part") == {
            key: row for key, row in expected.items() if row
        }
        table.fold()


def test_changes_comparable_in_size_to_base_trigger_full_compaction(spark, lake):
    table = stored(lake, items(spark, 100))
    for value in range(1, TIER_SIZE_RATIO + 1):
        table.publish(
            table.draft(
                items(spark, 100, first=50).withColumn("value", F.lit(value)),
                check_key=False,
            )
        )
    assert not lake.partitions(table.changes)
    assert rows(table.read().groupBy("value").count()) == [
        (0, 50),
        (TIER_SIZE_RATIO, 100),
    ]
    table.publish(table.draft(items(spark, 5000), check_key=False), settle=True)
    assert not lake.partitions(table.changes) and table.read().count() == 5000
