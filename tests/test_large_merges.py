"""Tests for large merges: when the base is rewritten, and what lookups and audits shuffle before compaction."""

import re

from pyspark.sql import functions as F

from tallylake.sources import lakehouse
from tallylake.sources.lakehouse import Buckets
from tests.support import rows, settings
from tests.test_merges import items, stored


def test_base_is_rewritten_only_when_changes_reach_its_size(spark, lake):
    table = stored(lake, items(spark, 10_000))
    base_files = set(lake.read(table.base).inputFiles())
    table.publish(
        table.draft(items(spark, 5000, first=9000), check_key=False), settle=True
    )
    assert (
        set(lake.read(table.base).inputFiles()) == base_files
        and table.read().count() == 14_000
    )
    table.publish(
        table.draft(items(spark, 12_000, first=13_000), check_key=False), settle=True
    )
    assert table.is_folded() and table.read().count() == 25_000


def test_key_lookups_and_state_match_merged_view(spark, lake, monkeypatch):
    monkeypatch.setattr(lakehouse, "_BUCKET_BYTES", 2**12)
    table = stored(lake, items(spark, 2000))
    for value, start_id in enumerate((1900, 1950, 2050), 1):
        overrides = {"value": F.lit(value), "deleted": F.crc32("key") % 4 == value}
        table.publish(
            table.draft(
                items(spark, 200, start_id).withColumns(overrides), check_key=False
            )
        )
    keys_df = items(spark, 400, first=1800).select("key")
    assert rows(table.state()) == rows(table.read())
    assert rows(table.matching(keys_df.union(keys_df))) == rows(
        table.read().join(keys_df, "key", "left_semi")
    )


def test_state_applies_transform_before_joins(spark, lake):
    table = stored(lake, items(spark, 100))
    table.publish(
        table.draft(
            items(spark, 10, first=95).withColumn("value", F.lit(1)), check_key=False
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hashes = table.state(
            lambda df: df.withColumn("digest", F.xxhash64("value"))
        ).select("digest")
        plan = hashes._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"xxhash64.*\n.*Join", plan)
    assert rows(hashes) == rows(table.read().select(F.xxhash64("value")))


def test_buckets_stay_small_enough_to_sort_in_memory(spark):
    assert all(
        size / Buckets.for_size(spark, ("key",), size).count <= 2**25
        for size in (2**30, 2**33, 2**36)
    )
