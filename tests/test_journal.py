"""Tests that journal compaction limits the partition count and keeps each row exactly once, even if interrupted."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallylake.operations import run_log
from tallylake.sources.journal import Journal
from tests.support import SimulatedCrash, rows, stopped_before


@pytest.fixture
def journal(lake):
    return Journal(lake, "logs.events", "entry_no", tier_size=2)


def put(journal, *entry_numbers):
    """Write the given journal entries. Entry n has n % 3 rows, so some entries are empty."""
    for entry_no in entry_numbers:
        journal.put(entry_no, journal.lake.spark.range(0, entry_no % 3, 1, 1))


def entries(first, last):
    return sorted(
        (row_id, entry_no)
        for entry_no in range(first, last + 1)
        for row_id in range(entry_no % 3)
    )


def blocks(journal):
    return sorted(
        tuple(map(int, values)) for values in journal.lake.partitions(journal.blocks)
    )


def test_entries_compact_in_tiers_and_range_reads_prune_blocks(lake, journal):
    put(journal, *range(1, 16))
    assert (
        blocks(journal) == [(1, 15), (2, 14), (4, 12), (8, 8)]
        and journal.last_number() == 15
    )
    assert rows(lake.read(journal.name)) == rows(journal.read()) == entries(1, 15)
    assert rows(journal.read(7, 13)) == entries(8, 13)
    range_df = journal.read(9, 11)
    assert rows(range_df) == entries(10, 11) and len(range_df.inputFiles()) == 1


def test_entry_can_be_overwritten_before_and_after_compaction(spark, lake, journal):
    put(journal, *range(1, 6))
    for entry_no, row_count in ((5, 1), (2, 0), (3, 2)):
        journal.put(entry_no, spark.range(10, 10 + row_count))
    assert rows(lake.read(journal.name)) == [(0, 1), (0, 4), (10, 3), (10, 5), (11, 3)]
    assert blocks(journal) == [(1, 5), (4, 4)]


@pytest.mark.parametrize(
    ("step", "after_calls"),
    [("attach", 0), ("define_view", 0), ("detach", 0), ("attach", 1)],
)
def test_interrupted_compaction_exposes_each_row_once_and_recovers(
    spark, lake, journal, step, after_calls
):
    put(journal, 1, 2, 3, 4)
    target = journal.name if step == "define_view" else journal.blocks
    with stopped_before(step, target, after_calls), pytest.raises(SimulatedCrash):
        put(journal, 5)
    assert (
        rows(lake.read(journal.name)) == rows(journal.read()) == entries(1, 4)
        and journal.last_number() == 4
    )
    journal.put(3, spark.range(7, 8))
    put(journal, 5)
    assert rows(lake.read(journal.name)) == [*entries(1, 5), (7, 3)] and blocks(
        journal
    ) == [(1, 5), (4, 4)]


def test_rejects_gap_in_entry_numbers(journal):
    put(journal, 1)
    with pytest.raises(ValueError, match="can't follow"):
        put(journal, 3)


def test_run_updates_its_own_entry_after_run_log_compaction(lake, monkeypatch):
    small_tier_journal = replace(run_log.journal(lake), tier_size=2)
    monkeypatch.setattr(run_log, "journal", lambda _: small_tier_journal)
    with run_log.RunLog(lake, "slow") as slow_run, slow_run.stage("load") as stage:
        for _ in range(4):
            with run_log.RunLog(lake, "quick"):
                pass
        stage.row_count = 7
    runs = lake.read(run_log.RUN_LOG).filter(F.col("stage") == "run")
    quick_runs = [(run_id, "quick", "succeeded", None) for run_id in range(2, 6)]
    assert rows(runs, "run_id", "job", "status", "row_count") == [
        (1, "slow", "succeeded", 7),
        *quick_runs,
    ]
    assert blocks(small_tier_journal) == [(1, 5), (4, 4)]
