"""Tests for streaming jobs with late-arriving data, restarts, mid-batch failures and batch replays."""

import math
import os
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION
from tallylake.ingest import bronze
from tallylake.payments import silver
from tallylake.sources.landing import stream_landing
from tallylake.sources.merge import TIER_SIZE_RATIO
from tallylake.sources.tables import SCHEMAS
from tallylake.streaming import loads, monitors
from tests.support import (
    WRITER_PRINCIPAL,
    collect_by_key,
    day,
    instant,
    landed,
    raw_transaction,
    rows,
    stopped_before,
    table,
    make_upload_request,
    write_files,
)


class StreamHarness:
    """Writes rows to a streaming job's input directories and runs the job from its checkpoint."""

    def __init__(self, lake, folder, job, *tables, **options):
        self.lake = lake
        self.folder = folder
        self.job = job
        self.tables = tables
        self.options = options
        for name in tables:
            (folder / name).mkdir()

    def deliver(self, *batches):
        spark = self.lake.spark
        for name, batch in zip(self.tables, batches):
            pq.write_table(
                table(spark, name, batch).toArrow(),
                self.folder / name / f"{uuid.uuid4().hex}.parquet",
            )
        streams = [
            spark.readStream.schema(SCHEMAS[name]).parquet(str(self.folder / name))
            for name in self.tables
        ]
        self.job(
            self.lake, *streams, str(self.folder / "checkpoint"), **self.options
        ).awaitTermination()

    def replay_last_batch(self):
        """Restart as if the job had crashed after applying a batch but before committing it to the checkpoint."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(name) for name in os.listdir(commits_dir) if name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.deliver()


@pytest.mark.parametrize(
    ("job", "inputs", "output"),
    [
        (loads.ingest_files, ["landing_files"], "bronze.transaction_raw"),
        (loads.apply_corrections, ["transaction_raw"], loads.LIVE_AREA.silver_table),
        (loads.maintain_daily_summary, ["transaction_raw"], loads.LIVE_SUMMARY_TABLE),
        (loads.drop_redeliveries, ["transaction_raw"], loads.VERSIONS_TABLE),
        (monitors.alert_on_failures, ["load_runs"], monitors.FAILURE_ALERTS_TABLE),
        (
            monitors.match_pickups,
            ["landing_files", "load_runs"],
            monitors.PICKUPS_TABLE,
        ),
    ],
)
def test_output_tables_are_readable_before_first_batch(
    lake, tmp_path, job, inputs, output
):
    StreamHarness(lake, tmp_path, job, *inputs).deliver()
    assert lake.read(output).isEmpty()


def test_landing_files_are_ingested_exactly_once_regardless_of_age(
    spark, lake, tmp_path
):
    def ingest(files, mtime=1_700_000_000):
        root = write_files(tmp_path / "landing", files)
        for path in files:
            os.utime(f"{root}/{path}", (mtime, mtime))
        loads.ingest_files(
            lake, stream_landing(spark, root), str(tmp_path / "checkpoint")
        ).awaitTermination()

    ingest(
        {
            "daily/transaction/a.json": '[{"id": "a"}, {"id": 0, "id": "a"}]',
            "daily/entity/cut.json": "[{",
        }
    )
    with stopped_before("attach", bronze.LOADED_FILES_TABLE), pytest.raises(
        StreamingQueryException
    ):
        ingest({"daily/entity/b.json": '{"entity_id": "b"}'}, mtime=1_000_000_000)
    ingest({})
    assert rows(bronze.read_raw_records(lake), "record_key") == [("a",), ("a",), ("b",)]
    assert rows(lake.read(bronze.QUARANTINE_TABLE), "source_file") == [
        ("daily/entity/cut.json",)
    ]


def test_late_arriving_older_version_does_not_overwrite_latest(lake, tmp_path):
    harness = StreamHarness(lake, tmp_path, loads.apply_corrections, "transaction_raw")
    harness.deliver(
        [raw_transaction(1, "t", "2025-01-02", "corrections"), raw_transaction(2, None)]
    )
    harness.deliver(
        [
            raw_transaction(3, "t", "2025-01-02", activity_date="2024-01-01"),
            raw_transaction(4, ""),
        ]
    )
    harness.replay_last_batch()
    assert rows(
        lake.read(loads.LIVE_AREA.silver_table),
        "transaction_id",
        "record_id",
        "activity_date",
    ) == [("", 4, None), ("t", 1, None)]


def test_many_micro_batches_match_rebuild_with_bounded_partition_count(
    spark, lake, tmp_path
):
    rng = random.Random(1)
    keys = [rng.randbytes(32).hex() for _ in range(20_000)]
    raw_rows = [raw_transaction(n, key) for n, key in enumerate(keys)]
    raw_rows += [
        raw_transaction(-n, rng.choice(keys[:900]), f"202{rng.randint(4, 6)}-06-01")
        for n in range(1500)
    ]
    raw_df = table(spark, "transaction_raw", raw_rows)
    arrow_table = raw_df.toArrow()
    for batch_id, (start, size) in enumerate(
        [(0, 20_000), *((20_000 + 15 * n, 15) for n in range(100))]
    ):
        pq.write_table(arrow_table.slice(start, size), tmp_path / f"{batch_id}.parquet")
        os.utime(tmp_path / f"{batch_id}.parquet", (1_700_000_000 + batch_id,) * 2)
    stream_df = (
        spark.readStream.schema(raw_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/*.parquet")
    )
    loads.apply_corrections(
        lake, stream_df, str(tmp_path / "checkpoint")
    ).awaitTermination()
    live_table = silver.table(lake, loads.LIVE_AREA)
    rebuilt_df = silver.current_records(raw_df, TRANSACTION, keep=["record_id"])
    assert live_table.last_merge() == 101 and rows(
        live_table.read(), *rebuilt_df.columns
    ) == rows(rebuilt_df)
    assert (
        0
        < len(lake.partitions(live_table.changes))
        <= (TIER_SIZE_RATIO - 1) * math.log(100, TIER_SIZE_RATIO)
    )


def test_correction_removes_stale_summary_group(lake, tmp_path):
    harness = StreamHarness(
        lake, tmp_path, loads.maintain_daily_summary, "transaction_raw"
    )
    harness.deliver(
        [raw_transaction(1, "t", activity_date="2024-01-31", settlement_amount="5")]
    )
    with stopped_before(
        "attach", loads.get_live_summary_table(lake).changes
    ), pytest.raises(StreamingQueryException):
        harness.deliver(
            [
                raw_transaction(
                    2, "t", "2025-02-01", activity_date="2024-02-01", merchant_id=None
                )
            ]
        )
    with stopped_before(
        "attach", silver.table(lake, loads.LIVE_AREA).changes
    ), pytest.raises(StreamingQueryException):
        harness.deliver()
    harness.deliver()
    harness.replay_last_batch()
    assert rows(lake.read(loads.LIVE_SUMMARY_TABLE)) == [
        (None, day("2024-02-01"), 1, None, None, "2024-02")
    ]


def test_redelivered_versions_are_deduplicated(lake, tmp_path):
    harness = StreamHarness(lake, tmp_path, loads.drop_redeliveries, "transaction_raw")
    harness.deliver([raw_transaction(n, "t", gross_amount="5.00") for n in (1, 2)])
    harness.deliver(
        [
            raw_transaction(3, "t", "2030-01-01", gross_amount="5.00"),
            raw_transaction(4, "t", gross_amount="5.0"),
        ]
    )
    harness.replay_last_batch()
    assert rows(lake.read(loads.VERSIONS_TABLE), "gross_amount") == [
        ("5.0",),
        ("5.00",),
    ]


def test_deduplication_prunes_version_partitions_to_batch_months(lake, tmp_path):
    harness = StreamHarness(lake, tmp_path, loads.drop_redeliveries, "transaction_raw")
    harness.deliver(
        [
            raw_transaction(1, "t", activity_date="2024-1-5"),
            raw_transaction(2, "u", activity_date="2024-2-5"),
        ]
    )
    (february_path,) = (
        path
        for path in lake.read(loads.VERSIONS_TABLE).inputFiles()
        if "2024-02" in path
    )
    with open(february_path.removeprefix("file:"), "w") as file:
        file.write("deliberately corrupted for the test")
    harness.deliver(
        [
            raw_transaction(n, key, activity_date="2024-1-5")
            for n, key in ((3, "t"), (4, "v"))
        ]
    )
    assert rows(
        lake.read(loads.VERSIONS_TABLE).filter("year_month = '2024-01'"), "id"
    ) == [("t",), ("v",)]


def test_late_file_matching_prunes_run_partitions_to_relevant_months(lake, tmp_path):
    def make_run(run_id, name, started_at):
        return (
            run_id,
            "entity",
            f"daily/entity/{name}.json",
            started_at,
            1,
            "succeeded",
            1,
        )

    harness = StreamHarness(
        lake, tmp_path, monitors.match_pickups, "landing_files", "load_runs"
    )
    harness.deliver(
        [], [make_run(1, "a", "2024-02-01T00:30"), make_run(2, "b", "2024-06-01")]
    )
    (june_path,) = (
        path
        for path in lake.read(monitors.SUCCESSFUL_RUNS_TABLE).inputFiles()
        if "2024-06" in path
    )
    with open(june_path.removeprefix("file:"), "w") as file:
        file.write("deliberately corrupted for the test")
    harness.deliver([landed("daily/entity/a.json", None, "2024-01-31T23:30")], [])
    assert rows(lake.read(monitors.PICKUPS_TABLE), "run_id", "wait_s") == [(1, 3600)]


def test_all_versions_of_overwritten_file_are_merged_in_any_order(lake, tmp_path):
    harness = StreamHarness(
        lake, tmp_path, loads.load_upload_versions, "upload_requests"
    )
    harness.deliver(
        [
            make_upload_request(
                2, "2025-01-02", "a.json", [{"id": "t", "gross_amount": 2}]
            )
        ]
    )
    older_request = make_upload_request(
        1,
        "2025-01-01",
        "a.json",
        [{"id": "t", "gross_amount": 1}, {"id": 1.50, "gross_amount": 1}],
    )
    harness.deliver([older_request])
    harness.replay_last_batch()
    result_df = loads.read_uploaded_transactions(lake)
    assert rows(
        result_df,
        "transaction_id",
        "gross_amount",
        "request_id",
        "file_versions",
        "file_is_current",
    ) == [("1.5", 1, 1, 2, False), ("t", 2, 2, 2, True)]
    assert lake.read(loads.UPLOAD_AREA.raw_table).count() == 3


def test_late_requests_are_counted_once(spark, lake, tmp_path):
    harness = StreamHarness(lake, tmp_path, monitors.count_uploads, "upload_requests")
    harness.deliver(
        [(1, "2025-01-01T23:00", None, "é"), (2, "2025-06-01", WRITER_PRINCIPAL, None)]
    )
    harness.deliver([(3, "2025-01-01T01:00", None, None)])
    harness.replay_last_batch()
    assert rows(lake.read(monitors.UPLOAD_COUNTS_TABLE)) == [
        (day("2025-01-01"), "forbidden", 403, 2, 2, instant("2025-01-01T23:00")),
        (day("2025-06-01"), "invalid_json", 400, 1, 0, instant("2025-06-01")),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_file_retracts_feed_gap_alert(lake, tmp_path):
    def make_files(*timestamps):
        return [
            landed(f"daily/entity/{timestamp}.json", None, timestamp)
            for timestamp in timestamps
        ]

    harness = StreamHarness(
        lake,
        tmp_path,
        monitors.alert_on_silence,
        "landing_files",
        now=instant("2025-01-04T06:00:00.5"),
    )
    harness.deliver(make_files("2025-01-01T00:00", "2025-01-03T04:00"))
    assert rows(lake.read(monitors.FEED_GAPS_TABLE), "silent_s", "resumed_at") == [
        (93600, None),
        (187200, instant("2025-01-03T04:00")),
    ]
    harness.deliver(make_files("2025-01-02T02:00"))
    assert rows(lake.read(monitors.FEED_GAPS_TABLE), "silent_s", "resumed_at") == [
        (93600, None)
    ]


def test_feed_gap_is_detected_without_new_batches(lake, tmp_path):
    harness = StreamHarness(
        lake,
        tmp_path,
        monitors.alert_on_silence,
        "landing_files",
        now=instant("2025-01-02"),
    )
    harness.deliver([landed("daily/entity/a.json", None, "2025-01-01")])
    assert lake.read(monitors.FEED_GAPS_TABLE).isEmpty()
    harness.options["now"] = instant("2025-01-03")
    harness.deliver()
    assert rows(lake.read(monitors.FEED_GAPS_TABLE)) == [
        ("entity", instant("2025-01-01"), None, 48 * 3600)
    ]


def test_late_successes_retract_failure_alerts(lake, tmp_path):
    harness = StreamHarness(lake, tmp_path, monitors.alert_on_failures, "load_runs")
    harness.deliver([(1, "entity", "p", "2025-01-02T00:00", 1, "failed", 0)])
    assert lake.read(monitors.FAILURE_ALERTS_TABLE).count() == 4
    harness.deliver(
        [(n, "entity", "p", "2025-01-01T23:59", 1, None, 0) for n in range(2, 6)]
    )
    assert rows(lake.read(monitors.FAILURE_ALERTS_TABLE)) == [
        ("entity", instant("2025-01-02"), 1, 1, 1.0)
    ]


def test_files_and_runs_match_regardless_of_arrival_order(lake, tmp_path):
    def make_run(run_id, name, started_at):
        return (
            run_id,
            "entity",
            f"daily/entity/{name}.json",
            started_at,
            1,
            "succeeded",
            1,
        )

    file_a, file_b, file_c = (
        landed(f"daily/entity/{name}.json", None, "2025-01-01T01:00") for name in "abc"
    )
    harness = StreamHarness(
        lake, tmp_path, monitors.match_pickups, "landing_files", "load_runs"
    )
    harness.deliver(
        [file_a, file_c],
        [
            make_run(1, "a", "2025-01-01T02:00"),
            make_run(2, "b", "2025-01-01T03:00"),
            make_run(3, "c", "2025-01-01T00:59"),
        ],
    )
    harness.deliver(
        [file_b],
        [
            make_run(4, "a", "2025-01-01T01:00"),
            make_run(5, "c", "2025-01-01T03:00:00.000001"),
        ],
    )
    harness.replay_last_batch()
    assert rows(lake.read(monitors.PICKUPS_TABLE), "run_id", "wait_s", "on_time") == [
        (2, 7200, True),
        (4, 0, True),
        (None, None, False),
    ]


def test_detects_heavy_hitters_when_merchant_cardinality_exceeds_sketch_capacity(
    spark, lake, tmp_path
):
    bucket = F.col("id") % 1000
    merchant_id = (
        F.when(bucket < 10, "one percent")
        .when(bucket < 14, "too small")
        .when(bucket < 347, "")
        .otherwise(F.col("id").cast("string"))
    )
    raw_df = spark.range(50_000).select(
        merchant_id.alias("merchant_id"),
        F.lit(instant("2025-01-31T23:00")).alias("ingestion_ts"),
    )
    for _ in range(2):
        raw_df.write.mode("append").parquet(str(tmp_path / "raw"))
        stream_df = spark.readStream.schema(raw_df.schema).parquet(
            str(tmp_path / "raw")
        )
        monitors.track_heavy_merchants(
            lake, stream_df, str(tmp_path / "checkpoint")
        ).awaitTermination()
    heavy_hitters_df = lake.read(monitors.HEAVY_MERCHANTS_TABLE)
    assert set(rows(heavy_hitters_df, "ingestion_month", "month_rows")) == {
        (day("2025-01-01"), 100_000)
    }
    estimates = collect_by_key(heavy_hitters_df, "merchant_id", "estimated_rows")
    assert estimates == pytest.approx({"one percent": 1000, "": 33_300}, abs=100)
