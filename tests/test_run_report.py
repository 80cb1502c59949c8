"""Tests for run log row counts across several large loads."""

from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION
from tallylake.operations.run_log import RUN_LOG, RunLog, daily_run_report
from tallylake.payments import silver
from tallylake.plans import daily_load
from tests.support import instant, raw_transaction, rows, table


def test_large_loads_report_upsert_counts_without_rewriting_silver(spark, lake):
    def load_batch(start_id, end_id, run_date):
        keys_df = spark.range(start_id, end_id).select(
            F.sha2(F.col("id").cast("string"), 512).alias("id")
        )
        raw_df = keys_df.crossJoin(
            table(spark, "transaction_raw", [raw_transaction(0, None, run_date)]).drop(
                "id"
            )
        )
        with RunLog(lake, "daily_load", instant(run_date)) as run_log:
            daily_load.merge_new_rows(lake, raw_df, None, run_log)
        return set(lake.read(silver.table(lake, TRANSACTION).base).inputFiles())

    assert (
        load_batch(0, 12_000, "2025-01-01")
        == load_batch(11_000, 15_000, "2025-01-02")
        == load_batch(11_500, 15_500, "2025-01-03")
    )
    report_df = daily_run_report(lake.read(RUN_LOG))
    assert rows(report_df, "run_no", "inserted", "updated") == [
        (1, 12_000, 0),
        (2, 3000, 1000),
        (3, 500, 3500),
    ]
