"""Tests that incremental refreshes of the fact, dimension, summaries and feed match a full rebuild."""

import random

import pytest
from pyspark.sql import functions as F

from tallylake.areas import TRANSACTION
from tallylake.operations.run_log import RUN_LOG, RunLog, daily_run_report
from tallylake.payments import gold, silver, warehouse
from tallylake.plans import daily_load, layers
from tallylake.plans.audit import audit_layers
from tallylake.quality.counts import CountMismatchError
from tallylake.session import materialize, run_concurrently
from tests.support import (
    SimulatedCrash,
    day,
    make_df,
    instant,
    raw_transaction,
    rows,
    stopped_before,
    table,
)

NOW = instant("2025-03-01")


def merchants(spark, **names):
    schema = "merchant_id string, merchant_name string, division_name string, industry_category string"
    return make_df(
        spark,
        schema,
        [(merchant_id, name, None, None) for merchant_id, name in names.items()],
    )


def sale(record_id, key, ingested, date, amount, merchant="m"):
    return raw_transaction(
        record_id,
        key,
        ingested,
        activity_date=date,
        settlement_amount=amount,
        merchant_id=merchant,
    )


def assert_matches_full_rebuild(
    lake, merchants_df, end=NOW.date(), start=warehouse.FEED_START
):
    transactions_df = materialize(silver.read(lake, TRANSACTION))
    daily_df = warehouse.summary_daily(transactions_df, merchants_df, NOW)
    expected = {
        gold.FACT_TRANSACTIONS: gold.fact_transactions(transactions_df),
        gold.DIM_MERCHANT: gold.dim_merchant(transactions_df, merchants_df),
        warehouse.SUMMARY_DAILY: daily_df.drop("created_at"),
        warehouse.SUMMARY_MONTHLY: warehouse.summary_monthly(daily_df).drop(
            "last_updated"
        ),
        warehouse.REPORT_FEED: warehouse.report_feed(daily_df, start, end).drop(
            "created_at"
        ),
    }

    def assert_table_matches(name):
        assert rows(lake.read(name), *expected[name].columns) == rows(
            expected[name]
        ), name

    run_concurrently(
        lake.spark, *[lambda name=name: assert_table_matches(name) for name in expected]
    )


def test_change_feed_records_changes_and_total_is_null_when_no_values_remain(
    spark, lake
):
    initial = [
        ("moves", "2024-01-05", "1", "gone"),
        ("blanked", "2024-02-05", "0"),
        ("resent", "2024-03-05", "3"),
    ]
    initial += [("zero", "2024-04-05", "0"), ("beside", "2024-04-05", "4")]
    updates = [
        ("moves", None, "1", None),
        ("blanked", "2024-02-05", "n/a"),
        ("resent", "2024-03-05", "3"),
    ]
    updates.append(("zero", "2024-04-05", None))
    batches = {
        "2025-01-01": initial,
        "2025-01-02": updates,
        "2025-01-04": [("beside", "2024-04-05", None)],
    }
    raw = [
        sale(0, key, ingest_date, *values)
        for ingest_date, sales in batches.items()
        for key, *values in sales
    ]
    raw = table(spark, "transaction_raw", raw)
    merchants_df = merchants(spark, m="Shop", gone="Closed")
    for cutoff in ("2025-01-02", "2025-01-03", "2025-01-04", None):
        daily_load.run_daily_load(
            lake, raw, merchants_df, cutoff and instant(cutoff), NOW
        )
    changes_df = layers.change_feed(lake)
    columns = (
        "run_no",
        "period",
        "change_type",
        "merchant_name",
        "transaction_count",
        "settlement_total",
    )
    assert rows(changes_df.filter("grain = 'day'"), *columns) == [
        (1, day("2024-01-05"), "delete", "Closed", 1, 1),
        (1, day("2024-02-05"), "update", "Shop", 1, None),
        (1, None, "insert", None, 1, 1),
        (3, day("2024-04-05"), "update", "Shop", 2, None),
    ]
    assert changes_df.filter("grain = 'month'").count() == 4
    assert rows(layers.change_feed(lake, after=1), "run_no", "grain") == [
        (3, "day"),
        (3, "month"),
    ]
    assert_matches_full_rebuild(lake, merchants_df)


def test_multi_month_corrections_write_few_rows_per_layer_even_after_crashes(
    spark, lake
):
    history_df = spark.range(40_000).select(
        F.col("id").cast("string").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise((F.col("id") % 97).cast("string"))
        .alias("merchant_id"),
        F.date_add(F.lit(day("2024-01-01")), (F.col("id") % 420).cast("int")).alias(
            "activity_date"
        ),
        F.nullif(F.col("id") % 5, F.lit(0))
        .cast("decimal(18,2)")
        .alias("settlement_amount"),
    )
    silver.upsert_typed_rows(lake, TRANSACTION, history_df)
    rng = random.Random(1)
    merchants_df = merchants(spark, hot="Big")
    corrections = [
        sale(
            key,
            str(key),
            "2025-02-28",
            f"2024-{rng.randint(1, 12)}-9",
            rng.choice(["7.5", None]),
            "hot",
        )
        for key in rng.sample(range(40_000), 500)
    ]
    raw_df = table(spark, "transaction_raw", corrections)
    daily_load.run_daily_load(lake, raw_df, merchants_df, instant("2025-02-01"), NOW)
    layer_tables = [silver.table(lake, TRANSACTION), *layers.tables(lake)]
    base_files = [set(lake.read(layer.base).inputFiles()) for layer in layer_tables]
    for name in (
        layer_tables[0].changes,
        layers.change_log(lake).blocks,
        layer_tables[-1].changes,
    ):
        with stopped_before("attach", name), pytest.raises(SimulatedCrash):
            daily_load.run_daily_load(lake, raw_df, merchants_df, None, NOW)
    daily_load.run_daily_load(lake, raw_df, merchants_df, None, NOW)
    assert [
        set(lake.read(layer.base).inputFiles()) for layer in layer_tables
    ] == base_files
    assert all(
        lake.read(layer.changes).count() <= 2 * (500 + 12) for layer in layer_tables
    )
    assert lake.partitions(layers.change_log(lake).blocks) == [("1", "1")]
    assert_matches_full_rebuild(lake, merchants_df)


def test_merchant_renames_window_shifts_and_external_merges_propagate_to_all_layers(
    spark, lake
):
    def refresh_and_verify(merchants_df, start, end):
        layers.refresh(
            lake,
            TRANSACTION,
            merchants_df,
            instant(end),
            RunLog(lake, "test"),
            day(start),
        )
        assert_matches_full_rebuild(lake, merchants_df, day(end), day(start))

    sales = [
        sale(n, f"t{n}", "2025-01-01", f"2024-{n}-15", "1", "mn"[n % 2])
        for n in range(1, 9)
    ]
    silver.merge_raw(lake, TRANSACTION, table(spark, "transaction_raw", sales))
    refresh_and_verify(
        merchants(spark, m="Shop", n="Stall"), "2024-01-01", "2024-05-01"
    )
    refresh_and_verify(merchants(spark, m="Store"), "2024-03-01", "2024-08-01")
    assert set(rows(layers.change_feed(lake), "change_type")) == {("relabel",)}
    refresh_and_verify(merchants(spark, m="Store"), "2024-01-01", "2024-02-01")
    uncommitted_df = table(
        spark, "transaction_raw", [sale(9, "t2", "2025-01-02", None, "5")]
    )
    with stopped_before(
        "attach", silver.table(lake, TRANSACTION).changes
    ), pytest.raises(SimulatedCrash):
        daily_load.merge_new_rows(lake, uncommitted_df, None, RunLog(lake, "test"))
    silver.merge_raw(
        lake,
        TRANSACTION,
        table(spark, "transaction_raw", [sale(9, "t1", "2025-01-02", None, "2")]),
    )
    refresh_and_verify(merchants(spark, m="Store"), "2024-01-01", "2024-09-01")


def test_audit_reports_missing_modified_and_stale_rows_by_month(spark, lake):
    sales = [
        sale(n, f"t{n}", "2025-01-01", f"2024-{n % 3 + 1}-15", "1", "mn"[n % 2])
        for n in range(6)
    ]
    silver.merge_raw(lake, TRANSACTION, table(spark, "transaction_raw", sales))
    merchants_df = merchants(spark, m="Shop")
    layers.rebuild(lake, TRANSACTION, merchants_df, NOW, RunLog(lake, "test"))
    fact, daily, _, dimension, _ = layers.tables(lake)
    # Corrupt the tables on purpose. The daily summary edit swaps two columns and leaves all counts unchanged.
    swapped = {
        "settlement_total": F.col("gross_amount_total"),
        "gross_amount_total": F.col("settlement_total"),
    }
    corruptions = {
        fact: fact.state()
        .filter("transaction_id = 't0'")
        .withColumn("deleted", F.lit(True)),
        daily: daily.state()
        .filter("year_month = '2024-02' AND merchant_id = 'm'")
        .withColumns(swapped),
        dimension: dimension.state().withColumn("merchant_name", F.lit("Shop")),
    }
    for layer, corrupted_df in corruptions.items():
        layer.publish(layer.draft(corrupted_df, check_key=False))
    report = audit_layers(lake, TRANSACTION, merchants_df)
    assert report.count() == 13 and rows(
        report.filter("NOT agrees").drop("agrees")
    ) == [
        (gold.DIM_MERCHANT, "undated", 2, 2, 1, 1),
        (gold.FACT_TRANSACTIONS, "2024-01", 1, 2, 1, 0),
        (warehouse.SUMMARY_DAILY, "2024-02", 2, 2, 1, 1),
    ]
    assert rows(audit_layers(lake, TRANSACTION, merchants_df, ["2024-03"])) == rows(
        report.filter("year_month = '2024-03'")
    )
    silver.merge_raw(
        lake,
        TRANSACTION,
        table(spark, "transaction_raw", [sale(9, "t1", "2025-01-02", None, "2")]),
    )
    with pytest.raises(RuntimeError, match="behind"):
        audit_layers(lake, TRANSACTION, merchants_df)


def test_run_log_retains_counts_from_killed_run(spark, lake):
    sales = [
        sale(n, key, "2025-01-01", None, "1") for n, key in enumerate([*"aab", None])
    ]
    raw_df = table(spark, "transaction_raw", sales)
    # Enter the run context without exiting it to simulate a killed process.
    daily_load.merge_new_rows(
        lake, raw_df, None, RunLog(lake, "daily_load").__enter__()
    )
    daily_load.run_daily_load(lake, raw_df, merchants(spark), None, NOW)
    report = daily_run_report(lake.read(RUN_LOG))
    assert rows(report.drop("merge_s", "summary_s")) == [
        (1, None, "succeeded", 2, 1, 4, 1, 2, 0, 2, 1, 1, False)
    ]


def test_rebuild_publishes_nothing_on_row_count_mismatch(spark, lake, monkeypatch):
    sales = [sale(n, f"t{n}", "2025-01-01", "2024-01-15", "1") for n in range(3)]
    silver.merge_raw(lake, TRANSACTION, table(spark, "transaction_raw", sales))
    original_fn = gold.fact_transactions
    monkeypatch.setattr(
        gold,
        "fact_transactions",
        lambda df: original_fn(df).filter("transaction_id <> 't1'"),
    )
    with pytest.raises(CountMismatchError):
        layers.rebuild(lake, TRANSACTION, merchants(spark), NOW, RunLog(lake, "test"))
    assert not any(layer.last_merge() for layer in layers.tables(lake))
