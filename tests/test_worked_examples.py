"""Test reports against small, hand-calculated examples covering null groups, missing months and ties."""

import pyarrow.parquet as pq
import pytest

from tallylake.__main__ import discover_queries
from tallylake.finance import profitability, subscriptions
from tallylake.sources.tables import SCHEMAS
from tests.support import day, instant, landed, raw_transaction, rows, sheet, table

QUERIES = discover_queries()
JANUARY, FEBRUARY, MARCH, APRIL = map(
    day, ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30")
)


def make_query_runner(spark, data_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return lambda query_name: QUERIES[query_name](spark, str(data_dir))


def billed(customer, date, mrr, churn_flag=0, product="P"):
    return (customer, None, product, date, mrr, churn_flag)


def posted(txn_id, merchant_id, date, amount, **fields):
    return dict(
        transaction_id=txn_id,
        merchant_id=merchant_id,
        activity_date=date,
        settlement_amount=amount,
        **fields,
    )


def entity(record_id, entity_id, ingested_at, merchant_name, division_name=None):
    return (
        record_id,
        entity_id,
        merchant_name,
        division_name,
        None,
        "daily",
        "file",
        ingested_at,
    )


@pytest.fixture(scope="module")
def revenue(spark, tmp_path_factory):
    """Query runner for MRR data: A pays 10, 15, nothing, then 4; B trials, pays 6, then churns. March has no rows."""
    facts = [
        billed("A", "2024-01-31", 10),
        billed("A", "2024-02-10", 15, 1),
        billed("A", "2024-04-30", 4),
    ]
    facts += [
        billed("B", "2024-01-31", 0.5),
        billed("B", "2024-02-29", 6),
        billed("B", "2024-04-30", -3),
    ]
    facts.append(billed(None, "2024-06-30", 9))
    return make_query_runner(
        spark, tmp_path_factory.mktemp("revenue"), subscription_facts=facts
    )


def test_arr_bridge_includes_months_without_rows(revenue):
    assert rows(revenue("arr_bridge")) == [
        (JANUARY, 0, 126, 0, 0, 0, 0, 126),
        (FEBRUARY, 126, 0, 0, 126, 0, 0, 252),
        (MARCH, 252, 0, 0, 0, 0, -252, 0),
        (APRIL, 0, 0, 48, 0, 0, 0, 48),
    ]


def test_cohort_retention_excludes_trials_and_counts_reactivated_customers(revenue):
    assert rows(
        revenue("cohort_retention"),
        "cohort_month",
        "months_since",
        "active_customers",
        "arr",
    ) == [
        (JANUARY, 0, 1, 120),
        (JANUARY, 1, 1, 180),
        (JANUARY, 2, 0, 0),
        (JANUARY, 3, 1, 48),
        (FEBRUARY, 0, 1, 72),
        (FEBRUARY, 1, 0, 0),
        (FEBRUARY, 2, 0, 0),
    ]


def test_churn_is_derived_from_gaps_regardless_of_billing_flag(revenue):
    assert rows(revenue("derive_churn_events")) == [
        ("A", FEBRUARY, JANUARY, 2, -180, APRIL, True),
        ("B", FEBRUARY, JANUARY, 2, -72, None, False),
    ]


def test_yoy_comparisons_match_calendar_months(spark, tmp_path):
    facts = [
        billed("A", "2023-02-28", 10),
        billed("B", "2023-02-28", 10),
        billed("A", "2024-02-29", 25),
    ]
    run = make_query_runner(
        spark,
        tmp_path,
        subscription_facts=[*facts, billed("C", "2024-02-29", 5, product=None)],
    )
    assert rows(run("net_revenue_retention")) == [(FEBRUARY, 2, 1, 20, 25, 1.25, 0.5)]
    assert set(rows(run("yoy_arr_growth"))) == {
        ("P", day("2023-02-28"), 240, None, None),
        ("P", FEBRUARY, 300, 240, 0.25),
        (None, FEBRUARY, 60, None, None),
    }


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Query runner for a posted sale redelivered unchanged then corrected to February, a new sale and a null key."""
    unchanged_fields = {"activity_date": "2024-1-31", "settlement_amount": "10"}
    raw_rows = [
        raw_transaction(1, "old", "2024-03-01", **unchanged_fields),
        raw_transaction(2, None, "2024-03-01"),
        raw_transaction(
            3,
            "old",
            "2024-03-02",
            "corrections",
            activity_date="2024-2-1",
            settlement_amount="12",
        ),
        raw_transaction(4, "old", "2024-03-02", **unchanged_fields),
        raw_transaction(
            5, "new", "2024-03-02", activity_date="2024-3-1", settlement_amount="n/a"
        ),
    ]
    entities = [
        entity(n, "m", f"2024-01-0{n}", name)
        for n, name in enumerate(("X", "X", None, "X"), 1)
    ]
    transactions = [posted("old", "m", "2024-01-31", 10)]
    tables = {
        "transaction_raw": raw_rows,
        "posted_transactions": transactions,
        "entity_raw": entities,
    }
    return make_query_runner(spark, tmp_path_factory.mktemp("history"), **tables)


def test_correction_takes_precedence_over_later_daily_row_in_same_run(history):
    columns = (
        "transaction_id",
        "record_id",
        "delivery_count",
        "correction_count",
        "replaces_posted",
    )
    assert rows(history("transaction_lineage"), *columns) == [
        ("new", 5, 1, 0, False),
        ("old", 3, 3, 1, True),
    ]
    assert rows(history("merge_change_counts")) == [
        (instant("2024-03-01"), 0, 0, 1, 1),
        (instant("2024-03-02"), 1, 1, 0, 2),
    ]
    assert rows(history("layer_count_reconciliation")) == [
        (day("2024-03-01"), "daily", 2, 1, 1, 0, 0),
        (day("2024-03-02"), "corrections", 1, 0, 0, 1, 0),
        (day("2024-03-02"), "daily", 2, 0, 1, 0, 1),
    ]


def test_date_correction_restates_both_months(history):
    assert rows(history("correction_restatement")) == [
        ("m", day("2024-01-01"), 1, 0, 10, 0, -10),
        ("m", day("2024-02-01"), 0, 1, 0, 12, 12),
        ("m", day("2024-03-01"), 0, 1, 0, 0, 0),
    ]


def test_late_arrival_profile_uses_first_delivery(history):
    assert rows(history("late_arrival_profile")) == [
        (day("2024-03-01"), "daily", 2, 1, 1, 30, 30)
    ]


def test_reverting_merchant_name_creates_new_version(history):
    assert rows(
        history("merchant_attribute_history"),
        "version",
        "merchant_name",
        "valid_to",
        "is_current",
    ) == [
        (1, "X", instant("2024-01-03"), False),
        (2, None, instant("2024-01-04"), False),
        (3, "X", None, True),
    ]


@pytest.fixture(scope="module")
def payments(spark, tmp_path_factory):
    """Query runner for three merchants: a and b tie in Q1, a has no February sales, and c has no master data."""
    transactions = [
        posted("1", "a", "2024-01-05", 100, interchange_amount=2, merchant_fee=3),
        posted("2", "a", "2024-03-05", 100),
        posted("3", "b", "2024-01-05", 50),
        posted("4", "b", "2024-02-05", 150),
        posted("5", "c", "2024-01-05", -10, interchange_amount=1),
    ]
    fees = [
        (n, "f", "a", "2024-1-9", amount, "daily", "file", f"2024-02-0{n}")
        for n, amount in ((1, "9"), (2, "4"))
    ]
    entities = [
        entity(1, "a", "2024-01-01", "A", "West"),
        entity(2, "b", "2024-01-01", "B", "West"),
    ]
    tables = {
        "posted_transactions": transactions,
        "entity_raw": entities,
        "merchant_fee_raw": fees,
    }
    return make_query_runner(spark, tmp_path_factory.mktemp("payments"), **tables)


def test_mom_growth_requires_consecutive_months(payments):
    growth_df = payments("merchant_monthly_growth").filter("mom_growth IS NOT NULL")
    assert rows(growth_df, "merchant_id", "activity_month", "mom_growth") == [
        ("b", day("2024-02-01"), 2.0)
    ]


def test_tied_merchants_share_rank_and_null_division_is_ranked_separately(payments):
    assert rows(
        payments("top_merchants_by_division"),
        "merchant_id",
        "settlement_rank",
        "division_share",
    ) == [("a", 1, 0.5), ("b", 1, 0.5), ("c", 1, None)]


def test_settlement_kpis_distinguish_null_division_from_grand_total(payments):
    division_df = payments("settlement_kpis").filter("grain IN (5, 7)")
    actual = rows(division_df, "grain", "division_name", "total_settlement", "tcm")
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {(5, "West", 400): 0.005, (5, None, -10): 0, (7, None, 390): 3 / 390}
    )


def test_payments_summary_uses_latest_fee_version(payments):
    billed_months_df = payments("payments_summary_with_fees").filter("fee_count > 0")
    assert rows(billed_months_df) == [
        ("a", day("2024-01-01"), "A", "West", 1, 1, 100, 3, 4, 1)
    ]


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """Query runner for a load history with no runs in February.

    File a fails, succeeds and fails again; b is partially loaded; c is never loaded; d is missing from landing.
    """
    record = {
        "entity_id": "e",
        "merchant_name": None,
        "division_name": "W",
        "industry_category": "I",
    }
    drifted_record = {
        "entity_id": 7,
        "merchant_name": "N",
        "division_name": "W",
        "memo": None,
    }
    files = [
        landed("daily/entity/a.json", [record], "2024-01-01"),
        landed(
            "daily/entity/b.json", [drifted_record, drifted_record, 3], "2024-01-04"
        ),
        landed("corrections/entity/c.json", "[{", "2024-01-02"),
    ]
    runs = [
        (1, "entity", "daily/entity/a.json", "2024-01-01T00:00", 5, "failed", None),
        (2, "entity", "daily/entity/a.json", "2024-01-01T00:02", 10, "succeeded", 1),
        (3, "entity", "daily/entity/a.json", "2024-01-01T00:02", 5, "failed", None),
        (4, "entity", "daily/entity/b.json", "2024-01-04T00:00", 600, "succeeded", 1),
        (5, "entity", "daily/entity/d.json", "2024-03-01T00:00", None, "succeeded", 4),
    ]
    return make_query_runner(
        spark, tmp_path_factory.mktemp("loads"), landing_files=files, load_runs=runs
    )


def test_correction_file_does_not_end_outage(loads):
    assert rows(
        loads("missing_loads").filter("area = 'entity' AND load_date < '2024-01-06'")
    ) == [
        ("entity", day("2024-01-02"), day("2024-01-02"), 2),
        ("entity", day("2024-01-03"), day("2024-01-02"), 2),
        ("entity", day("2024-01-05"), day("2024-01-05"), 543),
    ]


def test_failed_load_recovery_breaks_start_time_ties_by_run_id(loads):
    assert rows(loads("failed_load_recovery")) == [
        (
            "daily/entity/a.json",
            instant("2024-01-01"),
            3,
            2,
            instant("2024-01-01T00:02"),
            120,
            "failed",
            True,
        )
    ]


def test_load_metrics_include_empty_month_with_null_growth_in_next_month(loads):
    assert rows(loads("load_metrics")) == [
        ("entity", day("2024-01-01"), 4, 2, 2, 1, 305.0, 600, None),
        ("entity", day("2024-02-01"), 0, 0, 0, 0, None, None, -1.0),
        ("entity", day("2024-03-01"), 1, 0, 4, 0, None, None, None),
    ]


def test_reconciles_landed_and_loaded_record_counts(loads):
    assert rows(loads("reconcile_landed_loaded")) == [
        ("corrections/entity/c.json", 0, 0, None, "not_loaded"),
        ("daily/entity/a.json", 1, 1, 1, "ok"),
        ("daily/entity/b.json", 2, 1, 1, "mismatch"),
        ("daily/entity/d.json", None, 1, 4, "not_landed"),
    ]


def test_schema_drift_ignores_null_values_but_reports_added_null_fields(loads):
    assert rows(
        loads("schema_drift_report"),
        "field_name",
        "drift",
        "record_count",
        "file_count",
    ) == [
        ("entity_id", "retyped", 2, 1),
        ("industry_category", "missing", 2, 1),
        ("memo", "added", 2, 1),
    ]


def test_sheet_reports_and_fx_rate_gaps(spark, tmp_path):
    monthly_rows = [
        ["k", "1/5/2024", "100", "10"],
        ["k", "2/5/2024", "150", "12"],
        ["k", "4/5/2024", "1", "1"],
    ]
    cells = sheet(
        "p",
        profitability.SHEET,
        ["ODIN_ID", "Month", "Gross Txn Volume", "Net Commission"],
        *monthly_rows,
    )
    subscription_rows = [
        ["A", "P", "1.005"],
        ["B", "P", "n/a"],
        ["C", None, "7"],
        ["Total", None, "3"],
    ]
    cells += sheet(
        "s", subscriptions.SHEET, ["Account", "Product", "Jan 2024"], *subscription_rows
    )
    commissions = [
        ("k", "2024-01-05", "Card", currency, 5)
        for currency in ("EUR", "GBP", "CHF", None)
    ]
    fx_rates = [
        ("2024-01-31", "EUR", 1),
        ("2024-01-31", "EUR", 2),
        ("2024-01-01", "GBP", 1),
    ]
    fx_rates += [("2024-01-31", "CHF", 1)] * 2
    run = make_query_runner(
        spark,
        tmp_path,
        sheet_cells=cells,
        commission_facts=commissions,
        fx_rates=fx_rates,
    )
    assert rows(
        run("profitability_variance"),
        "report_month",
        "variance",
        "volume_effect",
        "rate_effect",
    ) == [
        (day("2024-01-01"), None, None, None),
        (day("2024-02-01"), 2, 5, -3),
        (day("2024-04-01"), None, None, None),
    ]
    totals_df = run("subscription_sheet_totals_check")
    ((total, bad_cells, difference),) = rows(
        totals_df, "detail_total", "bad_cells", "difference"
    )
    assert (str(total), bad_cells, str(difference)) == ("1.01", 1, "1.99")
    assert set(rows(run("fx_rate_gaps"), "currency", "problem")) == {
        ("EUR", "conflict"),
        ("GBP", "misdated"),
        (None, "missing"),
    }


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Query runner for star schema edge cases, including zero, negative and null settlement amounts.

    Merchant IDs include a known ID, its padded uppercase variant, an empty string and null.
    """
    transactions = [
        posted(
            "sale",
            "a",
            "2023-12-20",
            200,
            interchange_amount=3,
            gross_amount=400,
            merchant_fee=11,
        ),
        posted("no interchange", "a", "2024-01-16", 10),
        posted("zero", " A", "2024-01-17", 0, interchange_amount=1),
        posted(
            "refund", "", "2024-02-01", -10, interchange_amount=-1, gross_amount=-10
        ),
        posted("unknown", None, None, None, interchange_amount=1),
    ]
    entities = [
        entity(1, "a", "2024-01-02", "New", "West"),
        entity(2, "a", "2024-01-01", "Old", "East"),
    ]
    entities += [
        entity(3, "idle", "2024-01-01", "Idle"),
        entity(4, None, "2024-01-01", "Nobody"),
    ]
    fees = [(1, "f", "a", "2024-1-9", "5.5", "daily", "file", "2024-02-01")]
    tables = {
        "posted_transactions": transactions,
        "entity_raw": entities,
        "merchant_fee_raw": fees,
    }
    return make_query_runner(spark, tmp_path_factory.mktemp("star"), **tables)


def test_cost_margin_requires_positive_settlement(star):
    assert rows(
        star("gold_fact_transactions"),
        "transaction_id",
        "merchant_id",
        "settlement_amount",
        "tcm",
    ) == [
        ("no interchange", "a", 10, None),
        ("refund", "", -10, 0),
        ("sale", "a", 200, 0.015),
        ("unknown", None, None, 0),
        ("zero", " A", 0, 0),
    ]


def test_dim_merchant_includes_unmatched_and_excludes_null_and_inactive_merchants(star):
    assert rows(star("gold_dim_merchant")) == [
        ("", *[None] * 3),
        (" A", *[None] * 3),
        ("a", "New", "West", None),
    ]


def test_orphan_merchant_matching_ignores_case_and_padding(star):
    assert rows(star("orphan_merchants")) == [
        ("", 1, -10, day("2024-02-01"), day("2024-02-01"), None),
        (" A", 1, 0, day("2024-01-17"), day("2024-01-17"), "a"),
        (None, 1, None, None, None, None),
    ]


def test_fee_rates_require_positive_volume(star):
    columns = (
        "merchant_id",
        "merchant_fee_rate",
        "cost_rate",
        "billed_share",
        "fee_tier",
    )
    assert rows(star("gold_dim_fee_profile"), *columns) == [
        ("", None, None, None, "unrated"),
        (" A", None, None, None, "unrated"),
        ("a", 0.0275, 0.0075, 0.5, "standard"),
    ]


def test_trailing_total_crosses_year_boundary_and_ytd_total_resets(star):
    trend_df = star("daily_kpi_trend")
    days_df = trend_df.filter(
        "division_name = 'West' AND activity_date IN ('2024-01-16', '2024-01-17', '2024-02-01')"
    )
    assert trend_df.count() == 2 * 366
    assert [row[2:] for row in rows(days_df)] == [
        (1, 10, 210, 10, 10),
        (0, 0, 10, 10, 10),
        (0, 0, 10, 0, 10),
    ]


def test_facts_with_null_dates_are_outside_calendar(star):
    coverage_df = star("calendar_coverage")
    assert rows(coverage_df.groupBy("in_calendar").sum("transactions")) == [
        (False, 1),
        (True, 4),
    ]
    assert coverage_df.count() == 2191 + 1


def test_snapshot_includes_only_records_ingested_before_snapshot_date(spark, tmp_path):
    raw_rows = [
        raw_transaction(
            1, "t", "2025-01-31T23:59", activity_date="2025-1-5", settlement_amount="1"
        ),
        raw_transaction(2, "t", "2025-03-01", activity_date="later"),
    ]
    snapshots_df = make_query_runner(spark, tmp_path, transaction_raw=raw_rows)(
        "silver_month_start_snapshots"
    )
    assert [row[1:] for row in rows(snapshots_df)] == [
        (day("2025-01-01"), 1, 1)
    ] * 2 + [(None, 1, None)] * 4


def test_volume_anomalies_compare_daily_count_to_four_week_median(spark, tmp_path):
    volumes = {"01-01": 1, "01-08": 2, "01-15": 4, "01-22": 90, "01-29": 7, "02-05": 2}
    raw_rows = [
        raw_transaction(0, None, f"2025-{date}")
        for date, count in volumes.items()
        for _ in range(count)
    ]
    anomalies_df = make_query_runner(spark, tmp_path, transaction_raw=raw_rows)(
        "ingestion_volume_anomalies"
    )
    assert rows(
        anomalies_df.filter(
            "ingestion_date IN ('2025-01-28', '2025-01-29', '2025-01-30', '2025-02-05')"
        )
    ) == [
        (day("2025-01-28"), 0, None, "unknown"),
        (day("2025-01-29"), 7, 3.0, "high"),
        (day("2025-01-30"), 0, 0.0, "normal"),
        (day("2025-02-05"), 2, 5.5, "low"),
    ]


def test_files_expire_one_day_after_retention_period_regardless_of_load_status(
    spark, tmp_path
):
    files = [
        landed("daily/a", None, "2025-01-01"),
        landed("daily/b", None, "2025-01-02"),
    ]
    files += [
        landed("corrections/c", None, "2025-06-30"),
        landed("daily/d", None, blob_type="appendBlob"),
    ]
    runs = [(1, "", "daily/b", "2025-01-01", 1, "succeeded", 1)]
    runs.append((2, "", "corrections/c", "2025-06-30", 1, "succeeded", 1))
    run = make_query_runner(spark, tmp_path, landing_files=files, load_runs=runs)
    assert rows(run("retention_unloaded_at_risk")) == [
        ("daily/a", 1, instant("2025-07-01"), True, 0),
        ("daily/b", 1, instant("2025-07-02"), False, 1),
    ]
    outlook = rows(run("retention_storage_outlook").filter("as_of < '2025-09-01'"))
    assert [
        (as_of.month, folder, action, count)
        for as_of, folder, action, count, _ in outlook
    ] == [
        *[
            (7, "corrections", "keep", 1),
            (7, "daily", "cool", 1),
            (7, "daily", "delete", 1),
            (7, "daily", "keep", 1),
        ],
        *[
            (8, "corrections", "delete", 1),
            (8, "daily", "delete", 2),
            (8, "daily", "keep", 1),
        ],
    ]


@pytest.fixture(scope="module")
def families(spark, tmp_path_factory):
    """Query runner for customer hierarchy edge cases.

    Customer A moves from account k to B's account, k has two parents, and one commission has no FX rate.
    """
    facts = [
        ("A", "k", "P", "2023-05-10", 1, 1),
        ("A", "both", "P", "2024-01-31", 2, 0),
    ]
    facts += [
        ("B", "both", "P", "2024-02-29", 0, 1),
        ("A", "both", "P", "2025-03-31", 0, 0),
    ]
    headers = ["ODIN_ID", "Month", "Gross Txn Volume", "Net Commission"]
    sheet_rows = [["k", "1/5/2024", "100", "10"], ["other", "3/31/2024", "-200", "1"]]
    tables = {
        "subscription_facts": facts,
        "dim_customer": [("k", "K", "Second"), ("k", "K", "First")],
        "commission_facts": [
            ("k", "2023-05-05", "Card", currency, 10) for currency in ("EUR", "GBP")
        ],
        "fx_rates": [("2023-05-31", "EUR", 2)] * 2,
        "sheet_cells": sheet("p", profitability.SHEET, headers, *sheet_rows),
    }
    return make_query_runner(spark, tmp_path_factory.mktemp("families"), **tables)


def test_measure_matrix_reports_customer_only_for_single_customer_groups(families):
    assert rows(families("subscription_measure_matrix")) == [
        ("both", 2024, 24, -24, None, None, None, None),
        ("both", 2025, 0, 0, None, "A", day("2023-05-10"), None),
        ("k", 2023, 12, -12, 1, "A", day("2023-05-10"), day("2023-05-31")),
    ]


def test_multiple_parents_duplicate_profitability_but_not_revenue(families):
    assert rows(families("customer_revenue_overview")) == [
        ("First", 2023, 1, 20, 1),
        (None, 2024, 2, 0, 0),
        (None, 2025, 0, 0, 0),
    ]
    columns = (
        "is_total",
        "parent_name",
        "businesses",
        "gross_txn_volume",
        "net_margin",
    )
    assert rows(families("profitability_by_parent"), *columns) == [
        (False, "First", 1, 100, 0.1),
        (False, "Second", 1, 100, 0.1),
        (False, None, 1, -200, 0),
        (True, None, 2, 0, 0),
    ]


def test_renamed_field_report_counts_only_records_missing_declared_field(
    spark, tmp_path
):
    records = [
        {"settlementAmount": "1.5"},
        {"settlementAmount": 2.5},
        {"settlementAmount": 9, "settlement_amount": 9},
    ]
    run = make_query_runner(
        spark,
        tmp_path,
        landing_files=[landed("daily/transaction/a.json", records, "2025-01-31T23:00")],
    )
    assert rows(run("renamed_field_report")) == [
        (
            "transaction",
            day("2025-01-01"),
            "settlement_amount",
            "settlementAmount",
            2,
            1,
            4,
        )
    ]
