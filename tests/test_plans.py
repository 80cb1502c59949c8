"""Tests for multi-stage pipelines across reruns, interruptions and failures."""

import json

import pytest
from pyspark.sql import functions as F

from tallylake.__main__ import main
from tallylake.areas import MERCHANT_FEE, TRANSACTION
from tallylake.finance import subscriptions
from tallylake.ingest import bronze
from tallylake.operations import retention
from tallylake.operations.run_log import RUN_LOG, daily_run_report
from tallylake.payments import gold, silver, warehouse
from tallylake.plans import (
    daily_load,
    dashboards,
    full_refresh,
    partial_refresh,
    queries,
    reporting_model,
    upload_load,
)
from tallylake.plans.refinement import refine
from tallylake.plans.sql import FEED_FROM_UPLOADS
from tallylake.quality import records
from tallylake.quality.counts import CountMismatchError
from tallylake.revenue.sql import PAYMENTS_WITH_RATES
from tallylake.sources.lakehouse import Lakehouse
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    collect_by_key,
    connect_duckdb,
    day,
    make_df,
    instant,
    landed,
    money,
    raw_transaction,
    rows,
    sheet,
    stopped_before,
    table,
    make_upload_request,
    write_files,
)


def make_merchants_df(spark, name):
    return make_df(
        spark,
        "merchant_id string, merchant_name string, division_name string, industry_category string",
        [("m", name, None, None)],
    )


def sale(transaction_id, activity_date, amount):
    return {
        "id": transaction_id,
        "merchant_id": "m",
        "activity_date": activity_date,
        "settlement_amount": amount,
    }


def test_full_refresh_resumes_after_crash_at_any_stage(spark, lake, tmp_path):
    files = {
        "initial/transaction/a.json": json.dumps(
            [sale("t1", "2024-01-31", 100), sale("t2", "2024-01-31", 1)]
        ),
        "corrections/transaction/a.json": json.dumps(sale("t1", "2024-02-01", 120)),
        "daily/merchant_fee/a.json": '{"fee_id": 1, "fee_amount": "2.5"}',
        "daily/entity/a.json": '{"entity_id": "m", "merchant_name": "Shop"}',
    }
    root = write_files(tmp_path, files)
    now = instant("2025-01-01")
    for step, table_name in [
        ("set_bookmark", TRANSACTION.silver_table),
        ("draft", f"{gold.DIM_MERCHANT}_base"),
        ("publish", f"{warehouse.SUMMARY_MONTHLY}_base"),
    ]:
        with stopped_before(step, table_name), pytest.raises(SimulatedCrash):
            full_refresh.refresh_all(lake, root, now)
    write_files(
        tmp_path, {"daily/transaction/b.json": json.dumps(sale("t2", "2024-02-01", 2))}
    )
    feed_df = full_refresh.refresh_all(lake, root, instant("2025-01-02"))
    assert rows(
        feed_df,
        "merchant_display",
        "activity_date",
        "transaction_count",
        "settlement_total",
    ) == [("Shop (m)", day("2024-02-01"), 2, 122.0)]
    assert lake.partitions(f"{warehouse.SUMMARY_MONTHLY}_base") == [("2024-02",)]
    assert rows(silver.read(lake, MERCHANT_FEE), "fee_id", "fee_amount") == [("1", 2.5)]
    runs_df = lake.read(RUN_LOG).filter("stage = 'run'")
    stages_df = lake.read(RUN_LOG).filter("stage <> 'run'")
    assert collect_by_key(runs_df, "run_id", "status") == {
        1: "failed",
        2: "failed",
        3: "failed",
        4: "succeeded",
    }
    assert collect_by_key(stages_df.filter("status = 'failed'"), "run_id", "stage") == {
        1: "silver",
        2: "dimension",
        3: "publish",
    }
    single_row_stages = (
        "bronze",
        "silver",
        "daily_summary",
        "monthly_summary",
        "dimension",
        "report_feed",
    )
    assert collect_by_key(
        stages_df.filter("run_id = 4"), "stage", "row_count"
    ) == dict.fromkeys(single_row_stages, 1) | {"fact": 2, "publish": None}


def test_full_refresh_checks_trigger_no_extra_spark_jobs(
    spark, lake, tmp_path, monkeypatch
):
    root = write_files(
        tmp_path, {"daily/transaction/a.json": json.dumps(sale("t", "2024-01-31", 1))}
    )
    dataframe_cls = type(spark.range(0))
    original_collect = type(spark.range(0)).collect

    def collect_local_only(df):
        assert df.isLocal(), "Only writes may start jobs."
        return original_collect(df)

    with monkeypatch.context() as patch:
        for action in ("collect", "count", "isEmpty", "toArrow"):
            patch.setattr(dataframe_cls, action, collect_local_only)
        feed_df = full_refresh.refresh_all(lake, root)
    assert rows(feed_df, "settlement_total") == [(1.0,)]


def test_daily_load_resumes_and_refreshes_only_affected_groups(spark, lake):
    raw_df = table(
        spark,
        "transaction_raw",
        [
            raw_transaction(
                1,
                "moves",
                "2025-01-01",
                activity_date="2024-01-05",
                settlement_amount="1",
            ),
            raw_transaction(
                2,
                "stays",
                "2025-01-01",
                activity_date="2024-03-05",
                settlement_amount="2",
            ),
            raw_transaction(
                3,
                "moves",
                "2025-01-02",
                "corrections",
                activity_date="2024-02-05",
                settlement_amount="n/a",
            ),
        ],
    )
    merchants_df = make_merchants_df(spark, "Shop")
    daily_load.run_daily_load(
        lake, raw_df, merchants_df, instant("2025-01-02"), instant("2025-01-02")
    )
    for step, table_name in [
        ("set_bookmark", TRANSACTION.silver_table),
        ("attach", f"{warehouse.SUMMARY_MONTHLY}_changes"),
    ]:
        with stopped_before(step, table_name), pytest.raises(SimulatedCrash):
            daily_load.run_daily_load(
                lake, raw_df, merchants_df, run_time=instant("2025-01-03")
            )
    monthly_df = daily_load.run_daily_load(
        lake, raw_df, merchants_df, run_time=instant("2025-01-04")
    )
    assert rows(monthly_df, "year_month", "settlement_total", "last_updated") == [
        ("2024-02", None, instant("2025-01-03")),
        ("2024-03", 2, instant("2025-01-02")),
    ]
    assert rows(lake.read(daily_load.FINDINGS_TABLE), "record_id", "reasons") == [
        (3, ("bad_settlement_amount",))
    ]
    report_df = daily_run_report(lake.read(RUN_LOG)).drop("merge_s", "summary_s")
    assert rows(report_df) == [
        (1, instant("2025-01-02"), "succeeded", 1, 0, 2, 0, 2, 0, 2, 2, 2, False),
        (2, None, "succeeded", 3, 2, 1, 0, 0, 1, 2, 2, 2, False),
    ]
    renamed_df = daily_load.run_daily_load(
        lake, raw_df, make_merchants_df(spark, "Store")
    )
    assert rows(renamed_df, "merchant_name") == [("Store",), ("Store",)]


def test_daily_load_merges_files_regardless_of_run_time_without_rewriting_other_months(
    spark, lake
):
    files = [
        landed(
            "daily/transaction/a.json",
            [sale("t", "2024-01-05", 1), sale("u", "2024-03-05", 2)],
        )
    ]
    initial_feed_df = daily_load.load_new_files(
        lake, table(spark, "landing_files", files), instant("2025-01-02")
    )
    march_files = [path for path in initial_feed_df.inputFiles() if "2024-03" in path]
    files.append(landed("corrections/transaction/b.json", sale("t", "2024-02-05", 3)))
    feed_df = daily_load.load_new_files(
        lake, table(spark, "landing_files", files), instant("2025-01-01")
    )
    assert rows(feed_df, "year_month", "settlement_total") == [
        ("2024-02", 3.0),
        ("2024-03", 2.0),
    ]
    assert march_files and set(march_files) < set(feed_df.inputFiles())

    files.append(landed("daily/transaction/c.json", sale("v", "2024-02-05", 4)))
    bronze.append_exports(
        lake, table(spark, "landing_files", files), instant("2025-01-01")
    )
    lake.detach(TRANSACTION.raw_table, bronze.PARTITION_COLUMNS, [("2025-01-01", "3")])
    with pytest.raises(CountMismatchError):
        refine(lake, TRANSACTION)


def test_uploads_propagate_date_and_merchant_name_changes_to_feed(spark, lake):
    def make_merchant_request(request_id, received_at, name):
        return make_upload_request(
            request_id,
            received_at,
            "m.json",
            [{"entity_id": "m", "merchant_name": name}],
            "entity",
        )

    def run_pipeline(now, *requests):
        feed_df = upload_load.uploads_to_report(
            lake, table(spark, "upload_requests", requests), instant(now)
        )
        return rows(
            feed_df, "merchant_name", "activity_date", "settlement_total", "created_at"
        )

    sales = [
        sale("moves", "2024-01-05", 1),
        sale("stays", "2024-02-05", 2),
        sale("ahead", "2024-06-05", 3),
    ]
    assert (
        len(
            run_pipeline(
                "2024-06-01",
                make_upload_request(1, "2024-05-01", "a.json", sales),
                make_merchant_request(2, "2024-05-01", "Shop"),
            )
        )
        == 2
    )
    second_batch = [
        make_upload_request(
            3, "2024-06-02", "a.json", [sale("moves", "2024-03-05", 4)]
        ),
        make_merchant_request(4, "2024-06-02", "Store"),
    ]
    with stopped_before("attach", f"{warehouse.REPORT_FEED}_changes"), pytest.raises(
        SimulatedCrash
    ):
        run_pipeline("2024-07-01", *second_batch)
    assert run_pipeline("2024-07-01", *second_batch) == [
        ("Store", day(date), amount, instant("2024-07-01"))
        for date, amount in (
            ("2024-02-05", 2.0),
            ("2024-03-05", 4.0),
            ("2024-06-05", 3.0),
        )
    ]
    assert lake.read(gold.FACT_TRANSACTIONS).count() == 3
    assert rows(lake.read(gold.DIM_MERCHANT), "merchant_name") == [("Store",)]


def test_feed_from_two_upload_runs_matches_full_rebuild(spark, odd_data):
    assert_matches_sql(
        queries.uploads_to_report(spark, odd_data).drop("created_at"),
        FEED_FROM_UPLOADS,
        odd_data,
    )


def test_subscription_measures_keep_ties_and_use_full_history(spark, lake):
    sheet_rows = [["A", "P", "0.5", "3"], ["B", "P", "2", "3"], ["C", "P", "0.25", "0"]]
    cells = sheet(
        "b",
        subscriptions.SHEET,
        ["Account", "Product", "Jan 2024", "Feb 2024"],
        *sheet_rows,
    )
    january = day("2024-01-31")
    february = day("2024-02-29")
    assert rows(
        reporting_model.build_subscription_measures(
            lake, table(spark, "sheet_cells", cells), n=1
        )
    ) == [
        (january, "A", 6, february, february, False, 24),
        (january, "B", 24, january, february, True, 24),
        (january, "C", 3, None, january, False, 24),
        (february, "A", 36, february, february, True, 72),
        (february, "B", 36, january, february, True, 72),
        (february, "C", 0, None, january, False, 72),
    ]


def test_partial_refresh_matches_rebuild_without_rewriting_other_months(spark, lake):
    dates = {
        "moves": "2024-01-05",
        "same month": "2024-02-01",
        "far": "2024-03-01",
        "undated": None,
    }
    initial_rows = [
        raw_transaction(n, key, activity_date=date)
        for n, (key, date) in enumerate(dates.items())
    ]
    silver.merge_raw(lake, TRANSACTION, table(spark, "transaction_raw", initial_rows))
    march_files = [
        path
        for path in partial_refresh.rebuild_daily_totals(lake).inputFiles()
        if "2024-03" in path
    ]
    updated_rows = [
        raw_transaction(9, key, activity_date="2024-02-02")
        for key in ("moves", "undated")
    ]
    with stopped_before(
        "attach", silver.table(lake, TRANSACTION).changes
    ), pytest.raises(SimulatedCrash):
        partial_refresh.merge_and_refresh_days(
            lake, table(spark, "transaction_raw", updated_rows)
        )
    for expected_days in (
        {day("2024-01-05"), None, day("2024-02-02")},
        {day("2024-02-02")},
    ):
        refreshed_days = partial_refresh.merge_and_refresh_days(
            lake, table(spark, "transaction_raw", updated_rows)
        )
        assert set(refreshed_days) == expected_days
        totals_df = lake.read(partial_refresh.DAILY_TOTALS)
        assert rows(totals_df.drop("year_month")) == rows(
            gold.settlement_summary(silver.read(lake, TRANSACTION))
        )
    assert (
        lake.read(partial_refresh.daily_totals_table(lake).changes)
        .filter("activity_date = '2024-02-01'")
        .isEmpty()
    )
    assert sorted(lake.partitions(partial_refresh.daily_totals_table(lake).base)) == [
        ("2024-02",),
        ("2024-03",),
    ]
    assert march_files[0] in totals_df.inputFiles()


def test_window_refresh_preserves_earlier_days(spark, lake):
    def make_sales_df(amount, *dates):
        return table(
            spark,
            "posted_transactions",
            [{"activity_date": date, "settlement_amount": amount} for date in dates],
        )

    partial_refresh.refresh_feed_window(
        lake,
        make_sales_df(1, "2024-01-10", "2024-01-20", "2024-02-01"),
        day("2024-01-01"),
        day("2024-03-01"),
    )
    for _ in range(2):
        feed_df = partial_refresh.refresh_feed_window(
            lake,
            make_sales_df(2, "2024-01-10", "2024-01-20"),
            day("2024-01-15"),
            day("2024-03-01"),
        )
        assert rows(feed_df, "activity_date", "settlement_total") == [
            (day("2024-01-10"), 1),
            (day("2024-01-20"), 2),
        ]


def test_uploads_load_into_silver_exactly_once_in_any_order(spark, lake):
    initial_requests = [
        make_upload_request(
            2,
            "2025-01-02",
            "b.json",
            [sale("t", "2024-01-01", 1), sale("t", "2024-01-01", 2)],
        )
    ]
    all_requests = [
        *initial_requests,
        make_upload_request(
            1,
            "2025-01-01",
            "a.json",
            [sale("t", "2024-05-01", 9), sale("u", "2024-05-01", 3)],
        ),
    ]
    upload_area = upload_load.get_upload_area(TRANSACTION)
    with stopped_before("publish", silver.table(lake, upload_area).base), pytest.raises(
        SimulatedCrash
    ):
        upload_load.load_uploads(
            lake, table(spark, "upload_requests", initial_requests), [TRANSACTION]
        )
    upload_load.load_uploads(
        lake, table(spark, "upload_requests", initial_requests), [TRANSACTION]
    )
    for _ in range(2):
        silver_dfs = upload_load.load_uploads(
            lake, table(spark, "upload_requests", all_requests)
        )
        assert rows(
            silver_dfs[TRANSACTION], "transaction_id", "settlement_amount", "request_id"
        ) == [("t", 2, 2), ("u", 3, 1)]
    assert lake.read(upload_area.raw_table).count() == 4
    assert silver_dfs[MERCHANT_FEE].isEmpty()


def test_failed_model_refresh_leaves_previous_model_intact(spark, lake):
    cells_df = table(
        spark,
        "sheet_cells",
        sheet(
            "b",
            subscriptions.SHEET,
            ["Account", "Product", "Jan 2020"],
            ["A", "P", "1"],
        ),
    )
    input_dfs = [
        table(spark, "posted_transactions", []),
        make_merchants_df(spark, "Shop"),
    ]
    customers_df = table(spark, "dim_customer", [])
    initial_summary = rows(
        reporting_model.refresh_model(lake, *input_dfs, cells_df, customers_df)
    )
    assert initial_summary[-1] == (
        "subscriptions_load",
        1,
        day("2020-01-31"),
        day("2020-01-31"),
        1,
    )
    with stopped_before("draft", reporting_model.CALENDAR_TABLE), pytest.raises(
        SimulatedCrash
    ):
        reporting_model.refresh_model(
            lake, *input_dfs, cells_df.filter("row_no = 1"), customers_df
        )
    assert rows(reporting_model.describe_model(lake)) == initial_summary


def test_dashboard_breakdowns_reconcile_with_source_totals(spark, odd_data):
    metrics_df = queries.dashboard_extracts(spark, odd_data)
    assert (
        metrics_df.count()
        == metrics_df.select("dashboard", "month", "dimension", "member", "metric")
        .distinct()
        .count()
    )
    totals = rows(metrics_df.groupBy("metric", "dimension").agg(F.sum("value")))
    expected = {
        "transaction_count": ("SELECT count(*) FROM posted_transactions", 4),
        "settlement_total": (
            "SELECT sum(settlement_amount) FROM posted_transactions",
            4,
        ),
        "arr": ("SELECT 12 * sum(mrr) FROM subscription_facts", 3),
        "commission_usd": (f"SELECT sum(usd) FROM ({PAYMENTS_WITH_RATES})", 3),
    }
    for metric, (query, dimension_count) in expected.items():
        (source_total,) = connect_duckdb(odd_data).sql(query).fetchall()[0]
        assert [value for name, _, value in totals if name == metric] == [
            source_total
        ] * dimension_count


def test_dashboard_distinct_counts_and_ratios_are_non_additive(spark, lake):
    columns = (
        "merchant_id",
        "activity_date",
        "settlement_amount",
        "interchange_amount",
    )
    sales = [
        ("m", "2024-01-01", 100, 1),
        ("m", "2024-01-31", 100, 1),
        (None, "2024-01-02", 200, 10),
    ]
    subscription_rows = [
        ("A", "k", "P", "2024-01-31", 5, 1),
        ("A", "k", "Q", "2024-01-31", 5, 1),
        (None, None, "P", "2024-01-31", 0, 1),
    ]
    metrics_df = dashboards.write_extracts(
        lake,
        table(
            spark,
            "posted_transactions",
            [dict(zip(columns, values)) for values in sales],
        ),
        make_merchants_df(spark, "Shop"),
        table(spark, "subscription_facts", subscription_rows),
        table(
            spark,
            "commission_facts",
            [("k", "2024-01-05", "Card", currency, 10) for currency in ("EUR", "eur")],
        ),
        table(spark, "fx_rates", [("2024-01-31", "EUR", 2)]),
        table(
            spark, "dim_customer", [("k", "A", "Parent"), ("k", "A", "Second parent")]
        ),
    )
    expected_revenue = {
        "arr": 120,
        "paying_customers": 1,
        "churned_customers": 1,
        "commission_usd": 20,
        "unconverted_payments": 1,
    }
    expected_payments = {
        "transaction_count": 3,
        "active_merchants": 1,
        "settlement_total": 400,
        "interchange_total": 12,
    }
    assert collect_by_key(
        metrics_df.filter("dashboard = 'overview'"), "metric", "value"
    ) == expected_revenue | expected_payments | {"tcm": money("0.03")}
    assert (
        collect_by_key(metrics_df.filter("member = 'Parent'"), "metric", "value")
        == expected_revenue
    )


def test_quarantine_splits_input_into_valid_and_rejected_rows(spark, lake):
    valid_row = raw_transaction(1, "", activity_date="2025-1-5", settlement_amount="-0")
    invalid_row = raw_transaction(2, None, activity_date="", network_fee="$1")
    rejected_df = records.quarantine(
        lake, table(spark, "transaction_raw", [valid_row, invalid_row])
    )
    assert rows(rejected_df, "network_fee", "reasons") == [
        (
            "$1",
            (
                "bad_activity_date",
                "bad_network_fee",
                "missing_id",
                "missing_settlement_amount",
            ),
        )
    ]
    assert rows(lake.read("bronze.transaction_valid")) == rows(
        table(spark, "transaction_raw", [valid_row])
    )


def test_retention_applies_only_enabled_policy_rules(spark):
    modified_dates = {
        "daily/30": "2024-12-02",
        "daily/31": "2024-12-01",
        "daily/181": "2024-07-04",
        "corrections/15": "2024-12-17",
    }
    files_df = table(
        spark,
        "landing_files",
        [
            landed(path, None, modified_at)
            for path, modified_at in modified_dates.items()
        ],
    )
    policy = retention.build_policy_document()
    policy["rules"][2]["enabled"] = False
    assert collect_by_key(
        retention.plan(files_df, instant("2025-01-01"), json.dumps(policy)),
        "path",
        "action",
    ) == {
        "daily/30": "keep",
        "daily/31": "cool",
        "daily/181": "delete",
        "corrections/15": "keep",
    }
    with pytest.raises(ValueError, match="Only actions"):
        retention.parse_policy(
            retention.build_policy_document({"daily/": {"shred": 1}})
        )


def test_cli_runs_list_query_refresh_daily_and_compact(
    spark, small_data, tmp_path, capsys
):
    main(["list"])
    assert "arr_bridge" in capsys.readouterr().out
    main(
        [
            "query",
            "current_arr",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "arr"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "arr")).filter("grain = 'total'").count() == 1
    )
    landing_dir = write_files(
        tmp_path / "landing",
        {"daily/transaction/a.json": json.dumps(sale("t", "2024-01-01", 5))},
    )
    options = [
        "--landing",
        landing_dir,
        "--root",
        str(tmp_path / "tables"),
        "--prefix",
        "cli_",
    ]
    lake = Lakehouse(spark, str(tmp_path / "tables"), "cli_")
    main(["refresh", *options])
    assert rows(lake.read(warehouse.REPORT_FEED), "year_month", "settlement_total") == [
        ("2024-01", 5.0)
    ]
    write_files(
        tmp_path / "landing",
        {"corrections/transaction/a.json": json.dumps(sale("t", "2024-02-01", 7))},
    )
    main(["daily", *options])
    assert rows(lake.read(warehouse.REPORT_FEED), "year_month", "settlement_total") == [
        ("2024-02", 7.0)
    ]
    main(["compact", *options[2:]])
    assert not lake.partitions(silver.table(lake, TRANSACTION).changes)
    assert rows(
        silver.read(lake, TRANSACTION), "transaction_id", "settlement_amount"
    ) == [("t", 7)]
