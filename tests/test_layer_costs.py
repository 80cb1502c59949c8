"""Tests for the shuffle and write costs of rebuilding and refreshing the layers."""

import pyarrow.parquet as pq

from tallylake.plans import daily_load
from tallylake.sources.merge import MergedTable
from tests.support import instant, rows, settings, table, written_plans
from tests.test_layers import NOW, assert_matches_full_rebuild, merchants, sale


def test_fact_and_feed_avoid_shuffles_and_changed_groups_shuffle_once(spark, lake):
    sales = [
        sale(n, f"t{n % 4}", f"2025-01-0{1 + n // 3}", f"2024-{n % 2 + 1}-15", str(n))
        for n in range(6)
    ]
    raw_df = table(spark, "transaction_raw", sales)
    merchants_df = merchants(spark, m="Shop")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        for cutoff in (instant("2025-01-02"), None):
            daily_load.run_daily_load(lake, raw_df, merchants_df, cutoff, NOW)

    def get_write_plan(name):
        (plan,) = [plan for target, plan in plans.items() if name in target]
        return plan

    assert all(
        "REBALANCE" not in get_write_plan(name)
        for name in ("fact_transactions_base", "report_feed_base")
    )
    assert "Exchange" not in get_write_plan("fact_transactions_changes")
    assert "SortAggregate" not in get_write_plan("summary_changes")
    assert "Exchange" not in get_write_plan("summary_changes").split("Window")[0]
    assert_matches_full_rebuild(lake, merchants_df)


def test_dictionary_encoding_applies_to_labels_but_not_amounts_or_ratios(spark, lake):
    def make_sales(start_id):
        metric_exprs = (
            "cast(id % 7 AS decimal(18,2)) AS amount",
            "id % 7 / 8 AS ratio",
        )
        ids_df = spark.range(start_id, start_id + 1000, 1, 1)
        return ids_df.selectExpr(
            "string(id) AS key", "'Shop' AS name", *metric_exprs, "'1' AS part"
        )

    def get_dict_encoded_columns(table_name):
        (path,) = lake.read(table_name).inputFiles()
        row_group = pq.read_metadata(path.removeprefix("file://")).row_group(0)
        return [
            chunk.path_in_schema
            for chunk in map(row_group.column, range(4))
            if chunk.has_dictionary_page
        ]

    sales_table = MergedTable(lake, "silver.sales", ("key",), ("part",))
    sales_table.ensure(make_sales(0).schema)
    for start_id in (0, 500):
        sales_table.publish(sales_table.draft(make_sales(start_id), check_key=False))
    assert (
        get_dict_encoded_columns(sales_table.base)
        == get_dict_encoded_columns(sales_table.changes)
        == ["name"]
    )
    assert rows(sales_table.read()) == rows(
        make_sales(0).union(make_sales(500)).distinct()
    )
