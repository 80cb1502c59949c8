"""Tests for measures with groupings and filters that the built-in queries do not use."""

import pytest
from pyspark.sql import functions as F

from tallylake.payments import warehouse
from tallylake.revenue import commission, measures
from tallylake.revenue.measures import CUSTOMER_COLUMN
from tests.support import collect_by_key, day, make_df, money, rows, table


@pytest.fixture(scope="module")
def facts(spark):
    records = [
        ("A", "2024-01-31", 0.5, 0),
        ("A", "2024-02-29", 100, 0),
        ("A", "2024-03-31", 50, 1),
        ("B", "2024-02-29", 100, 0),
        ("B", "2024-03-31", 0, 1),
        ("C", "2024-02-29", 10, 0),
    ]
    return table(
        spark,
        "subscription_facts",
        [(customer, None, "P", *values) for customer, *values in records],
    )


def in_month(month):
    return F.month("revenue_date") == month


def test_arr_sums_all_months_unless_filtered(facts):
    assert rows(measures.current_arr(facts)) == [(3126,)]
    assert rows(measures.current_arr(facts, where=in_month(2))) == [(2520,)]


def test_cohort_month_ignores_filter_but_requires_single_customer(facts):
    march_df = measures.cohort_acquisition_month(facts, [CUSTOMER_COLUMN], in_month(3))
    assert rows(march_df) == [("A", day("2024-02-29")), ("B", day("2024-02-29"))]
    assert rows(measures.cohort_acquisition_month(facts)) == [(None,)]
    assert rows(
        measures.cohort_acquisition_month(facts, where=in_month(1), threshold=0.49)
    ) == [(day("2024-01-31"),)]


def test_last_arr_includes_unflagged_rows(facts):
    assert collect_by_key(
        measures.last_arr(facts, [CUSTOMER_COLUMN]), CUSTOMER_COLUMN, "last_arr"
    ) == {"A": -1806, "B": -1200, "C": 0}


def test_last_revenue_month_respects_filter(facts):
    assert rows(measures.last_revenue_month(facts, [CUSTOMER_COLUMN], in_month(3))) == [
        ("A", day("2024-03-31")),
        ("B", None),
    ]
    assert rows(measures.last_revenue_month(facts)) == [(None,)]


@pytest.mark.parametrize("n", [1, 2])
def test_top_arr_includes_ties(facts, n):
    assert rows(
        measures.summarize_top_customers(facts, where=in_month(2), n=n),
        "top_customers",
        "top_arr",
    ) == [(2, 2400)]


def test_top_arr_is_identical_for_every_customer(facts):
    assert collect_by_key(
        measures.summarize_top_customers(facts, [CUSTOMER_COLUMN], n=1),
        CUSTOMER_COLUMN,
        "top_arr",
    ) == dict.fromkeys("ABC", 1806)


def test_churn_requires_flag_and_revenue_on_same_row(facts):
    assert rows(measures.churned_customers(facts)) == [(1,)]
    assert rows(measures.churned_customers(facts, where=in_month(2))) == [(None,)]


def test_selected_value_treats_null_as_distinct_value(spark):
    df = make_df(
        spark,
        "name string, n int",
        [("one", 5), ("one", 5), ("mixed", 5), ("mixed", None), ("null", None)],
    )
    selected_df = df.groupBy("name").agg(measures.selected_value("n", 10).alias("n"))
    assert collect_by_key(selected_df, "name", "n") == {
        "one": 5,
        "mixed": 10,
        "null": None,
    }


@pytest.mark.parametrize(
    ("quoted", "expected"),
    [
        ([("2024-01-31", "EUR", "1.1")] * 2, (money(110), 3, 2, 0)),
        ([("2024-01-31", "EUR", "1.1"), ("2024-01-31", "EUR", "1.2")], (None, 3, 2, 1)),
        ([("2024-01-01", "EUR", "1.1")], (None, 3, 3, 0)),
    ],
)
def test_commission_conversion_requires_exactly_one_month_end_rate(
    spark, quoted, expected
):
    payments = [
        ("2024-01-15", "EUR", 100),
        ("2024-02-15", "EUR", 100),
        ("2024-01-15", "USD", 50),
    ]
    payments_df = table(
        spark,
        "commission_facts",
        [("k", date, "Card", currency, amount) for date, currency, amount in payments],
    )
    assert rows(
        commission.convert_commission(payments_df, table(spark, "fx_rates", quoted))
    ) == [expected]


def test_monthly_ratios_are_computed_from_totals_not_daily_ratios(spark):
    columns = (
        "transaction_id",
        "activity_date",
        "gross_amount",
        "settlement_amount",
        "interchange_amount",
        "processor_fee",
    )
    sales = [
        ("t1", "2024-01-01", 100, 80, 2, 2),
        ("t2", "2024-01-02", 150, 60, 3, None),
        ("t2", "2024-01-02", 150, 60, 3, None),
    ]
    fact_df = table(
        spark, "posted_transactions", [dict(zip(columns, sale)) for sale in sales]
    )
    merchants_df = make_df(
        spark,
        "merchant_id string, merchant_name string, division_name string, industry_category string",
        [],
    )
    daily_df = warehouse.summary_daily(fact_df, merchants_df, unique_ids=False)
    assert rows(daily_df, "transaction_count", *warehouse.RATIO_COLUMNS) == [
        (1, 0.4, 0.05, None),
        (1, 0.8, 0.025, 0.95),
    ]
    assert rows(
        warehouse.summary_monthly(daily_df),
        "transaction_count",
        *warehouse.RATIO_COLUMNS
    ) == [(2, 0.5, 0.04, 0.95)]
