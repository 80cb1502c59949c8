"""Validate sketches against exact results, and models against holdout data and simple baselines."""

import bisect
import datetime as dt
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.models import churn, durations, forecast, segments
from tallylake.models import queries as models
from tallylake.payments import estimates
from tallylake.payments import queries as payments
from tallylake.payments.sql import MONTH, with_attributes
from tallylake.session import WriteMetrics, materialize
from tallylake.sources.tables import read_table
from tests.support import connect_duckdb, day, make_df, instant, rows, table

EMPTY_MERCHANTS_SCHEMA = (
    "merchant_id string, division_name string, industry_category string"
)


def fetch_rows(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


@pytest.fixture(params=["odd_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_active_merchants_are_within_five_percent(spark, data):
    merchants_by_date = defaultdict(list)
    for date, merchant in fetch_rows(
        data, "SELECT activity_date, merchant_id FROM posted_transactions"
    ):
        if date is not None and merchant is not None:
            merchants_by_date[date].append(merchant)
    result = rows(payments.approx_active_merchants(spark, data))
    assert [(date, count) for date, count, _, _ in result] == sorted(
        (date, len(ids)) for date, ids in merchants_by_date.items()
    )
    for date, _, daily, trailing in result:
        trailing_ids = {
            merchant
            for lag in range(30)
            for merchant in merchants_by_date.get(date - dt.timedelta(days=lag), ())
        }
        assert (daily, trailing) == pytest.approx(
            (len(set(merchants_by_date[date])), len(trailing_ids)), rel=0.05, abs=2
        )


def assert_ranks_are_close(amounts, count, percentiles):
    assert count == len(amounts)
    for quantile, estimate in zip(
        estimates.PERCENTILES.values(), percentiles, strict=True
    ):
        low_rank = bisect.bisect_left(amounts, estimate)
        high_rank = bisect.bisect_right(amounts, estimate)
        assert (
            low_rank < high_rank
            and low_rank <= (quantile + 0.005) * count
            and high_rank >= (quantile - 0.005) * count
        )


def test_ticket_percentiles_are_observed_amounts_within_rank_tolerance(spark, data):
    query = f"""
        SELECT industry_category, {MONTH}, list_sort(list(gross_amount))
        FROM ({with_attributes()}) WHERE gross_amount > 0 GROUP BY ALL
    """
    groups = {
        (industry, month): amounts
        for industry, month, amounts in fetch_rows(data, query)
    }
    result = rows(payments.approx_ticket_percentiles(spark, data))
    assert len(result) == len(groups)
    for industry, month, count, *percentiles in result:
        assert_ranks_are_close(groups[industry, month], count, percentiles)


def test_ticket_percentiles_preserve_precision_when_group_exceeds_sketch_size(spark):
    amount = (
        (F.col("id").cast("decimal(18,0)") / 100 + 9 * 10**15)
        .cast("decimal(18,2)")
        .alias("gross_amount")
    )
    transactions_df = spark.range(200_000).select(
        amount,
        F.lit("m").alias("merchant_id"),
        F.lit(day("2024-01-01")).alias("activity_date"),
    )
    ((_, _, count, *percentiles),) = rows(
        estimates.ticket_percentiles(
            transactions_df, make_df(spark, EMPTY_MERCHANTS_SCHEMA, [])
        )
    )
    assert_ranks_are_close(
        [amount for (amount,) in rows(transactions_df, "gross_amount")],
        count,
        percentiles,
    )


def area_under_curve(scores, labels):
    positive = scores[labels][:, None]
    negative = scores[~labels][None, :]
    return ((positive > negative) + (positive == negative) / 2).mean()


@pytest.mark.parametrize(
    "as_of",
    ["2024-12-31", "2024-03-31"],
    ids=["quarter_used_for_tuning", "untouched_quarter"],
)
def test_churn_model_outperforms_mrr_drawdown_baseline(spark, large_data, as_of):
    query = f"""
        WITH months AS (
            SELECT customer_name, last_day(revenue_date) AS month, sum(mrr) AS mrr,
                   count(*) FILTER (WHERE churn_flag = 1) > 0 AS flagged
            FROM subscription_facts WHERE customer_name IS NOT NULL GROUP BY ALL
        ),
        customers AS (
            SELECT customer_name,
                   bool_or(flagged AND date_diff('month', DATE '{as_of}', month) BETWEEN 1 AND 3) AS churned,
                   max(mrr) FILTER (WHERE month = '{as_of}') AS latest,
                   max(mrr) FILTER (WHERE date_diff('month', month, DATE '{as_of}') BETWEEN 0 AND 5) AS peak
            FROM months GROUP BY ALL
        )
        SELECT customer_name, churned, 1 - latest / peak FROM customers WHERE latest > 0 ORDER BY customer_name
    """
    names, labels, baseline = map(np.array, zip(*fetch_rows(large_data, query)))
    facts_df = read_table(spark, large_data, "subscription_facts")
    predictions = rows(
        churn.churn_risk(facts_df, day(as_of)), "customer_name", "churn_probability"
    )
    assert [name for name, _ in predictions] == list(names)
    probabilities = np.array([probability for _, probability in predictions])
    assert area_under_curve(probabilities, labels) > area_under_curve(baseline, labels)
    assert 1 / 1.5 < probabilities.mean() / labels.mean() < 1.5


def test_models_run_after_session_collects_write_metrics(spark, data_root):
    materialize(WriteMetrics(rows=F.count("*"))(spark.range(1)))
    for model in (models.churn_risk_model, models.merchant_segments):
        assert rows(model(spark, f"{data_root}/sf0.001"))


def test_churn_model_has_no_label_leakage_and_handles_missing_history(spark, odd_data):
    facts_df = read_table(spark, odd_data, "subscription_facts")
    as_of = day("2024-12-31")
    altered_df = facts_df.withColumn(
        "churn_flag",
        F.when(F.col("revenue_date") > as_of, 1).otherwise(F.col("churn_flag")),
    )
    assert rows(churn.churn_risk(altered_df, as_of)) == rows(
        churn.churn_risk(facts_df, as_of)
    )
    new_customer_df = table(
        spark, "subscription_facts", [("A", None, None, "2024-12-31", 5, None)]
    )
    assert rows(churn.churn_risk(new_customer_df, as_of)) == [("A", 5, 0.5)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data):
    query = f"SELECT division_name, activity_date, count(*) FROM ({with_attributes()}) GROUP BY ALL"
    counts = {
        (division, date): count
        for division, date, count in fetch_rows(large_data, query)
    }
    result = rows(models.transaction_volume_forecast(spark, large_data))
    assert len(result) == 28 * len({division for division, _ in counts})
    assert all(
        actual == counts.get((division, date), 0)
        for division, date, _, actual in result
    )
    baseline_error = sum(
        abs(
            counts.get(
                (division, day("2024-11-24") + dt.timedelta((date.day - 1) % 7)), 0
            )
            - actual
        )
        for division, date, _, actual in result
    )
    assert (
        sum(abs(predicted - actual) for _, _, predicted, actual in result)
        < baseline_error
    )


def test_forecast_ignores_dates_outside_training_window(spark):
    def run_forecast(*dates):
        transactions_df = table(
            spark, "posted_transactions", [{"activity_date": date} for date in dates]
        )
        return rows(
            forecast.volume_forecast(
                transactions_df,
                make_df(spark, EMPTY_MERCHANTS_SCHEMA, []),
                day("2024-01-01"),
                day("2024-01-14"),
                7,
            ),
            "forecast_count",
        )

    mondays = ["2024-01-01", "2024-01-08"]
    expected = [(0.0,)] * 6 + [(1.0,)]
    assert (
        run_forecast(*mondays)
        == run_forecast(*mondays, "2023-12-31", "2024-01-15", None)
        == expected
    )
    assert run_forecast("2024-01-15") == []


def test_earliest_training_date_affects_forecast(spark):
    def run_forecast(*dates):
        transactions_df = table(
            spark, "posted_transactions", [{"activity_date": date} for date in dates]
        )
        merchants_df = make_df(spark, EMPTY_MERCHANTS_SCHEMA, [])
        return rows(
            forecast.volume_forecast(
                transactions_df, merchants_df, day("2023-07-01"), day("2024-11-30")
            )
        )

    recent_dates = ["2024-11-23", "2024-11-30"]
    assert run_forecast(*recent_dates) != run_forecast(
        *recent_dates, *["2023-07-01"] * 50
    )


def test_duration_model_outperforms_median_on_holdout_runs(spark, large_data):
    training_filter = "status = 'succeeded' AND row_count IS NOT NULL AND started_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'"
    ((median,),) = fetch_rows(
        large_data, f"SELECT median(duration_s) FROM load_runs WHERE {training_filter}"
    )
    result = rows(
        models.load_duration_model(spark, large_data),
        "duration_s",
        "expected_s",
        "is_slow",
    )
    model_error = statistics.mean(
        abs(actual - predicted) for actual, predicted, _ in result
    )
    assert model_error < 0.75 * statistics.mean(
        abs(actual - median) for actual, _, _ in result
    )
    assert all(
        is_slow == (actual > 3 * predicted) for actual, predicted, is_slow in result
    )


def test_duration_model_handles_outliers_and_unseen_areas(spark):
    training_runs = [
        (
            n,
            "old",
            "p",
            "2025-01-01",
            9999 if n % 10 == 0 else 20 + 2 * row_count,
            "succeeded",
            row_count,
        )
        for n, row_count in enumerate([10, 100, 1000] * 10)
    ]
    holdout_runs = [
        (100, "old", "p", "2025-04-01", 400, "succeeded", 50),
        (101, "new", "p", "2025-04-01", 9, "succeeded", -1),
    ]
    runs_df = table(spark, "load_runs", training_runs + holdout_runs)
    trained_df, untrained_df = (
        durations.expected_durations(runs_df, instant(date))
        for date in ("2025-03-01", "2020-01-01")
    )
    assert rows(trained_df, "expected_s", "is_slow") == [(20.0, False), (120.0, True)]
    assert set(rows(untrained_df, "expected_s", "is_slow")) == {(None, False)}


def best_kmeans_inertia(points, n_init=40):
    """Return the lowest k-means inertia (k=5) across `n_init` random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    (
                        points[labels == k].mean(axis=0)
                        if (labels == k).any()
                        else centroids[k]
                    )
                    for k in range(5)
                ]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_segment_inertia_is_close_to_reference_kmeans(spark, large_data):
    result = np.array(
        rows(
            models.merchant_segments(spark, large_data),
            "transaction_count",
            "avg_ticket",
            "refund_share",
            "segment",
        )
    )
    points = np.column_stack(
        [np.log(result[:, 0]), np.log1p(result[:, 1]), result[:, 2]]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), result[
        :, 3
    ].astype(int)
    assert set(labels) == set(range(5))
    distances = (
        (
            points[:, None]
            - np.array([points[labels == k].mean(axis=0) for k in range(5)])
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.15 * best_kmeans_inertia(points)


@pytest.mark.parametrize("tickets", [[], [5, 5], [1, 2, 4, 8, 16, 16]])
def test_small_input_produces_one_segment_per_distinct_profile(spark, tickets):
    transactions = [
        {"merchant_id": f"m{n}", "gross_amount": ticket}
        for n, ticket in enumerate(tickets)
        for _ in range(10)
    ]
    result = rows(
        segments.merchant_segments(
            table(spark, "posted_transactions", transactions), starts=2
        ),
        "segment",
    )
    assert len(result) == len(tickets) and len(set(result)) == len(set(tickets))
