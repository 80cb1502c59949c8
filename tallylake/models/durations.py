"""Estimate load duration per area with a linear model: startup time plus a time per row.

The model is fitted to the median durations of similarly sized runs, which makes it robust to the
outliers it is meant to flag.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_skewed

SLOW_FACTOR = 3


def expected_durations(
    runs: DataFrame, trained_before: dt.datetime, prior_weight: float = 10
) -> DataFrame:
    """Return `expected_s` and `is_slow` for each successful run started at or after `trained_before`.

    Each area's estimate is shrunk towards the global model, which is weighted as `prior_weight` of the area's runs.
    """
    valid_runs = runs.filter(
        (F.col("status") == "succeeded")
        & F.col("duration_s").isNotNull()
        & F.col("row_count").isNotNull()
    )
    runs_with_size = valid_runs.withColumn(
        "size", F.greatest("row_count", F.lit(0)).cast("double")
    )
    training = runs_with_size.filter(F.col("started_at") < trained_before)
    runs_to_score = join_skewed(
        runs_with_size.filter(F.col("started_at") >= trained_before),
        _fit_duration_model(training, ["area"]),
        ["area"],
    )
    area_estimate, global_estimate = (
        coefs["start_s"] + coefs["per_row_s"] * F.col("size")
        for coefs in (F.col("line"), F.col("common"))
    )
    area_weight = F.try_divide("runs", F.col("runs") + prior_weight)
    estimate = global_estimate + F.coalesce(
        area_weight * (area_estimate - global_estimate), F.lit(0.0)
    )
    expected = F.when(estimate < 0, 0.0).otherwise(F.round(estimate, 3))
    return runs_to_score.withColumn(
        "common", _fit_duration_model(training, []).select("line").scalar()
    ).select(
        "run_id",
        "area",
        "row_count",
        "duration_s",
        expected.alias("expected_s"),
        F.coalesce(F.col("duration_s") > expected * SLOW_FACTOR, F.lit(False)).alias(
            "is_slow"
        ),
    )


def _fit_duration_model(training: DataFrame, group_cols: list[str]) -> DataFrame:
    """Fit weighted least squares to the medians of log-scale size buckets, two buckets per doubling.

    The spread of durations is proportional to their magnitude, so each bucket is weighted by its run
    count divided by its squared median duration.
    """
    buckets = training.groupBy(*group_cols, F.floor(F.log2(F.col("size") + 1) * 2)).agg(
        F.count("*").alias("runs"),
        F.percentile_approx("size", 0.5).alias("x"),
        F.percentile_approx("duration_s", 0.5).cast("double").alias("y"),
    )
    x, y = F.col("x"), F.col("y")
    weight = F.col("runs") / (y * y + 1)
    mean_x, mean_y, mean_xx, mean_xy = (
        F.sum(weight * term) / F.sum(weight) for term in (x, y, x * x, x * y)
    )
    slope = F.when(
        F.max(x) > F.min(x),
        F.try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x),
    )
    per_row_s = F.greatest(slope, F.lit(0.0))
    coefs = F.struct(
        (mean_y - per_row_s * mean_x).alias("start_s"), per_row_s.alias("per_row_s")
    )
    return buckets.groupBy(*group_cols).agg(
        F.sum("runs").alias("runs"), coefs.alias("line")
    )
