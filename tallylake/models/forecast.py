"""Forecast daily transaction counts per division, several weeks ahead.

The model is multiplicative: division level times exponential trend times day-of-week seasonality.
Trend and seasonality are pooled across all divisions, which keeps small divisions stable.
All training days are used, with weights that decay exponentially with age.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.payments.analysis import daily_division_totals
from tallylake.session import materialize


def volume_forecast(
    transactions: DataFrame,
    merchants: DataFrame,
    train_start: dt.date,
    train_end: dt.date,
    horizon_days: int = 28,
    pattern_half_life_days: float = 365,
    level_half_life_days: float = 42,
) -> DataFrame:
    """Train on `train_start` through `train_end`, and forecast the following `horizon_days` days.

    Each forecast row includes `actual_count`, for comparison on days that have already passed.
    """
    daily_counts = daily_division_totals(
        transactions,
        merchants,
        train_start,
        train_end + dt.timedelta(days=horizon_days),
    )
    age = F.col("age")
    count = F.col("transaction_count")
    history = materialize(
        daily_counts.drop("settlement_total").withColumn(
            "age", F.datediff(F.lit(train_end), "activity_date")
        )
    )
    training = history.filter(age >= 0)

    def decay_weight(half_life_days: float) -> Column:
        return F.when(age >= 0, F.pow(0.5, age / half_life_days))

    daily = training.groupBy("age").agg(F.sum(count).alias("rows"))
    weekly = daily.groupBy(F.floor(age / 7)).agg(
        F.sum(decay_weight(pattern_half_life_days)).alias("weight"),
        F.avg(age).alias("x"),
        F.log(F.avg("rows") + 0.1).alias("y"),
    )
    x, y, w = F.col("x"), F.col("y"), F.col("weight")
    mean_x, mean_y, mean_xx, mean_xy = (
        F.sum(term * w) / F.sum(w) for term in (x, y, x * x, x * y)
    )
    # The ridge term added to the variance shrinks the slope towards zero when the history is very short.
    slope = (
        weekly.select(
            (mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x + 7**2)
        ).first()[0]
        or 0.0
    )
    trend = F.exp(age * slope)

    weekday = F.dayofweek("activity_date")
    pattern_weight = decay_weight(pattern_half_life_days)
    level_weight = decay_weight(level_half_life_days)
    weekday_factors = dict(
        training.groupBy(weekday)
        .agg(F.sum(pattern_weight * count) / F.sum(pattern_weight * trend))
        .collect()
    )
    seasonal_trend = trend * F.get(
        F.lit([weekday_factors.get(day, 0.0) for day in range(1, 8)]), weekday - 1
    )

    division_window = Window.partitionBy("division_name")
    level = F.try_divide(
        F.sum(level_weight * count).over(division_window),
        F.sum(level_weight * seasonal_trend).over(division_window),
    )
    fitted = history.withColumns(
        {
            "level": level,
            "trained_on": F.sum(F.when(age >= 0, count)).over(division_window),
        }
    )
    return fitted.filter((age < 0) & (F.col("trained_on") > 0)).select(
        "division_name",
        F.col("activity_date").alias("forecast_date"),
        F.round(F.coalesce("level", F.lit(0.0)) * seasonal_trend, 4).alias(
            "forecast_count"
        ),
        count.alias("actual_count"),
    )
