"""Predict which paying customers billing will flag as churned within the next quarter.

Each historical customer-month is a training example, labelled by the churn flags of the following
three months. Features are binned because churn follows a steady decline far more often than a single
sharp drop, which a linear term can't capture. Identical examples are aggregated into weighted rows
before fitting, so the size of the training set doesn't depend on the number of customers.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index
from tallylake.functions.money import coalesce_zero, ratio_or_null, total
from tallylake.operators.versions import drop_null_keys
from tallylake.revenue.measures import CUSTOMER_COLUMN
from tallylake.session import materialize

HORIZON_MONTHS = 3

# Customers add subscription lines over time, so old examples overstate the risk of having several.
# Sample weights therefore halve for every six months of age, up to four times.
HALF_LIFE_MONTHS = 6
_MAX_HALF_LIVES = 4

# Number of bins per feature.
_FEATURE_BIN_COUNTS = {
    "fall_from_peak": 8,
    "fall_last_month": 8,
    "falling_months": 3,
    "open_lines": 5,
    "recent_flags": 4,
}


def churn_risk(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Return `current_mrr` and `churn_probability` for each customer paying in the month of `as_of`.

    Rows dated after `as_of` are excluded from both training and features.
    """
    current_month = as_of.year * 12 + as_of.month - 1
    examples = materialize(
        _build_examples(facts.filter(F.col("revenue_date") <= as_of))
    )
    age = current_month - HORIZON_MONTHS - F.col("month")
    weight = F.pow(2, -F.least(F.floor(age / HALF_LIFE_MONTHS), F.lit(_MAX_HALF_LIVES)))
    weighted_examples = (
        examples.filter(age >= 0)
        .groupBy(*_FEATURE_BIN_COUNTS, "label")
        .agg(F.sum(weight).alias("weight"))
    )
    # Add one pseudo-observation per class so the fit is well defined even if a class is missing from the history.
    prior = facts.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(0.5).alias("weight")
    )
    training = _with_features(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.005, maxIter=30, tol=1e-5
    ).fit(training)
    # Score with column expressions: the model references its SparkSession, which can't be serialized
    # for tasks once an Observation has been used on a write in that session.
    logit = sum(
        indicator * float(coef)
        for indicator, coef in zip(_one_hot_columns(), model.coefficients.toArray())
    )
    probability = F.round(1 / (1 + F.exp(-logit - model.intercept)), 6).alias(
        "churn_probability"
    )
    return examples.filter(F.col("month") == current_month).select(
        CUSTOMER_COLUMN, F.col("mrr").alias("current_mrr"), probability
    )


def _build_examples(facts: DataFrame) -> DataFrame:
    """Return one row per customer and paying month, with its binned features and `label`."""
    is_churned = F.col("churn_flag").eqNullSafe(1)
    customer_months = (
        drop_null_keys(facts, [CUSTOMER_COLUMN])
        .groupBy(CUSTOMER_COLUMN, month_index("revenue_date").alias("month"))
        .agg(
            coalesce_zero(total("mrr")).alias("mrr"),
            F.count_if(~is_churned).alias("lines"),
            F.max(is_churned.cast("int")).alias("flag"),
        )
    )
    window = Window.partitionBy(CUSTOMER_COLUMN).orderBy("month")
    mrr = F.col("mrr")
    peak_mrr, mrr_lag1, mrr_lag2 = (
        F.max(mrr).over(window.rangeBetween(*frame))
        for frame in ((-5, 0), (-1, -1), (-2, -2))
    )
    features = {
        "fall_from_peak": _decline_bin(mrr, peak_mrr),
        "fall_last_month": _decline_bin(mrr, mrr_lag1),
        "falling_months": F.when(
            mrr < mrr_lag1, F.when(mrr_lag1 < mrr_lag2, 2).otherwise(1)
        ).otherwise(0),
        "open_lines": F.col("lines"),
        "recent_flags": F.sum("flag").over(window.rangeBetween(-11, 0)),
    }
    label = F.coalesce(
        F.max("flag").over(window.rangeBetween(1, HORIZON_MONTHS)), F.lit(0)
    )
    capped_features = [
        F.least(feature, F.lit(_FEATURE_BIN_COUNTS[name] - 1)).alias(name)
        for name, feature in features.items()
    ]
    return customer_months.select(
        CUSTOMER_COLUMN, "month", "mrr", *capped_features, label.alias("label")
    ).filter(mrr > 0)


def _decline_bin(value: Column, baseline: Column) -> Column:
    """Bin the decline from `baseline` to `value`: 0 for no decline, 1 for up to 10%, 2 for up to 20%, and so on."""
    return F.greatest(F.ceil(ratio_or_null(baseline - value, baseline) * 10), F.lit(0))


def _one_hot_columns() -> list[Column]:
    return [
        F.col(name).eqNullSafe(bin_idx).cast("double")
        for name, num_bins in _FEATURE_BIN_COUNTS.items()
        for bin_idx in range(num_bins)
    ]


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(F.array(*_one_hot_columns()))
    )
