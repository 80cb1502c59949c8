"""Merchant segments for pricing reviews: k-means on volume, ticket size and refund share."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import ratio_or_null
from tallylake.operators.versions import drop_null_keys
from tallylake.session import materialize, run_concurrently

MIN_TRANSACTIONS = 10


def merchant_segments(
    transactions: DataFrame, num_segments: int = 5, starts: int = 8
) -> DataFrame:
    """Return the profile and `segment` of each merchant with at least `MIN_TRANSACTIONS` non-null gross amounts.

    K-means only finds a local optimum, so it is run with `starts` different seeds and the lowest-cost
    model is kept. Segments are numbered in ascending order of volume.
    """
    gross, count = F.col("gross_amount"), F.count("*")
    profiles = materialize(
        drop_null_keys(transactions, ["merchant_id", "gross_amount"])
        .groupBy("merchant_id")
        .agg(
            count.alias("transaction_count"),
            ratio_or_null(F.sum(F.abs(gross)), count).alias("avg_ticket"),
            ratio_or_null(F.count_if(gross < 0), count).alias("refund_share"),
        )
        .filter(F.col("transaction_count") >= MIN_TRANSACTIONS)
    )
    features = [
        F.log("transaction_count"),
        F.log1p("avg_ticket"),
        F.col("refund_share"),
    ]
    stat_exprs = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    stats = profiles.select(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in stats):
        return profiles.withColumn("segment", F.lit(0))
    standardized = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    training = profiles.withColumn("features", array_to_vector(F.array(*standardized)))
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit, training)
        for seed in range(starts)
    ]
    best_model = min(
        run_concurrently(transactions.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(training).select(
        *profiles.columns, F.get(segment_ids, "prediction").alias("segment")
    )
