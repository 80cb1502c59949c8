"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.session import materialize


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold_index`. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == fold_index,
        F.lit(False),
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the `text` and binary `label` of at most `max_examples` labelled ids, sampled by id hash.

    Null ids, null labels and ids with no matching document are dropped. Texts are deduplicated,
    and conflicting labels for the same id or text resolve to 1.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max((F.col(label_col).cast("int") != 0).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a binary `predicted` column that is 1 where `score` is at least 0.5."""
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
