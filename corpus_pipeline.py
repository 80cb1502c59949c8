"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, pseudonymize PII, then mix.

Every stage takes the Spark session, the previous stage's output and the data directory.
Null or duplicate ids, null or empty texts, and extra columns are handled as documented by each
stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import contamination, mixing, simhash, surrogates, toxicity
from tallylake.llm.queries import surrogate_key
from tallylake.llm.tables import read_corpus_table
from tallylake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all that score as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Texts without words form one cluster, as do duplicate rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return contamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` to match. No rows are dropped."""
    packed_df = docs.select(
        "text", F.struct(*docs).withField("text", F.lit("")).alias("original")
    )
    pseudonymized_df = surrogates.replace_personal_data(packed_df, surrogate_key(spark))
    updated_record = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        updated_record = updated_record.withField("n_chars", length)
    return pseudonymized_df.select(updated_record.alias("original")).select(
        "original.*"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a whole document in the training mix. Texts without words are dropped.

    The output columns `epoch` and `position` overwrite any input columns with the same names.
    """
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
