"""Queries that run each corpus operator on its full input table, given a SparkSession and a data directory."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import (
    chat,
    contamination,
    language_model,
    mixing,
    quality,
    repeats,
    search,
    simhash,
    surrogates,
    toxicity,
    warc,
)
from tallylake.llm.labels import in_fold
from tallylake.llm.tables import read_corpus_table
from tallylake.sources.tables import AS_OF

SURROGATE_KEY_SETTING = "spark.tallylake.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public: set a secret key before publishing a corpus."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so anyone can trace the surrogates back.",
            stacklevel=2,
        )
    return key or "tallylake"


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report what was removed."""
    return repeats.remove_repeated_passages(_read_documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on 80% of the documents."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(5, 1)
    scores = language_model.score_texts(
        docs, language_model.train_language_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    return surrogates.replace_personal_data(
        _read_documents(spark, sf_dir), surrogate_key(spark)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching benchmark items."""
    leaks = contamination.find_leaks(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), "leaks"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(3, 1)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by quantized inner product, excluding self-matches."""
    vectors = search.quantize(read_corpus_table(spark, sf_dir, "embeddings"))
    return search.search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words taken from each document in a mix with source weights 1, 2 and 3 assigned round-robin."""
    plan_df = mixing.plan_mix(read_corpus_table(spark, sf_dir, "documents"))
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.size("slots").alias("uses"),
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each conversation into one training example per participant, with a loss mask."""
    return chat.rotate_perspectives(read_corpus_table(spark, sf_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's word-trigram SimHash and group fingerprints linked by a Hamming distance of at most 2."""
    return simhash.find_near_duplicate_groups(
        _read_documents(spark, sf_dir), shingle_words=3, radius=2
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives with payload deduplication."""
    return warc.archive_pages(
        read_corpus_table(spark, sf_dir, "pages"), f"{AS_OF:%Y-%m-%dT%H:%M:%SZ}"
    )
