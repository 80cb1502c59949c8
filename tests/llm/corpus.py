"""Helpers for building small test corpora. All text, names, numbers and credentials in these tests are synthetic."""

import random
import re

from tallylake.session import create_small_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SYLLABLES = "ba be bo da di do fa fe ka ki ko la le lu ma mi mo na ne no pa pi ra re ro sa so ta te tu".split()


def generate_text(seed, num_words):
    """Generate random pseudo-word text with few repeated n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts using their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return create_small_df(spark, pairs, "doc_id long, text string").repartition(
        num_partitions
    )


def make_corpus_df(spark, table_name, rows):
    return create_small_df(spark, rows, SCHEMAS[table_name])


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


# Covers nulls, blank text, a very long document, a very long word, duplicate ids and duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, generate_text("long", 120_000)),
    (9005, "x" * 700_000),
    (9006, "Ünï çödé 😀 текст"),
    (None, "no id"),
    (None, None),
    (9007, "same id"),
    (9007, "same id, other text"),
    (9008, "same row"),
    (9008, "same row"),
]
