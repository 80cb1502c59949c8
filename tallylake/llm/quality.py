"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is a TF-IDF vector of two kinds of hashed terms: words and word forms (case, length, trailing
punctuation, and whether the word starts a repeated trigram). Document frequencies and the top singular
vectors are computed over the whole corpus. Every document is compared with every labelled example.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallylake.llm.labels import sample_labelled_examples, with_prediction
from tallylake.llm.tasks import (
    map_slices,
    sum_over_tasks,
    make_text_udf,
    with_struct_fields,
)
from tallylake.llm.words import (
    combine,
    to_list_array,
    reduce_windows,
    split_words,
    full_window_starts,
)

WORD_TERMS, FORM_TERMS = 512, 512
TERMS = WORD_TERMS + FORM_TERMS

# Fraction of a vector's squared norm allocated to word terms, before IDF weighting.
WORD_SHARE = 0.25

_PRODUCTS_AT_ONCE = 1 << 21
_PRIOR_VOTE = 1e-3

# Map lowercase letters, uppercase letters and digits to one character each; other ASCII is unchanged.
_CHARACTER_FORMS = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN quality model. `space` holds the term projection matrix, the examples' unit vectors and their labels."""

    space: Broadcast
    neighbours: int
    sharpness: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> QualityModel:
    """Fit the LSA projection on all texts and embed up to `max_examples` documents that have a `quality` label.

    Each of a document's nearest `neighbours` is weighted by its cosine similarity raised to the power `sharpness`.
    """
    stats = sum_over_tasks(
        docs.select("text"),
        _compute_term_statistics,
        TERMS * TERMS + TERMS + 1,
        np.float32,
    ).astype(float)
    gram = stats[: TERMS * TERMS].reshape(TERMS, TERMS)
    doc_freqs = stats[TERMS * TERMS : -1]
    num_docs = stats[-1]
    idf = 1 + np.log((1 + num_docs) / (1 + doc_freqs))
    _, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf))
    projection = (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)

    def embed_batch(batch: pa.RecordBatch) -> dict:
        vectors = project_to_latent_space(batch["text"], projection)
        return {
            "label": batch["label"],
            "vector": to_list_array(
                vectors.reshape(-1), np.full(len(batch), dimensions)
            ),
        }

    examples = sample_labelled_examples(docs, labels, "quality", max_examples)
    embeddings = map_slices(
        examples, embed_batch, "label int, vector array<float>"
    ).toArrow()
    vectors = (
        embeddings["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    space = (projection, vectors, embeddings["label"].to_numpy().astype(np.float32))
    return QualityModel(
        docs.sparkSession.sparkContext.broadcast(space), neighbours, sharpness
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the similarity-weighted fraction of positive neighbours) and `predicted`, using only the full `text`.

    Examples tied with the k-th neighbour are included. Null or empty text has no neighbours and gets
    the examples' smoothed positive rate, or 0.5 if there are no examples. Ids may be null or duplicated.
    """

    def score_batch(texts: pa.Array) -> dict:
        projection, examples, labels = model.space.value
        return {
            "score": predict_knn(
                project_to_latent_space(texts, projection),
                examples,
                labels,
                model.neighbours,
                model.sharpness,
            )
        }

    return with_prediction(
        with_struct_fields(docs, make_text_udf(score_batch, "score double")("text"))
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of the square roots of normalized term frequencies."""
    words = split_words(texts)
    hashes, doc_idx = words.hashes(), words.owners()
    trigram_starts = full_window_starts(words, 3)
    trigram_keys = combine(
        reduce_windows(hashes, 3)[trigram_starts],
        doc_idx[trigram_starts].astype(np.uint64),
    )
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[trigram_starts] = 1
    is_repeat[trigram_starts[np.unique(trigram_keys, return_index=True)[1]]] = 0
    forms = (
        np.minimum((words.ends - words.starts) // 4, 3).astype(np.uint64)
        << np.uint64(1)
        | is_repeat
    )
    for offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        forms = forms << np.uint64(8) | _CHARACTER_FORMS[words.raw[offsets]]

    def compute_tf(terms: np.ndarray, num_buckets: int, weight: float) -> np.ndarray:
        counts = np.bincount(
            doc_idx * num_buckets + (terms % num_buckets).view(np.int64),
            minlength=len(texts) * num_buckets,
        )
        return counts.reshape(-1, num_buckets) * (
            weight / np.maximum(words.counts, 1)[:, None]
        )

    tf_blocks = compute_tf(hashes, WORD_TERMS, WORD_SHARE), compute_tf(
        combine(forms, forms), FORM_TERMS, 1 - WORD_SHARE
    )
    return np.sqrt(np.hstack(tf_blocks), dtype=np.float32)


def _compute_term_statistics(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the term Gram matrix, document frequencies and document count as one flat array."""
    gram = np.zeros((TERMS, TERMS))
    doc_freqs = np.zeros(TERMS)
    num_docs = 0
    for batch in batches:
        weights = _term_weights(batch["text"])
        gram += weights.T @ weights
        doc_freqs += np.count_nonzero(weights, axis=0)
        num_docs += len(batch)
    return np.concatenate((gram.reshape(-1), doc_freqs, [num_docs]))


def project_to_latent_space(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return L2-normalized vectors in the latent space. Texts with no words map to the zero vector."""
    vectors = _term_weights(texts) @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def predict_knn(
    vectors: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    sharpness: float,
) -> np.ndarray:
    """Return the weighted mean label of each vector's nearest examples, computing exact cosine similarity in blocks."""
    votes, weights = np.zeros((2, len(vectors)))
    kth = max(len(labels) - neighbours, 0)
    block_size = max(1, _PRODUCTS_AT_ONCE // max(len(labels), 1))
    for start in range(0, len(vectors) if len(labels) else 0, block_size):
        similarities = vectors[start : start + block_size] @ examples.T
        threshold = np.partition(similarities, kth, axis=1)[:, kth, None].clip(min=1e-6)
        row_idx, example_idx = np.nonzero(similarities >= threshold)
        weight = similarities[row_idx, example_idx].astype(float) ** sharpness
        np.add.at(votes, start + row_idx, weight * labels[example_idx])
        np.add.at(weights, start + row_idx, weight)
    prior = (float(labels.sum()) + 0.5) / (len(labels) + 1)
    return (votes + _PRIOR_VOTE * prior) / (weights + _PRIOR_VOTE)
