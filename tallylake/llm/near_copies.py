"""Weight a bounded set of labelled examples so that each near-duplicate cluster has a total weight of one.

Texts are compared by MinHash signatures of their word trigrams. Unlike a SimHash distance threshold,
this also matches near-duplicates that differ in a few percent of their words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.tasks import map_slices
from tallylake.llm.words import (
    to_list_array,
    mix64,
    reduce_windows,
    split_words,
    full_window_starts,
)

SHINGLE_WORDS = 3
BANDS, BAND_SIZE = 16, 4
# Minimum fraction of matching signature values for near-duplicates; estimates trigram Jaccard similarity.
MIN_SIMILARITY = 0.6

_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64)
) | np.uint64(1)


def with_near_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add a `weight` of 1 / cluster size to rows with a unique `key`, a `text` and a `label`.

    A cluster is a connected component of near-duplicates with the same label. Texts shorter than a
    trigram are singletons. One signature per row is collected to the driver.
    """
    signature_table = (
        map_slices(
            examples,
            _compute_minhash_signatures,
            "key long, label int, signature array<long>",
        )
        .toArrow()
        .sort_by("key")
    )
    signatures = (
        signature_table["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, BANDS * BAND_SIZE)
    )
    cluster_ids = _cluster_signatures(signatures, signature_table["label"].to_numpy())
    weights = pa.table(
        {
            "key": signature_table["key"],
            "weight": 1 / np.bincount(cluster_ids)[cluster_ids],
        }
    )
    return examples.join(
        F.broadcast(
            examples.sparkSession.createDataFrame(weights, "key long, weight double")
        ),
        "key",
    )


def _compute_minhash_signatures(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"], at_punctuation=True)
    shingles = reduce_windows(words.hashes(), SHINGLE_WORDS)[
        full_window_starts(words, SHINGLE_WORDS)
    ]
    shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    has_shingles = shingle_counts > 0
    offsets = np.cumsum(shingle_counts) - shingle_counts
    signatures = np.outer(batch["key"].to_numpy().view(np.uint64), _MINHASH_MULTIPLIERS)
    for i, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        signatures[has_shingles, i] = np.minimum.reduceat(
            shingles * multiplier, offsets[has_shingles]
        )
    signature_array = to_list_array(
        signatures.view(np.int64).reshape(-1),
        np.full(len(batch), len(_MINHASH_MULTIPLIERS)),
    )
    return {"key": batch["key"], "label": batch["label"], "signature": signature_array}


def _cluster_signatures(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's cluster id (the cluster's lowest row index), using LSH banding and union-find.

    Within each band, a row is compared only with the first row in its bucket.
    """
    parents = list(range(len(labels)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    for band in np.split(signatures, BANDS, axis=1):
        _, first_rows, bucket_ids = np.unique(
            np.column_stack((labels, band)),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        candidates = first_rows[bucket_ids.reshape(-1)]
        is_similar = (signatures == signatures[candidates]).mean(
            axis=1
        ) >= MIN_SIMILARITY
        for row in np.flatnonzero(
            is_similar & (candidates != np.arange(len(candidates)))
        ).tolist():
            min_root, max_root = sorted(
                (find_root(row), find_root(int(candidates[row])))
            )
            parents[max_root] = min_root
    return np.array([find_root(row) for row in range(len(labels))], np.int64)
