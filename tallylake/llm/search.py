"""Exact top-k inner product search with term-at-a-time scoring.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task
builds an inverted index for one shard, accumulates the weighted postings of each query term into a
dense score array, and selects each query's top k with a partial sort. The per-shard results are then merged.
"""

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.words import run_start_mask, expand_group_indices
from tallylake.session import materialize

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_MAX_SCORES_PER_BATCH = 1 << 17
_NO_CANDIDATE = np.iinfo(np.int64).min
_OVERFLOW = np.iinfo(np.int64).max

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SAFE_SQUARED_NORM = 9.2e18


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` to a sparse row (`vec_id`, `terms`, `weights`) using floor(`scale` * x).

    Weights are integers stored as doubles, so every finite x has a weight. Vectors that are null or
    contain a null or non-finite component are dropped. Shorter vectors are treated as zero-padded.
    """

    def quantize_component(x: Column, index: Column) -> Column:
        scaled = x.cast("double") * scale
        weight = F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)
        return F.struct(index.cast("long").alias("term"), weight.alias("weight"))

    finite = embeddings.filter(F.forall("embedding", lambda x: F.abs(x) < math.inf))
    entries = F.filter(
        F.transform("embedding", quantize_component), lambda entry: entry["weight"] != 0
    )
    sparse = finite.select("vec_id", entries.alias("entries"))
    return sparse.select(
        "vec_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 16_384,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and equal-length arrays of distinct integer `terms` and integer-valued
    `weights`. A query never matches its own id, and ties are broken by the smaller id. Rows with a null
    id or array are dropped, and duplicate ids are resolved by keeping the row with the greatest arrays.
    Other columns are ignored, and the result is empty if either input is empty.

    Vectors may have any length and magnitude; very large ones are scored with arbitrary-precision
    integers. The job fails only if a score that would be returned overflows a long.
    """
    queries = materialize(_deduplicate_by_id(queries))
    candidates = materialize(_deduplicate_by_id(candidates))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    query_side = queries.withColumns(
        {"block": _hash_bucket(n_blocks), "shard": _explode_buckets(n_shards)}
    )
    candidate_side = candidates.withColumns(
        {"block": _explode_buckets(n_blocks), "shard": _hash_bucket(n_shards)}
    )
    # Set the partition count explicitly, since these tasks are small in bytes but compute-heavy.
    n_partitions = min(
        n_blocks * n_shards, 16 * queries.sparkSession.sparkContext.defaultParallelism
    )
    keys = ["block", "shard"]
    query_side, candidate_side = (
        df.repartition(n_partitions, *keys).groupBy(*keys)
        for df in (query_side, candidate_side)
    )
    hits = query_side.cogroup(candidate_side).applyInArrow(
        partial(_search_shard, k=k), "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    overflow_error = F.raise_error(
        F.format_string(
            "The score of %d and %d overflows a long.", "query_id", "vec_id"
        )
    )
    score = F.when(F.abs("score") == _OVERFLOW, overflow_error).otherwise(
        F.col("score")
    )
    return ranked.filter(F.col("rank") <= k).withColumn("score", score)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    vector = F.struct(F.col("terms").cast("array<long>").alias("terms"), "weights")
    non_null = vectors.dropna(subset=["vec_id", "terms", "weights"])
    deduplicated = non_null.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )
    return deduplicated.select("vec_id", "vector.*")


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _build_inverted_index(
    vectors: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its postings: the indices of the rows that contain it and their weights."""
    terms, weights = (
        pc.list_flatten(vectors[name]).fill_null(0).to_numpy()
        for name in ("terms", "weights")
    )
    weights = (
        np.array(list(map(int, weights)), object)
        if dtype is object
        else weights.astype(dtype)
    )
    row_idx, _ = expand_group_indices(pc.list_value_length(vectors["terms"]).to_numpy())
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(run_start_mask(terms[order]))
    return dict(
        zip(
            terms[order][starts].tolist(),
            zip(*(np.split(x[order], starts[1:]) for x in (row_idx, weights))),
        )
    )


def _split_by_magnitude(vectors: pa.Table) -> list[tuple[pa.Table, bool]]:
    """Split vectors by whether their scores could overflow a long. Returns non-empty (table, is_large) pairs."""
    row_idx, _ = expand_group_indices(
        pc.list_value_length(vectors["weights"]).to_numpy()
    )
    magnitudes = np.abs(
        pc.list_flatten(vectors["weights"]).fill_null(0).to_numpy().astype(float)
    ).clip(max=1e10)
    large_mask = (
        np.bincount(row_idx, magnitudes**2, len(vectors)) >= _MAX_SAFE_SQUARED_NORM
    )
    return [
        (vectors.filter(large_mask == is_large), is_large)
        for is_large in np.unique(large_mask)
    ]


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [_HITS_SCHEMA.empty_table()]
    splits = _split_by_magnitude(queries), _split_by_magnitude(
        candidates.sort_by("vec_id")
    )
    for (block, block_is_large), (shard, shard_is_large) in itertools.product(*splits):
        dtype = object if block_is_large or shard_is_large else np.int64
        candidate_ids = shard["vec_id"].to_numpy()
        postings = _build_inverted_index(shard, dtype)
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(candidate_ids))
        for start in range(0, len(block), batch_size):
            batch = block.slice(start, batch_size)
            scores = _accumulate_scores(
                batch, postings, len(candidate_ids), dtype
            ).clip(-_OVERFLOW, _OVERFLOW)
            hits.append(
                _select_top_k(
                    scores.astype(np.int64, copy=False),
                    batch["vec_id"].to_numpy(),
                    candidate_ids,
                    k,
                )
            )
    return pa.concat_tables(hits)


def _accumulate_scores(
    queries: pa.Table, postings: dict, size: int, dtype: type
) -> np.ndarray:
    """Score a batch of queries against all `size` candidates, returning one row per query."""
    scores = np.zeros((len(queries), size), dtype)
    for term, (query_idx, query_weights) in _build_inverted_index(
        queries, dtype
    ).items():
        if term not in postings:
            continue
        candidate_idx, candidate_weights = postings[term]
        if 8 * len(query_idx) * len(candidate_idx) < scores.size:
            scores[np.ix_(query_idx, candidate_idx)] += np.outer(
                query_weights, candidate_weights
            )
        else:
            # For frequent terms, a dense outer product is faster than fancy indexing.
            dense_queries = np.zeros(len(queries), dtype)
            dense_candidates = np.zeros(size, dtype)
            dense_queries[query_idx], dense_candidates[candidate_idx] = (
                query_weights,
                candidate_weights,
            )
            scores += np.outer(dense_queries, dense_candidates)
    return scores


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> pa.Table:
    scores[query_ids[:, None] == candidate_ids] = _NO_CANDIDATE
    kth = max(len(candidate_ids) - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    rows, cols = np.nonzero((scores >= thresholds) & (scores != _NO_CANDIDATE))
    order = np.lexsort((cols, -scores[rows, cols], rows))
    top_k = order[expand_group_indices(np.bincount(rows))[1] < k]
    return pa.table(
        [
            query_ids[rows[top_k]],
            candidate_ids[cols[top_k]],
            scores[rows[top_k], cols[top_k]],
        ],
        _HITS_SCHEMA,
    )
