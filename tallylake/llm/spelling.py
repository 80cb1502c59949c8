"""Group spelling variants at edit distance 1 and map each to its canonical form.

Every prefix of a word is a node in the vocabulary's trie, and every suffix is a node in the trie of
reversed words. Splitting a word in two, with or without skipping a letter, gives a pair of node ids.
Two words differ by a substitution if and only if they share a pair in which both skip a letter, and by
an insertion if only one skips. No hashing is involved, so matches need no verification.

Node ids for both tries are assigned per block of the sorted vocabulary. A node that spans blocks is a
prefix of a block boundary, and takes its id from the small trie of the boundaries.
"""

import bisect
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.words import to_list_array, run_start_mask, expand_group_indices
from tallylake.session import IterationCheckpointer, materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Cut types: split between two letters, skip a letter, or skip a letter that equals the next one.
# Deleting any letter in a run of equal letters gives the same word, so only the last counts as an insertion.
_SPLIT, _SKIP, _SKIP_IN_RUN = range(3)

# These limit the broadcast size. The choice of boundaries affects only block sizes, not the result.
_MOST_BLOCKS = 1 << 16
_BORDER_LETTERS = 64
_SAMPLES_PER_BLOCK = 16


class _BlockBoundaries(NamedTuple):
    """The sorted start keys of the blocks, beginning with the empty string, and the trie path of each key."""

    keys: list[str]
    paths: list[np.ndarray]


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin letters, lowercasing A-Z.

    Null or empty texts produce no words. Duplicate rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", _ascii_lower(F.col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each distinct `word` that meets `min_length` and `min_count`, with its count `n`."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    words: DataFrame, ratio: int = 10, block_letters: int = 1 << 19
) -> DataFrame:
    """Return each `word` and its count `n` with its `form`, `root`, `n_near` and `form_n`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near`
    is the neighbour count. `form` is the most frequent neighbour, with ties broken by code-point order,
    provided its count `form_n` is at least `ratio` times the word's. Otherwise both are null. `root` is
    the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null word or a null or non-positive count are dropped.
    Words may be empty or of any length, other columns are ignored, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so the ratio must be above 1."
        )
    counts = (
        words.filter(F.col("word").isNotNull() & (F.col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary = materialize(
        counts.orderBy("word").withColumn("word_no", F.monotonically_increasing_id())
    )
    neighbours = _aggregate_neighbours(build_trie_node_pairs(vocabulary, block_letters))
    has_form = F.col("near_n") >= ratio * F.col("n")
    with_forms = vocabulary.join(neighbours, "word_no", "left").select(
        *vocabulary.columns,
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_no")).alias("form_no"),
    )
    return _with_roots(materialize(with_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def build_trie_node_pairs(vocabulary: DataFrame, block_letters: int) -> DataFrame:
    """Return the `prefix` and `suffix` node ids for each `cut` of each word, pruning pairs known to be unique."""
    n_words, n_letters = vocabulary.agg(
        F.count("*"), F.sum(F.length("word") + 1)
    ).first()
    n_blocks = min(math.ceil((n_letters or 1) / block_letters), _MOST_BLOCKS)
    sample_modulus = max(1, math.ceil(n_words / (n_blocks * _SAMPLES_PER_BLOCK)))
    key_prefixes = [
        F.left(key, F.lit(_BORDER_LETTERS))
        for key in (F.reverse("word"), F.col("word"))
    ]
    sample = (
        vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(sample_modulus)) == 0)
        .select(*key_prefixes)
        .collect()
    )
    # Broadcast plain tuples, since a broadcast would pickle the class by name only.
    broadcast = vocabulary.sparkSession.sparkContext.broadcast
    suffix_bounds, prefix_bounds = (
        broadcast(
            tuple(_compute_block_boundaries([row[i] for row in sample], n_blocks))
        )
        for i in (0, 1)
    )
    suffix_schema = "word string, n long, word_no long, suffixes array<long>"
    pair_schema = "prefix long, suffix long, cut byte, word_no long, n long"
    with_suffixes = _apply_per_block(
        vocabulary,
        F.reverse("word"),
        suffix_bounds,
        _assign_suffix_node_ids,
        suffix_schema,
    )
    return _apply_per_block(
        with_suffixes, F.col("word"), prefix_bounds, _pair_block_nodes, pair_schema
    )


def _aggregate_neighbours(pairs: DataFrame) -> DataFrame:
    """Return each word's `n_near`, and the id and count of the most frequent word among it and its neighbours.

    A node pair is shared by at most one word per letter of the alphabet, plus one word that skips
    nothing. These words are counted rather than compared pairwise.
    """
    cut = F.col("cut")
    by_pair = Window.partitionBy("prefix", "suffix")
    n_shorter, n_longer, n_skips = (
        F.count_if(cond).over(by_pair)
        for cond in (cut == _SPLIT, cut == _SKIP, cut != _SPLIT)
    )
    n_near = (
        F.when(cut == _SPLIT, n_longer)
        .when(cut == _SKIP, n_skips - 1 + n_shorter)
        .otherwise(n_skips - 1)
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "word_no")).over(
        by_pair
    )
    matched = pairs.select(
        "word_no", n_near.alias("near"), most_frequent.alias("best")
    ).filter(F.col("near") > 0)
    best = F.min("best")
    return matched.groupBy("word_no").agg(
        F.sum("near").alias("n_near"),
        best["word_no"].alias("near_no"),
        (-best["rarity"]).alias("near_n"),
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """Add `form`, `form_n` and `root`. Roots are resolved by pointer jumping over only the words that are forms."""
    variants = words.filter(F.col("form_no").isNotNull())
    checkpointer = IterationCheckpointer()
    form_ids = variants.select(F.col("form_no").alias("word_no")).distinct()
    forms = checkpointer.store(
        words.join(form_ids, "word_no", "left_semi").selectExpr(
            "word_no AS form_no",
            "word AS form",
            "n AS form_n",
            "word AS root",
            "form_no AS onward",
        )
    )
    while not (unresolved := forms.filter(F.col("onward").isNotNull())).isEmpty():
        parents = forms.selectExpr("form_no AS via", "root", "onward")
        advanced = (
            unresolved.drop("root")
            .withColumnRenamed("onward", "via")
            .join(parents, "via")
            .drop("via")
        )
        forms = checkpointer.store(
            forms.filter(F.col("onward").isNull()).unionByName(advanced)
        )
    root_words = words.filter(F.col("form_no").isNull()).withColumn(
        "root", F.col("word")
    )
    return variants.join(forms, "form_no").unionByName(
        root_words, allowMissingColumns=True
    )


def _ascii_lower(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def _compute_block_boundaries(sample: list[str], n_blocks: int) -> _BlockBoundaries:
    keys = sorted(
        {"", *sorted(sample)[:: max(1, math.ceil(len(sample) / n_blocks))][1:]}
    )
    nodes, lengths, _ = _build_trie(keys)
    return _BlockBoundaries(keys, np.split(nodes, np.cumsum(lengths + 1)[:-1]))


def _apply_per_block(
    words: DataFrame, key: Column, boundaries: Broadcast, func: Callable, schema: str
) -> DataFrame:
    """Range-partition the words by `key` at the given boundaries and apply `func` to each block."""

    def assign_block_ids(keys: pa.Array) -> pa.Array:
        start_keys = _BlockBoundaries(*boundaries.value).keys
        return pa.array(
            [bisect.bisect(start_keys, key) - 1 for key in keys.to_pylist()], pa.int32()
        )

    def process_block(block: pa.Table) -> pa.Table:
        return func(block, _BlockBoundaries(*boundaries.value))

    with_block = words.withColumn("block", F.arrow_udf(assign_block_ids, "int")(key))
    n_blocks = len(_BlockBoundaries(*boundaries.value).keys)
    return (
        with_block.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def _build_trie(keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie from sorted keys. Returns their concatenated node paths, their lengths, and each node's letter."""
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))
    letters = np.frombuffer("\0".join(["", *keys]).encode("utf-32-le"), np.uint32)
    key_idx, depth = expand_group_indices(lengths + 1)
    prev_length = np.append(-1, lengths[:-1])[key_idx]
    is_mismatch = (depth > prev_length) | (
        letters != letters[np.arange(len(key_idx)) - prev_length - 1]
    )
    mismatch_counts = np.cumsum(is_mismatch)
    is_new = mismatch_counts > (mismatch_counts - is_mismatch)[depth == 0][key_idx]
    # Assign ids in level order, so a node that isn't new reuses the previous key's id at that depth.
    level_order = np.argsort(depth, kind="stable")
    nodes = np.empty(len(key_idx), np.int64)
    nodes[level_order] = np.cumsum(is_new[level_order]) - 1
    return nodes, lengths, letters


def _build_block_trie(
    keys: list[str], block: int, boundaries: _BlockBoundaries
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `_build_trie` on a block with global node ids: negative on boundary paths, 0 for single-word nodes."""
    lower_bound = boundaries.keys[block]
    upper_bounds = boundaries.keys[block + 1 : block + 2]
    nodes, lengths, letters = _build_trie([lower_bound, *keys, *upper_bounds])
    node_counts = np.bincount(nodes)
    global_ids = np.where(
        node_counts > 1, ((block + 1) << 40) + np.arange(len(node_counts)), 0
    )
    interior = slice(
        len(lower_bound) + 1, len(nodes) - sum(len(key) + 1 for key in upper_bounds)
    )
    for path, boundary_ids in zip(
        (nodes[: interior.start], nodes[interior.stop :]),
        boundaries.paths[block : block + 2],
    ):
        global_ids[path] = -1 - boundary_ids
    return global_ids[nodes[interior]], lengths[1 : len(keys) + 1], letters[interior]


def _assign_suffix_node_ids(block: pa.Table, boundaries: _BlockBoundaries) -> pa.Table:
    block = block.append_column("key", pc.utf8_reverse(block["word"])).sort_by("key")
    nodes, lengths, _ = _build_block_trie(
        block["key"].to_pylist(), block["block"][0].as_py(), boundaries
    )
    return block.select(["word", "n", "word_no"]).append_column(
        "suffixes", to_list_array(nodes, lengths + 1)
    )


def _pair_block_nodes(block: pa.Table, boundaries: _BlockBoundaries) -> pa.Table:
    block = block.sort_by("word")
    prefixes, lengths, letters = _build_block_trie(
        block["word"].to_pylist(), block["block"][0].as_py(), boundaries
    )
    suffixes = pc.list_flatten(block["suffixes"]).to_numpy()
    word_idx, depth = expand_group_indices(lengths + 1)
    suffix_len = lengths[word_idx] - depth
    splits = np.flatnonzero(prefixes)
    skips = splits[suffix_len[splits] > 0]
    in_run = (suffix_len[skips] > 1) & (
        letters[skips + 1] == letters.take(skips + 2, mode="clip")
    )
    cut_idx = np.concatenate((splits, skips))
    cut_type = np.concatenate(
        (np.full(len(splits), _SPLIT), np.where(in_run, _SKIP_IN_RUN, _SKIP))
    ).astype(np.int8)
    prefix = prefixes[cut_idx]
    suffix = suffixes[
        cut_idx - depth[cut_idx] + suffix_len[cut_idx] - (cut_type != _SPLIT)
    ]
    # All words with a non-boundary prefix are in this block, so such a pair is globally unique if it is unique here.
    shared_idx = np.flatnonzero(suffix)
    order = shared_idx[np.lexsort((suffix[shared_idx], prefix[shared_idx]))]
    is_group_start = run_start_mask(prefix[order], suffix[order])
    keep_idx = order[
        (prefix[order] < 0) | ~(is_group_start & np.roll(is_group_start, -1))
    ]
    word_cols = {
        name: block[name].take(word_idx[cut_idx[keep_idx]]) for name in ("word_no", "n")
    }
    return pa.table(
        {
            "prefix": prefix[keep_idx],
            "suffix": suffix[keep_idx],
            "cut": cut_type[keep_idx],
            **word_cols,
        }
    )
