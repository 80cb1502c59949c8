"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap checks.

Terms are word trigrams, ignoring case and punctuation. An item shorter than a trigram is a single
term, and in scripts written without spaces each character is a word. Items are indexed in chunks of
at most `CHUNK_WORDS` words. Documents are queried with sliding-window passages of twice that length
and 50% overlap, so every copied chunk is fully contained in some passage. A chunk's BM25 weights are
normalized by its self-score, so one threshold works for both short and long items. A question or
answer long enough to count as a leak by itself is also indexed separately, so the rest of the item
can't dilute its score.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm import wand
from tallylake.llm.tasks import map_slices, make_text_udf
from tallylake.llm.words import (
    WordSpans,
    range_coverage_mask,
    reduce_windows,
    run_start_mask,
    split_words,
    expand_group_indices,
    full_window_starts,
)
from tallylake.operators.joins import join_skewed
from tallylake.session import materialize

NGRAM_WORDS = 3
CHUNK_WORDS = 64
K1, B = 1.2, 0.75

# Non-ASCII spaces and punctuation: Latin-1, the General Punctuation block, and CJK.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}\x{3008}-\x{3011}！（），．：；？]"
)
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_LEAKS_SCHEMA = "array<struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    A chunk is retrieved when the passage reaches the fraction `bm25` of the chunk's self-score. The
    match is a leak if the question and answer overlaps both reach `both`, or if either part has at
    least `alone_words` words and its overlap reaches `alone`.
    """

    bm25: float = 0.25
    both: float = 0.6
    alone: float = 0.8
    alone_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of matched items, each with its best score and overlaps.

    `benchmark` has an `item_id` and either `question` and `answer` columns, or a `text` column that is
    split in half to form them. Overlap is the fraction of words covered by trigrams that also occur
    in the document near the retrieved passage. The index is broadcast in shards of about `shard_words`
    words, with one pass over the documents per shard.

    Null text is treated as empty; empty documents and items without words never match. An item of one
    or two words matches wherever it appears in full, so exclude any that are common phrases. Items are
    deduplicated, and a null item id is reported as null. Document ids may be null or duplicated, and
    text may be any length. Empty input produces empty output, and an empty benchmark flags nothing.
    """
    items = map_slices(
        _normalize_benchmark(benchmark),
        _extract_item_terms,
        "item_id long, question_words int, width int, terms array<long>",
    )
    items = materialize(
        items.filter(F.size("terms") > 0).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    postings = materialize(_build_postings(items, thresholds.alone_words))
    shard_filters = [
        (F.col("width") == width)
        & (
            F.pmod(F.xxhash64("item"), F.lit(math.ceil(term_count / shard_words)))
            == shard
        )
        for width, term_count in items.groupBy("width")
        .agg(F.sum(F.size("terms")))
        .collect()
        for shard in range(math.ceil(term_count / shard_words))
    ]
    results = docs.select(
        "text",
        F.struct(*docs).alias("row"),
        F.array().cast(_LEAKS_SCHEMA).alias("leaks"),
    )
    for shard_filter in shard_filters:
        index = _broadcast_index(
            items.filter(shard_filter), postings.filter(shard_filter)
        )
        if index is not None:
            search_udf = make_text_udf(
                partial(_search_shard, shard=index, thresholds=thresholds),
                f"leaks {_LEAKS_SCHEMA}",
            )
            results = results.withColumn(
                "leaks", F.concat("leaks", search_udf("text")["leaks"])
            )
            if shard_filter is not shard_filters[-1]:
                results = materialize(results)
                index.destroy()
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("contaminated", "leaks")
    ]
    return results.select(
        *passthrough_columns,
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_sort("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return the documents that leak no benchmark item, with their original columns."""
    flagged = find_leaks(
        docs.select("text", F.struct(*docs).alias("original")), benchmark, thresholds
    )
    return flagged.filter(~F.col("contaminated")).select("original.*")


def _normalize_benchmark(benchmark: DataFrame) -> DataFrame:
    if {"question", "answer"} <= set(benchmark.columns):
        text = F.concat_ws(" ", "question", "answer")
        question = F.coalesce("question", F.lit(""))
    else:
        text = F.col("text")
        question = F.lit(None).cast("string")
    return benchmark.select(
        F.col("item_id").cast("long"), text.alias("text"), question.alias("question")
    ).distinct()


def _tokenize(texts: pa.Array) -> WordSpans:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"{_UNICODE_PUNCTUATION}|({_UNSPACED_SCRIPTS})", r" \1 "
    )
    return split_words(normalized, at_punctuation=True)


def _extract_item_terms(batch: pa.RecordBatch) -> dict:
    words = _tokenize(batch["text"])
    widths = words.counts.clip(1, NGRAM_WORDS)
    hashes = np.split(words.hashes(), words.bounds[1:-1])
    is_text_only = batch["question"].is_null().to_numpy(zero_copy_only=False)
    return {
        "item_id": batch["item_id"],
        "question_words": np.where(
            is_text_only, (words.counts + 1) // 2, _tokenize(batch["question"]).counts
        ),
        "width": widths,
        "terms": [
            reduce_windows(item_hashes, width).view(np.int64)
            for item_hashes, width in zip(hashes, widths)
        ],
    }


def _build_spans(items: DataFrame, min_standalone_words: int) -> DataFrame:
    """Return the `terms` of each full item as `span` 0, plus spans for questions and answers long enough to leak alone."""
    terms = F.col("terms")
    question_words = F.col("question_words")
    answer_words = F.size(terms) + F.col("width") - 1 - question_words

    def slice_terms(offset: Column, word_count: Column) -> Column:
        can_leak = (
            (word_count >= max(min_standalone_words, NGRAM_WORDS))
            & (question_words > 0)
            & (answer_words > 0)
        )
        return F.when(
            can_leak, F.slice(terms, offset + 1, word_count - NGRAM_WORDS + 1)
        )

    spans = F.array(
        terms,
        slice_terms(F.lit(0), question_words),
        slice_terms(question_words, answer_words),
    )
    return items.select(
        "item", "width", F.posexplode(spans).alias("span", "terms")
    ).filter(terms.isNotNull())


def _build_postings(items: DataFrame, min_standalone_words: int) -> DataFrame:
    """Compute each term's BM25 `weight` per `item`, `span` and chunk (`piece`), normalized by the chunk's self-score.

    IDF and the mean chunk length are computed from full items only, to avoid double-counting words.
    """
    num_chunks = F.ceil(F.size("terms") / CHUNK_WORDS)
    term_positions = _build_spans(items, min_standalone_words).select(
        "item",
        "width",
        "span",
        F.size("terms").alias("length"),
        num_chunks.alias("pieces"),
        F.posexplode("terms"),
    )
    chunk_id = (
        F.floor(F.col("pos") * F.col("pieces") / F.col("length"))
        .cast("int")
        .alias("piece")
    )
    chunk_length = (F.col("length") / F.col("pieces")).alias("length")
    term_freqs = term_positions.groupBy(
        "item", "width", "span", chunk_id, chunk_length, F.col("col").alias("term")
    ).count()
    total_chunks, total_terms = items.agg(
        F.sum(num_chunks), F.sum(F.size("terms"))
    ).first()
    total_chunks, mean_length = total_chunks or 1, (total_terms or 1) / (
        total_chunks or 1
    )
    doc_freqs = term_freqs.groupBy("term").agg(
        F.count_if(F.col("span") == 0).alias("holders")
    )
    idf = F.log1p((total_chunks - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = (
        idf
        * F.col("count")
        * (K1 + 1)
        / (F.col("count") + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    normalized_weight = weight / F.sum(weight).over(
        Window.partitionBy("item", "span", "piece")
    )
    term_stats = join_skewed(term_freqs, doc_freqs, ["term"])
    return term_stats.select(
        "item", "width", "span", "piece", "term", normalized_weight.alias("weight")
    )


def _broadcast_index(items: DataFrame, postings: DataFrame) -> Broadcast | None:
    """Broadcast the inverted index, the mapping from chunks to item rows, and the item table."""
    item_table = items.toArrow().sort_by("item").combine_chunks()
    if not len(item_table):
        return None
    posting_table = (
        postings.drop("width")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("item", "span", "piece")])
    )
    item, span, chunk, term, weight = (
        posting_table[name].to_numpy() for name in posting_table.column_names
    )
    is_chunk_start = run_start_mask(item, span, chunk)
    index = wand.build_index(term, np.cumsum(is_chunk_start) - 1, weight)
    item_rows = np.searchsorted(item_table["item"].to_numpy(), item[is_chunk_start])
    return items.sparkSession.sparkContext.broadcast(
        (tuple(index), item_rows, item_table)
    )


def _search_shard(
    texts: pa.Array, shard: Broadcast, thresholds: LeakThresholds
) -> dict:
    index_fields, item_rows, items = shard.value
    index = wand.InvertedIndex(*index_fields)
    words = _tokenize(texts)
    width = items["width"][0].as_py()
    terms = reduce_windows(words.hashes(), width).view(np.int64)
    leaks = [{} for _ in range(len(texts))]
    for doc_idx, passage_start, query in _find_candidate_passages(
        words, terms, width, index, thresholds.bm25
    ):
        for chunk_id, score in wand.retrieve(index, query, thresholds.bm25):
            row = item_rows[chunk_id]
            item_terms = items["terms"][row].values.to_numpy()
            start = max(words.bounds[doc_idx], passage_start - len(item_terms))
            stop = min(
                words.bounds[doc_idx + 1] - width + 1,
                passage_start + 2 * CHUNK_WORDS + len(item_terms),
            )
            overlaps = _verify_leak(
                item_terms,
                width,
                items["question_words"][row].as_py(),
                terms[start:stop],
                thresholds,
            )
            if overlaps:
                leaks[doc_idx][row] = max(
                    leaks[doc_idx].get(row, ()), (min(score, 1.0), *overlaps)
                )
    return {
        "leaks": [
            [
                (items["item_id"][row].as_py(), *best_match)
                for row, best_match in doc_leaks.items()
            ]
            for doc_leaks in leaks
        ]
    }


def _find_candidate_passages(
    words: WordSpans,
    terms: np.ndarray,
    width: int,
    index: wand.InvertedIndex,
    threshold: float,
) -> list[tuple]:
    """Return the document index, start offset and term ids of each passage whose score upper bound reaches the threshold.

    This is WAND's initial pivot check, vectorized over all passages.
    """
    positions = full_window_starts(words, width)
    term_ids = index.terms.get_indexer(terms[positions])
    positions, term_ids = positions[term_ids >= 0], term_ids[term_ids >= 0]
    doc_starts = words.bounds[np.searchsorted(words.bounds, positions, "right") - 1]
    window_starts = positions - (positions - doc_starts) % CHUNK_WORDS
    has_previous_window = window_starts > doc_starts
    passages = np.concatenate(
        (window_starts, window_starts[has_previous_window] - CHUNK_WORDS)
    )
    packed_pairs = np.unique(
        passages << 32 | np.concatenate((term_ids, term_ids[has_previous_window]))
    )
    passage_starts, term_ids = packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
    offsets = np.append(
        np.flatnonzero(run_start_mask(passage_starts)), len(passage_starts)
    )
    upper_bounds = np.bincount(
        expand_group_indices(np.diff(offsets))[0], index.bounds[term_ids]
    )
    doc_indices = np.searchsorted(words.bounds, passage_starts, "right") - 1
    candidates = np.flatnonzero(upper_bounds >= threshold)
    return [
        (doc_indices[start], passage_starts[start], term_ids[start:stop])
        for start, stop in zip(offsets[candidates], offsets[candidates + 1])
    ]


def _verify_leak(
    item_terms: np.ndarray,
    width: int,
    question_words: int,
    context_terms: np.ndarray,
    thresholds: LeakThresholds,
) -> tuple | None:
    """Return the question and answer overlaps if they qualify as a leak, else None. An empty part has an overlap of 1.0."""
    match_positions = np.flatnonzero(np.isin(item_terms, context_terms))
    coverage_masks = np.split(
        range_coverage_mask(
            match_positions, match_positions + width, len(item_terms) + width - 1
        ),
        [question_words],
    )
    overlaps = tuple(
        float(mask.mean()) if len(mask) else 1.0 for mask in coverage_masks
    )
    is_standalone_leak = any(
        len(mask) >= thresholds.alone_words and mask.mean() >= thresholds.alone
        for mask in coverage_masks
    )
    return overlaps if is_standalone_leak or min(overlaps) >= thresholds.both else None
