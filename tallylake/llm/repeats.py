"""Remove repeated passages using a sparse suffix array.

1. Keep only suffixes that start at a minimiser: in each window of `min_words` words, the position whose
   next `seed_words` words have the lowest hash. Copies of a passage therefore select the same positions.
2. Range-partition and sort the suffixes by that prefix hash. A suffix that matches an adjacent one is a seed.
3. Extend each seed left and right to every `min_words` window for which it is the minimiser, and
   compare the extensions of adjacent seeds. Matching windows are merged into repeated spans.

Every repeat of `min_words` words is found without generating suffix pairs. Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.tasks import map_slices, make_text_udf, with_struct_fields
from tallylake.llm.words import (
    WordSpans,
    range_coverage_mask,
    to_list_array,
    reduce_windows,
    run_start_mask,
    split_words,
    expand_group_indices,
    full_window_starts,
)
from tallylake.session import materialize

# Documents are keyed by id and text digest, since ids may be null or duplicated.
_DOCUMENT = ["document", "digest"]
_PLACE = "document long, digest int, position int"
_LAST_ID = 2**63 - 1
_BLOCK_SUFFIXES = 8192
_POSITION_BITS = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 18
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs earlier, ordered by `doc_id` and position.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words` before removal,
    `repeated_words` in windows that occur anywhere else, `removed_words`, and `removed_spans` as
    half-open word offsets. Matching ignores ASCII case and differences in whitespace.

    Null texts stay null, and null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. Texts may be empty or of any length, other columns are ignored,
    and empty input produces empty output.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    sizes = {"min_words": min_words, "seed_words": seed_words}
    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("document"),
        F.hash("text").alias("digest"),
    )
    suffixes = materialize(
        map_slices(
            keyed_docs,
            partial(_extract_minimiser_suffixes, **sizes),
            f"head long, {_PLACE}",
        )
    )
    sort_keys = ["head", *_DOCUMENT, "position"]
    seeds = (
        suffixes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_compare_adjacent_suffixes, f"{_PLACE}, block long, open boolean")
        .groupBy(*_DOCUMENT)
        .agg(F.collect_list(F.struct("position", "block", "open")).alias("seeds"))
    )
    # Both joins reuse the same shuffle of the texts, and the shuffle hash hint avoids sorting them.
    extensions = map_slices(
        keyed_docs.join(seeds.hint("shuffle_hash"), _DOCUMENT),
        partial(_extend_seeds, **sizes),
        f"{_PLACE}, block long, open boolean, runs array<long>",
    )
    matches = extensions.groupBy("block").applyInArrow(
        _compare_extensions,
        f"{_PLACE}, count int, later boolean, repeated boolean, undecided long",
    )
    stop = F.col("position") + F.col("count") + (min_words - 1)
    spans = (
        _resolve_cross_block_matches(matches)
        .groupBy(*_DOCUMENT)
        .agg(
            F.collect_list(F.struct("position", stop.alias("stop"), "later")).alias(
                "spans"
            )
        )
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        "text string, n_words long, repeated_words long, removed_words long, "
        "removed_spans array<struct<start: long, stop: long>>",
    )
    with_spans = keyed_docs.join(spans.hint("shuffle_hash"), _DOCUMENT, "left").select(
        "doc_id", "text", "spans"
    )
    return with_struct_fields(with_spans, remove_spans_udf("text", "spans")).drop(
        "spans"
    )


def _compute_minimisers(
    words: WordSpans, hashes: np.ndarray, min_words: int, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return each suffix's prefix hash, each window's start, and each window's minimiser position."""
    prefix_hashes = reduce_windows(hashes, seed_words)
    packed_keys = (prefix_hashes & ~_POSITION_BITS) | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    window_starts = full_window_starts(words, min_words)
    min_keys = reduce_windows(packed_keys, min_words - seed_words + 1, np.minimum)[
        window_starts
    ]
    return prefix_hashes, window_starts, (min_keys & _POSITION_BITS).astype(np.int64)


def _word_locations(batch: pa.RecordBatch, words: WordSpans, word: np.ndarray) -> dict:
    text_idx = np.searchsorted(words.bounds, word, "right") - 1
    return {name: batch[name].take(text_idx) for name in _DOCUMENT} | {
        "position": word - words.bounds[text_idx]
    }


def _extract_minimiser_suffixes(
    batch: pa.RecordBatch, min_words: int, seed_words: int
) -> dict:
    words = split_words(batch["text"])
    prefix_hashes, _, minimisers = _compute_minimisers(
        words, words.hashes(), min_words, seed_words
    )
    suffix_starts = minimisers[run_start_mask(minimisers)]
    return {
        "head": prefix_hashes[suffix_starts].view(np.int64),
        **_word_locations(batch, words, suffix_starts),
    }


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of each block of sorted suffixes. Boundary seeds are `open`: they may match in another block."""
    blocks = (
        batch.slice(i, _BLOCK_SUFFIXES)
        for batch in batches
        for i in range(0, len(batch), _BLOCK_SUFFIXES)
    )
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        block = block.filter(
            run_start_mask(*(column.to_numpy() for column in block.columns))
        )
        prefix_hashes = block["head"].to_numpy()
        matches_previous = ~run_start_mask(prefix_hashes)
        on_boundary = (prefix_hashes == prefix_hashes[0]) | (
            prefix_hashes == prefix_hashes[-1]
        )
        block = block.append_column("block", pa.array(np.full(len(block), block_id)))
        block = block.append_column("open", pa.array(on_boundary))
        yield block.drop_columns("head").filter(
            matches_previous | np.roll(matches_previous, -1) | on_boundary
        )


def _extend_seeds(batch: pa.RecordBatch, min_words: int, seed_words: int) -> dict:
    """Return the start of each seed's leftmost window and the hashes of all its windows."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    _, window_starts, minimisers = _compute_minimisers(
        words, hashes, min_words, seed_words
    )
    seeds = batch["seeds"].flatten()
    text_idx, _ = expand_group_indices(pc.list_value_length(batch["seeds"]).to_numpy())
    seed_starts = words.bounds[text_idx] + seeds.field("position").to_numpy()
    left = np.searchsorted(minimisers, seed_starts)
    right = np.searchsorted(minimisers, seed_starts, "right")
    seed_idx, offset = expand_group_indices(right - left)
    window_hashes = reduce_windows(hashes, min_words)[
        window_starts[left[seed_idx] + offset]
    ].view(np.int64)
    return {
        **_word_locations(batch, words, window_starts[left]),
        "block": seeds.field("block"),
        "open": seeds.field("open"),
        "runs": to_list_array(window_hashes, right - left),
    }


def _compare_extensions(block: pa.Table) -> pa.Table:
    """Return spans of `count` matched windows. A window's first occurrence is `undecided` if its seed is open."""
    location_cols = [*_DOCUMENT, "position"]
    block = block.sort_by([(name, "ascending") for name in location_cols])
    block = block.filter(
        run_start_mask(*(block[name].to_numpy() for name in location_cols))
    )
    seed_idx, offset = expand_group_indices(
        pc.list_value_length(block["runs"]).to_numpy()
    )
    window_hashes = pc.list_flatten(block["runs"]).to_numpy()
    order = np.argsort(window_hashes, kind="stable")
    seen_earlier, is_repeated = np.empty((2, len(window_hashes)), bool)
    seen_earlier[order] = matches_previous = ~run_start_mask(window_hashes[order])
    is_repeated[order] = matches_previous | np.roll(matches_previous, -1)
    is_undecided = block["open"].to_numpy()[seed_idx] & ~seen_earlier
    span_starts = np.flatnonzero(
        run_start_mask(seed_idx, seen_earlier, is_repeated, is_undecided) | is_undecided
    )
    spans = {
        **{name: block[name].take(seed_idx[span_starts]) for name in _DOCUMENT},
        "position": (
            block["position"].to_numpy()[seed_idx[span_starts]] + offset[span_starts]
        ).astype(np.int32),
        "count": np.diff(span_starts, append=len(window_hashes)).astype(np.int32),
        "later": seen_earlier[span_starts],
        "repeated": is_repeated[span_starts],
        "undecided": pa.array(
            window_hashes[span_starts], mask=~is_undecided[span_starts]
        ),
    }
    return pa.table(spans).filter((is_repeated | is_undecided)[span_starts])


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Compare undecided windows across blocks. Each block emits one per passage, however many copies it has."""
    location = F.struct(*_DOCUMENT, "position")
    by_hash = Window.partitionBy(
        F.coalesce("undecided", F.xxhash64(location)), F.col("undecided").isNull()
    )
    first = F.min(location).over(by_hash)
    last = F.max(location).over(by_hash)
    flags = {
        "later": F.col("later") | (location != first),
        "repeated": F.col("repeated") | (first != last),
    }
    return matches.withColumns(flags).filter("repeated")


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = split_words(texts)
    word_to_text = words.owners()
    flat_spans = spans.flatten()
    text_idx, _ = expand_group_indices(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, stops = (
        words.bounds[text_idx] + flat_spans.field(name).to_numpy()
        for name in ("position", "stop")
    )
    seen_earlier = flat_spans.field("later").to_numpy(zero_copy_only=False)
    is_removed = range_coverage_mask(
        starts[seen_earlier], stops[seen_earlier], len(word_to_text)
    )
    edges = np.flatnonzero(run_start_mask(word_to_text, is_removed))
    first = edges[is_removed[edges]]
    stop = np.append(edges[1:], len(word_to_text))[is_removed[edges]]
    text_idx = word_to_text[first]

    # Remove each span's trailing whitespace too, or its leading whitespace if the span ends the text.
    at_end = stop == words.bounds[text_idx + 1]
    text_ends = words.text_starts[1:] - 1
    byte_starts = np.where(
        at_end & (first > words.bounds[text_idx]),
        words.ends[first - 1],
        words.starts[first],
    )
    byte_ends = np.where(
        at_end,
        text_ends[text_idx],
        words.starts[np.minimum(stop, len(word_to_text) - 1)],
    )
    segments, cursors = {}, {}
    for index, byte_start, byte_end in zip(
        text_idx.tolist(), byte_starts.tolist(), byte_ends.tolist()
    ):
        segments.setdefault(index, []).append(
            words.raw[cursors.get(index, words.text_starts[index]) : byte_start]
        )
        cursors[index] = byte_end
    cleaned = [
        b"".join([*parts, words.raw[cursors[index] : text_ends[index]]])
        for index, parts in segments.items()
    ]

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    offsets = pa.StructArray.from_arrays(
        [first - words.bounds[text_idx], stop - words.bounds[text_idx]],
        ["start", "stop"],
    )
    return {
        "text": pc.replace_with_mask(
            texts,
            count_per_text(text_idx) > 0,
            pa.array(cleaned, pa.binary()).cast(texts.type),
        ),
        "n_words": words.counts,
        "repeated_words": count_per_text(
            word_to_text[range_coverage_mask(starts, stops, len(word_to_text))]
        ),
        "removed_words": count_per_text(word_to_text[is_removed]),
        "removed_spans": to_list_array(offsets, count_per_text(text_idx)),
    }
