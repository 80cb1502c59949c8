"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, over array-backed posting lists."""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallylake.llm.words import run_start_mask, expand_group_indices

BLOCK_SIZE = 32


class InvertedIndex(NamedTuple):
    """Inverted index where term t's postings are at `offsets[t]:offsets[t + 1]`, sorted by entry ID.

    `bounds` holds each term's maximum weight. For each posting, `block_bounds` holds the maximum weight
    in its block and `block_lasts` holds the last entry ID of that block.
    """

    terms: pd.Index
    offsets: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    block_bounds: np.ndarray
    block_lasts: np.ndarray


def build_index(
    terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
) -> InvertedIndex:
    """Build an inverted index from one or more postings, each a unique (term, entry) pair with a positive weight."""
    order = np.lexsort((entries, terms))
    terms = terms[order]
    entries = entries[order]
    weights = weights[order]
    offsets = np.append(np.flatnonzero(run_start_mask(terms)), len(terms))
    block_offsets = np.append(
        np.flatnonzero(expand_group_indices(np.diff(offsets))[1] % BLOCK_SIZE == 0),
        len(terms),
    )
    block_bounds = np.repeat(
        np.maximum.reduceat(weights, block_offsets[:-1]), np.diff(block_offsets)
    )
    block_lasts = np.repeat(entries[block_offsets[1:] - 1], np.diff(block_offsets))
    bounds = np.maximum.reduceat(weights, offsets[:-1])
    return InvertedIndex(
        pd.Index(terms[offsets[:-1]]),
        offsets,
        bounds,
        entries,
        weights,
        block_bounds,
        block_lasts,
    )


def retrieve(
    index: InvertedIndex, term_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield (entry, score) for every entry whose weights for the distinct `term_ids` sum to at least `threshold`."""
    entries, weights, block_bounds, block_lasts = map(memoryview, index[3:])
    cursors = list(
        zip(
            index.offsets[term_ids].tolist(),
            index.offsets[term_ids + 1].tolist(),
            index.bounds[term_ids].tolist(),
        )
    )
    while cursors:
        cursors.sort(key=lambda cursor: entries[cursor[0]])
        upper_bound = 0.0
        for pos, _, bound in cursors:
            upper_bound += bound
            if upper_bound >= threshold:
                break
        else:
            return
        # No entry before the pivot can reach the threshold, so advance lagging cursors to the pivot.
        pivot = entries[pos]
        cursors = _advance_cursors(cursors, entries, pivot)
        pivot_positions = [pos for pos, _, _ in cursors if entries[pos] == pivot]
        next_entry = pivot + 1
        if sum(block_bounds[pos] for pos in pivot_positions) < threshold:
            later_entries = [
                entries[pos] for pos, _, _ in cursors if entries[pos] > pivot
            ]
            next_entry = min(
                *(block_lasts[pos] + 1 for pos in pivot_positions),
                *later_entries,
                1 << 62,
            )
        elif (score := sum(weights[pos] for pos in pivot_positions)) >= threshold:
            yield pivot, score
        cursors = _advance_cursors(cursors, entries, next_entry)


def _advance_cursors(
    cursors: list[tuple], entries: memoryview, target_entry: int
) -> list[tuple]:
    advanced = (
        (bisect_left(entries, target_entry, pos, end), end, bound)
        for pos, end, bound in cursors
    )
    return [cursor for cursor in advanced if cursor[0] < cursor[1]]
