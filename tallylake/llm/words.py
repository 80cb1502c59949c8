"""Vectorized word tokenization of text batches with NumPy, and 64-bit hashing of words and n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITE_SPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
_PUNCTUATION_TRANSLATION = _build_translation_table(WHITE_SPACE + string.punctuation)


class WordSpans(NamedTuple):
    """Word offsets for a batch of texts concatenated into one buffer, with a space after each text."""

    raw: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text. Text i has the word indices `bounds[i]:bounds[i + 1]`."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def first_bytes(self, num_bytes: int | np.ndarray) -> np.ndarray:
        """Pack each word's first `num_bytes` into an integer; `num_bytes` must not exceed 8 or the word's length."""
        return self._lanes()[self.starts] & _LOW_BYTE_MASKS[num_bytes]

    def hashes(self) -> np.ndarray:
        """Return a hash of each full, lowercased word."""
        lengths = self.ends - self.starts
        hash_sums = mix64(self.first_bytes(np.minimum(lengths, 8)))
        long_words = np.flatnonzero(lengths > 8)
        word_idx, lane_idx = expand_group_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * (lane_idx + 1)
        tail_lanes = (
            self._lanes()[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hash_sums, word_idx, combine(mix64(tail_lanes), offsets.astype(np.uint64))
        )
        return combine(hash_sums, lengths.astype(np.uint64))

    def _lanes(self) -> np.ndarray:
        return np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))


def split_words(texts: pa.Array, at_punctuation: bool = False) -> WordSpans:
    """Tokenize on whitespace and, optionally, ASCII punctuation.

    In the `folded` buffer, separators are replaced with spaces and A-Z are lowercased.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    raw = b"".join((b" ", memoryview(padded.buffers()[2])[: offsets[-1]], b" " * 8))
    folded = np.frombuffer(
        raw.translate(
            _PUNCTUATION_TRANSLATION if at_punctuation else _WHITE_SPACE_TRANSLATION
        ),
        np.uint8,
    )
    in_word = folded != SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return WordSpans(
        np.frombuffer(raw, np.uint8),
        folded,
        offsets + 1,
        starts,
        ends,
        np.searchsorted(starts, offsets + 1),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(first * _HASH_MULTIPLIER + second)


def reduce_windows(values: np.ndarray, width: int, reducer=combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, by default to a hash.

    Windows are built by repeated doubling, so the two halves passed to `reducer` may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def full_window_starts(words: WordSpans, width: int) -> np.ndarray:
    """Return the start index of each window of `width` words that fits within a single text."""
    text_idx, offset = expand_group_indices(np.maximum(words.counts - width + 1, 0))
    return words.bounds[text_idx] + offset


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run, i.e. differ from the previous element in any key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(counts))).astype(np.int32), values
    )
