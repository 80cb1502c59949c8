"""Restoring disguised words, such as "1d10t", "i d i o t", "id iot" and "idiooooot", as a noisy channel.

A suspicious stretch of text becomes a lattice: for each character, or run of one character, the
strings that it may stand for and what that disguise costs. Viterbi search finds the reading that is
likeliest under a character 4-gram model of the corpus. Leaving a character as it is always remains
an option. Numbers, and words with only punctuation around them, are passed on unchanged. Every space
between two letters is weighed, and enters a lattice if the model would rather do without it.
"""

import itertools
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallylake.llm.tasks import sum_over_tasks, make_text_udf, with_struct_fields
from tallylake.llm.words import SPACE, WordSpans, range_coverage_mask, split_words

# The letters that a character commonly stands for in leetspeak.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# What may be put between the letters of a word.
SEPARATORS = " .-_*"

# Costs of the channel, as negative natural logarithms.
LOOKALIKE_COST = 1.0
KEPT_LOOKALIKE_COST = 3.0
KEPT_SEPARATOR_COST = 2.0
SHORTENING_COST = 1.0
DOUBLED_LETTER_COST = 4.0
# Dropping a space between words is dear, but cheap in a text of which this share of the words is plainly broken.
JOINING_COST = 6.0
BROKEN_UP_JOINING_COST = 1.0
BROKEN_UP_SHARE = 0.05

ORDER = 4
_BITS_PER_SYMBOL = 5
_BOUNDARY, _DIGIT, _FOREIGN = 0, 27, 28
_CONTEXT_MASK = (1 << _BITS_PER_SYMBOL * (ORDER - 1)) - 1
_PRIOR_STRENGTH = 8.0
_BETWEEN_SINGLE_LETTERS = re.compile(
    r"(?<![^ ])[^\w ]*[^ ][.*_-]*( +)(?=[^ ][^\w ]*(?![^ ]))"
)


def _byte_to_symbol(byte: int) -> int:
    """Letters have their own symbols, bytes of other scripts share four, and all punctuation is a boundary."""
    if byte >= 128:
        return _FOREIGN + byte % 4
    return (
        _DIGIT
        if chr(byte).isdigit()
        else string.ascii_lowercase.find(chr(byte).lower()) + 1
    )


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))
_LETTER = 1
_LOOKALIKE = 2
_SPACER = 4
_NUMERAL = 8
_BYTE_CLASS_TABLE = bytes(
    _LETTER * (byte >= 128 or chr(byte).isalpha())
    + _LOOKALIKE * (chr(byte) in LOOKALIKES)
    + _SPACER * (chr(byte) in SEPARATORS)
    + _NUMERAL * (chr(byte) in string.digits)
    for byte in range(256)
)


def train_character_model(docs: DataFrame) -> Broadcast:
    """The cost of each symbol after each three, from every `text`, smoothed towards shorter contexts."""
    size = 1 << _BITS_PER_SYMBOL
    counts = sum_over_tasks(
        docs.select("text"), _count_character_ngrams, size**ORDER, np.int64
    ).reshape([size] * ORDER)
    probabilities = np.full(size, 1 / size)
    for order in range(1, ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        probabilities = (seen + _PRIOR_STRENGTH * probabilities) / (
            seen.sum(axis=-1, keepdims=True) + _PRIOR_STRENGTH
        )
    return docs.sparkSession.sparkContext.broadcast(
        -np.log(probabilities).astype(np.float32).reshape(-1)
    )


def deobfuscate_texts(docs: DataFrame, characters: Broadcast) -> DataFrame:
    """Add `restored`: the text with A-Z in lower case, white space as spaces and disguises undone. Null gives ""."""
    restorer = Deobfuscator(characters)
    return with_struct_fields(
        docs,
        make_text_udf(lambda texts: {"restored": restorer(texts)}, "restored string")(
            "text"
        ),
    )


def _count_character_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(1 << _BITS_PER_SYMBOL * ORDER, np.int64)
    for batch in batches:
        symbols = np.frombuffer(
            split_words(batch["text"]).folded.tobytes().translate(_SYMBOL_TABLE),
            np.uint8,
        )
        symbols = symbols[np.logical_or(symbols, np.roll(symbols, 1))].astype(np.int32)
        grams = symbols.copy()
        for back in range(1, ORDER):
            grams[back:] |= symbols[:-back] << _BITS_PER_SYMBOL * back
        np.add.at(counts, grams, 1)
    return counts


class Deobfuscator:
    """Restores batches of texts inside a task, remembering recent readings."""

    def __init__(self, characters: Broadcast):
        self.characters, self.read = characters, None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.read is None:
            # Caches are made here, since one at the top of the module would travel to the task by name only.
            costs = memoryview(self.characters.value)
            reading = partial(
                best_reading,
                costs=costs,
                choices_of=lru_cache(4096)(_decoding_candidates),
            )
            self.read = lru_cache(1 << 16)(
                lambda stretch, joining: reading(
                    stretch.decode(), joining=joining
                ).encode()
            )
        words = split_words(texts)
        folded = words.folded.tobytes()
        broken, joining = _find_split_words(words, self.characters.value)
        starts, ends = _find_suspicious_ranges(words, broken)
        stretches = map(folded.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        readings = list(
            map(
                self.read,
                stretches,
                joining[np.searchsorted(words.starts, starts)].tolist(),
            )
        )
        between = map(
            folded.__getitem__,
            map(slice, [0, *ends.tolist()], [*starts.tolist(), None]),
        )
        restored = b"".join(
            itertools.chain.from_iterable(zip(between, [*readings, b""]))
        )
        growth = np.cumsum(
            np.append(
                0, np.fromiter(map(len, readings), int, len(starts)) - (ends - starts)
            )
        )
        offsets = words.text_starts + growth[np.searchsorted(starts, words.text_starts)]
        return pa.array(
            list(map(restored.__getitem__, map(slice, offsets[:-1], offsets[1:] - 1))),
            pa.string(),
        )


def _find_split_words(
    words: WordSpans, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The words that gain more by losing the one space after them than that costs, and each word's cost of it.

    A space changes the cost of itself and of the next three symbols only, so all are weighed at once.
    """
    symbols = np.frombuffer(words.folded.tobytes().translate(_SYMBOL_TABLE), np.uint8)
    tail, head = np.zeros((2, len(words.ends)), np.int64)
    for step in range(1, ORDER):
        tail = tail << _BITS_PER_SYMBOL | symbols[words.ends - ORDER + step]
        head = head << _BITS_PER_SYMBOL | symbols[words.ends + step]
    apart = tail << _BITS_PER_SYMBOL * ORDER | head
    together = tail << _BITS_PER_SYMBOL * (ORDER - 1) | head
    gram = len(costs) - 1
    joined = sum(
        costs[together >> _BITS_PER_SYMBOL * back & gram] for back in range(ORDER - 1)
    )
    gain = (
        sum(costs[apart >> _BITS_PER_SYMBOL * back & gram] for back in range(ORDER))
        - joined
    )
    # Where the model does worse than guessing, as in a script that it hasn't seen, it has no say.
    found = np.flatnonzero(
        (gain > BROKEN_UP_JOINING_COST)
        & (joined < (ORDER - 1) * _BITS_PER_SYMBOL * np.log(2))
    )
    letters = (
        np.frombuffer(_BYTE_CLASS_TABLE, np.uint8)[
            words.folded[words.ends[found] + [[-1], [1], [-2], [2]]]
        ]
        & _LETTER
    )
    text = np.searchsorted(words.bounds, found, "right") - 1
    inner = letters[:2].all(axis=0) & (found + 1 < words.bounds[text + 1])
    # A space between two single letters is a sign of spelling out, which leaves the true spaces as they are.
    is_evidence = inner & letters[2:].any(axis=0) & (gain[found] > JOINING_COST)
    plainly_broken = np.bincount(text, is_evidence, len(words.counts))
    broken_up = plainly_broken > np.maximum(BROKEN_UP_SHARE * words.counts, 2)
    joining = np.repeat(
        np.where(broken_up, BROKEN_UP_JOINING_COST, JOINING_COST), words.counts
    )
    return found[inner & (gain[found] > joining[found])], joining


def _find_suspicious_ranges(
    words: WordSpans, broken: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges to decode.

    They are the words with a lookalike, a repeated letter or an inner spacer, letters set apart, and
    each `broken` word with the next.
    """
    data = words.folded
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    letter, lookalike, spacer, numeral = (
        (kinds & kind).astype(bool) for kind in (_LETTER, _LOOKALIKE, _SPACER, _NUMERAL)
    )

    def ahead(marks: np.ndarray, steps: int) -> np.ndarray:
        return np.roll(marks, -steps)

    # After a word, "!" and "*" are just punctuation.
    closing = (data == ord("!")) | (data == ord("*"))
    odd = lookalike & (ahead(letter, 1) | ahead(letter, -1) & ~closing)
    # Without a letter beside them, lookalikes are suspicious unless they are a number with its signs, such as "$15!".
    symbol = lookalike & ~numeral & ~closing
    odd |= symbol & (
        ahead(lookalike, 1) & ~ahead(numeral, 1)
        | ahead(lookalike, -1) & ahead(lookalike, 1)
    )
    odd |= (data == ord("@")) & ahead(lookalike, 1) | closing & ahead(
        numeral, -1
    ) & ahead(numeral, 1)
    odd |= symbol & ahead(lookalike, -1) & ~ahead(numeral, -1)
    same_pair = (data >= 128) & (data == ahead(data, 2))
    odd |= letter & (data < 128) & (data == ahead(data, 1)) | (
        data >= 192
    ) & same_pair & ahead(same_pair, 1)

    sign = (letter | lookalike) & ~spacer
    # The buffer starts and ends with spaces; between those, runs of spacers start and stop in turn.
    gaps, resumes = (
        (np.flatnonzero(spacer[1:] != spacer[:-1]) + 1)[1:-1].reshape(-1, 2).T
    )
    inner = (
        sign[gaps - 1]
        & sign[resumes]
        & (letter[gaps - 1] | letter[resumes])
        & (data[gaps] != SPACE)
    )
    word = np.searchsorted(words.starts, gaps[inner], "right") - 1
    odd[gaps[inner][resumes[inner] < words.ends[word]]] = True

    lone = np.flatnonzero(
        sign & ~ahead(sign, -1) & (~ahead(sign, 1) | (data >= 192) & ~ahead(sign, 2))
    )
    after = lone + 1 + (data[lone] >= 192)
    following = np.append(resumes, 0)[np.searchsorted(gaps, after[:-1])]
    same_text = np.diff(np.searchsorted(words.text_starts, lone, "right")) == 0
    linked = spacer[after[:-1]] & (following == lone[1:]) & same_text
    third = np.flatnonzero(linked[:-1] & linked[1:])

    firsts = (
        np.searchsorted(
            words.starts, np.concatenate((np.flatnonzero(odd), lone[third])), "right"
        )
        - 1
    )
    lasts = (
        np.searchsorted(
            words.starts,
            np.concatenate((np.flatnonzero(odd), lone[third + 2])),
            "right",
        )
        - 1
    )
    firsts = np.append(firsts, broken)
    lasts = np.append(lasts, broken + 1)
    marked = range_coverage_mask(firsts, lasts + 1, len(words.starts))
    joined = range_coverage_mask(firsts, lasts, len(words.starts))
    return words.starts[marked & ~np.roll(joined, 1)], words.ends[marked & ~joined]


def _decoding_candidates(
    character: str, repeats: int, last: bool, joining: float | None
) -> tuple[tuple[str, bytes, float], ...]:
    """What a run of one character may stand for: the text, its symbols and the channel's cost.

    `joining` is the cost of dropping spaces. Among spelled-out letters it is None: they tell nothing.
    """
    lookalikes = "" if last and character in "!*" else LOOKALIKES.get(character, "")
    choices = {character * repeats: KEPT_LOOKALIKE_COST if lookalikes else 0.0}
    if character == " ":
        choices = (
            {" ": 0.0, "": 0.0}
            if joining is None
            else {" " * repeats: 0.0, "": joining}
        )
    elif character in SEPARATORS and not last:
        choices = {character * repeats: KEPT_SEPARATOR_COST, "": 0.0}
    for letter in character if character.isalpha() else lookalikes:
        for length in range(1, min(repeats, 2) + 1):
            shortening = (
                0.0
                if length == repeats
                else DOUBLED_LETTER_COST if repeats == 2 else SHORTENING_COST
            )
            choices[letter * length] = shortening + LOOKALIKE_COST * (
                letter != character
            )
    return tuple(
        (text, text.encode().translate(_SYMBOL_TABLE), cost)
        for text, cost in choices.items()
    )


def build_lattice(
    stretch: str,
    joining: float = JOINING_COST,
    choices_of: Callable = _decoding_candidates,
) -> list[tuple]:
    """The choices for each run. Letters that are spelled out have the narrowest gaps; wider ones part words."""
    gaps = [gap.span(1) for gap in _BETWEEN_SINGLE_LETTERS.finditer(stretch)]
    narrowest = min((stop - start for start, stop in gaps), default=0)
    spelled = {start for start, stop in gaps if stop - start == narrowest}
    columns = []
    at = 0
    for character, run in itertools.groupby(stretch):
        repeats = len(list(run))
        columns.append(
            choices_of(
                character,
                repeats,
                at + repeats == len(stretch),
                None if at in spelled else joining,
            )
        )
        at += repeats
    return columns


def best_reading(
    stretch: str,
    costs: memoryview,
    joining: float = JOINING_COST,
    choices_of: Callable = _decoding_candidates,
) -> str:
    """The cheapest path through the lattice. A state is the last three symbols, and keeps its best path only."""
    states = {0: (0.0, None)}
    for choices in [
        *build_lattice(stretch, joining, choices_of),
        (("", bytes([_BOUNDARY]), 0.0),),
    ]:
        reached = {}
        for context, (so_far, path) in states.items():
            for text, symbols, cost in choices:
                state, cost = context, cost + so_far
                for symbol in symbols:
                    if symbol or state & ((1 << _BITS_PER_SYMBOL) - 1):
                        gram = state << _BITS_PER_SYMBOL | symbol
                        state = gram & _CONTEXT_MASK
                        cost = cost + costs[gram]
                if state not in reached or cost < reached[state][0]:
                    reached[state] = (cost, (path, text))
        states = reached
    path = min(states.values(), key=lambda end: end[0])[1]
    pieces = []
    while path:
        path, text = path
        pieces.append(text)
    return "".join(reversed(pieces))
