"""Scoring texts with a hashed maximum-entropy language model.

Tokens are the lower-cased words of a text and one end token. Each token has a slot: the commonest
have their own, and the others share one by their shape. The model is

    P(token | history) = P(class | history) * P(slot | class, history) * P(token | slot)

The first two factors are softmaxes over weights that n-gram and skip features of the history select
from one hashed table. The features hash the history's tokens themselves, however rare. The last factor
is the token's smoothed share of its slot, in which one more token stands for all unseen ones. Tokens
are told apart by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.tasks import (
    map_slices,
    sum_over_tasks,
    make_text_udf,
    with_struct_fields,
)
from tallylake.llm.words import combine, to_list_array, split_words
from tallylake.session import materialize

# There are WIDTH classes of WIDTH slots.
SOFTMAX_WIDTH = 32
NUM_SLOTS = SOFTMAX_WIDTH * SOFTMAX_WIDTH
NUM_SHAPES = 256
SMOOTHING = 0.5
# The least and the greatest size of the feature table, of which every task holds several copies.
TABLE_BITS = (16, 18)

# The distances back to the tokens of each feature: a bigram, a trigram and two skip features.
FEATURES = ((1,), (1, 2), (2,), (3,))

_END, _START = 0, -1
_MINIBATCH_SIZE = 4096
_STEP_DAMPING = 16.0
_MAX_WEIGHT = 6.0
_MAX_LOGIT = 30.0
_CUMSUM_MATRIX = np.triu(np.ones((SOFTMAX_WIDTH, SOFTMAX_WIDTH), np.float32))


class Vocabulary(NamedTuple):
    """The frequent `tokens` and their `counts`; the slots of the commonest and of each shape; each slot's mass."""

    tokens: pd.Index
    counts: np.ndarray
    own_slots: np.ndarray
    shape_slots: np.ndarray
    mass: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """`rare` counts the tokens that are too rare for the broadcast `vocabulary`."""

    vocabulary: Broadcast
    weights: Broadcast
    rare: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    rounds: int = 2,
    table_bits: int | None = None,
    learning_rate: float = 0.15,
    max_frequent: int = 1 << 21,
) -> LanguageModel:
    """Count the tokens of every `text`, and fit the weights in one pass over all of them.

    The pass is split into `rounds`. In each, every shard of texts takes Adagrad steps of its own, and
    the shards' changes are averaged. A hash of each row's id and text fixes its round, its shard and
    its place there, so copies are spread out, and the model is the same however the rows are partitioned.
    Tokens that make up 1 / `max_frequent` of the corpus, of which there can be no more than
    `max_frequent`, are broadcast; the others are joined when scoring.
    Unless `table_bits` is given, the table has a row for each distinct token, within `TABLE_BITS`;
    features share rows by their hashes, and none is left out.
    A null text is empty, a repeated row counts again, and without texts the model is uniform.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text")
    partial_counts = map_slices(
        texts, _count_tokens, "token long, shape int, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))
    )
    shapes = (
        counts.groupBy("shape")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds"))
        .toArrow()
    )
    total, distinct = (
        int(shapes[name].to_numpy().sum()) for name in ("tokens", "kinds")
    )
    is_frequent = F.col("count") >= total / max_frequent
    vocabulary = context.broadcast(
        tuple(_build_vocabulary(counts.where(is_frequent).toArrow(), shapes))
    )

    if table_bits is None:
        table_bits = int(np.clip(distinct.bit_length(), *TABLE_BITS))
    weights = np.zeros((1 << table_bits, SOFTMAX_WIDTH), np.float32)
    # Every shard sends back a whole table, so it should read about a token for each weight.
    shards = max(1, math.ceil(total / (rounds * weights.size)))
    draw = F.col("draw")
    drawn = docs.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    for number in range(rounds):
        shard = F.pmod(F.shiftright(draw, 32), F.lit(shards)).cast("int")
        share = drawn.where(F.pmod(draw, F.lit(rounds)) == number).repartitionById(
            shards, shard
        )
        share = share.sortWithinPartitions(draw)
        current = context.broadcast(weights)
        descend = partial(
            _train_shard,
            vocabulary=vocabulary,
            start=current,
            learning_rate=learning_rate,
        )
        summed = sum_over_tasks(share, descend, weights.size + 1, np.float32)
        weights = weights + summed[:-1].reshape(weights.shape) / max(summed[-1], 1)
        current.destroy()
    rare = counts.where(~is_frequent).select("token", "count")
    return LanguageModel(vocabulary, context.broadcast(weights), rare, total, distinct)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row: `doc_id`, `n_tokens`, `n_known`, `train_tokens`, two log10 probabilities and the `perplexity`.

    `score` is the model's, and `base_score` that of unigram counts with one half added to each.
    A null text is empty, and so just an end token. Rows with null or repeated ids are scored one by
    one. Other columns are ignored.
    """
    score = make_text_udf(
        partial(_score_batch, vocabulary=model.vocabulary, weights=model.weights),
        "n_tokens long, n_known long, log_counts double, log_slots double, rare array<long>",
    )
    scored = with_struct_fields(docs.select("doc_id", "text"), score("text")).drop(
        "text"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    gain = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
    found = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.rare, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(gain.cast("decimal(28,14)")).cast("double").alias("rare_gain"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0.0))
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return (
        scored.join(found, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_slots")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and shape of every token, and the number of tokens in each text."""
    words = split_words(texts)
    edges = combine(
        words.first_bytes(np.minimum(words.ends - words.starts, 2)),
        words.folded[words.ends - 1],
    )
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END)
    return (
        tokens,
        np.insert((edges % NUM_SHAPES).astype(np.int32), words.bounds[1:], 0),
        words.counts + 1,
    )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    tokens, shapes, _ = _tokenize(batch["text"])
    kind, distinct = pd.factorize(tokens)
    shape = np.empty(len(distinct), np.int32)
    shape[kind] = shapes
    return {"token": distinct, "shape": shape, "count": np.bincount(kind)}


def _build_vocabulary(frequent: pa.Table, shapes: pa.Table) -> Vocabulary:
    """Number the slots by falling mass, so that a class holds slots of like frequency."""
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, shape, counts = (
        frequent[name].to_numpy() for name in ("token", "shape", "count")
    )
    own = min(len(tokens), NUM_SLOTS - NUM_SHAPES)
    mass = np.zeros(NUM_SLOTS)
    mass[:NUM_SHAPES] = SMOOTHING
    mass[shapes["shape"].to_numpy()] += (
        shapes["tokens"].to_numpy() + SMOOTHING * shapes["kinds"].to_numpy()
    )
    mass[NUM_SHAPES : NUM_SHAPES + own] = counts[:own] + SMOOTHING
    np.subtract.at(mass, shape[:own], counts[:own] + SMOOTHING)
    order = np.argsort(-mass, kind="stable")
    slot = np.argsort(order)
    return Vocabulary(
        pd.Index(tokens),
        counts,
        slot[NUM_SHAPES : NUM_SHAPES + own],
        slot[:NUM_SHAPES],
        mass[order],
    )


class _Scorer:
    """The model's arithmetic inside one task."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.vocabulary = vocabulary
        self.weights = weights
        mass = vocabulary.mass.reshape(SOFTMAX_WIDTH, SOFTMAX_WIDTH)
        # Row c is the prior of the slots of class c, and the last row that of the classes.
        priors = np.vstack((mass, mass.sum(axis=1)))
        self.priors = (
            priors / np.maximum(priors.sum(axis=1, keepdims=True), SMOOTHING)
        ).astype(np.float32)

    def slots(
        self, tokens: np.ndarray, shapes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each token's slot, and its place among the frequent tokens or -1."""
        place = self.vocabulary.tokens.get_indexer(tokens)
        slots = self.vocabulary.shape_slots[shapes]
        own = np.flatnonzero((place >= 0) & (place < len(self.vocabulary.own_slots)))
        slots[own] = self.vocabulary.own_slots[place[own]]
        return slots, place

    def softmaxes(
        self, tokens: np.ndarray, slots: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """For each minibatch and factor: the tokens, the table rows of their features, the odds, and the outcomes."""
        position = np.arange(len(slots)) - np.repeat(np.cumsum(counts) - counts, counts)
        features = np.repeat(
            np.arange(1, len(FEATURES) + 1, dtype=np.uint64)[:, None],
            len(slots),
            axis=1,
        )
        for feature, distances in zip(features, FEATURES):
            for back in distances:
                feature[:] = combine(
                    feature,
                    np.where(position >= back, np.roll(tokens, back), _START).view(
                        np.uint64
                    ),
                )
        features = (features >> np.uint64(8)).view(np.int64)
        for start in range(0, len(slots), _MINIBATCH_SIZE):
            part = slice(start, start + _MINIBATCH_SIZE)
            group, member = np.divmod(slots[part], SOFTMAX_WIDTH)
            for prior, outcome in (
                (np.full(len(group), SOFTMAX_WIDTH), group),
                (group, member),
            ):
                rows = (features[:, part] + prior) & (len(self.weights) - 1)
                odds = self.weights.take(rows[0], axis=0)
                for row in rows[1:]:
                    odds += self.weights.take(row, axis=0)
                np.exp(np.minimum(odds, _MAX_LOGIT, out=odds), out=odds)
                odds *= self.priors.take(prior, axis=0)
                yield part, rows, odds, outcome


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    start: Broadcast,
    learning_rate: float,
) -> np.ndarray:
    """A task's change to the weights times its number of tokens, followed by that number.

    The expected features in the gradient are estimated from one draw of the model per token, so a
    step touches two weights per feature.
    """
    # An unpickled array has a dtype object of its own, for which `np.add.at` is ten times slower.
    scorer = _Scorer(Vocabulary(*vocabulary.value), start.value.view(np.float32).copy())
    weights = scorer.weights.reshape(-1)
    squares = np.full(start.value.size, _STEP_DAMPING, np.float32)
    random, seen = np.random.default_rng(0), 0
    for batch in batches:
        tokens, shapes, counts = _tokenize(batch["text"])
        seen += len(tokens)
        for _, rows, odds, outcome in scorer.softmaxes(
            tokens, scorer.slots(tokens, shapes)[0], counts
        ):
            cumulative = _CUMSUM_MATRIX.T @ odds.T
            passed = cumulative[:-1] < cumulative[-1] * random.random(
                len(odds), np.float32
            )
            drawn = passed.view(np.uint8).sum(axis=0, dtype=np.uint8)
            missed = np.flatnonzero(drawn != outcome)
            for row in rows.take(missed, axis=1) * SOFTMAX_WIDTH:
                for cells, rate in (
                    (row + outcome[missed], learning_rate),
                    (row + drawn[missed], -learning_rate),
                ):
                    np.add.at(squares, cells, np.float32(1))
                    np.add.at(weights, cells, rate / np.sqrt(squares.take(cells)))
        np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
    return np.append((weights - start.value.reshape(-1)) * seen, np.float32(seen))


def _score_batch(texts: pa.Array, vocabulary: Broadcast, weights: Broadcast) -> dict:
    """Sums per text, in which the `rare` tokens still count as unseen."""
    scorer = _Scorer(Vocabulary(*vocabulary.value), weights.value)
    tokens, shapes, counts = _tokenize(texts)
    slots, place = scorer.slots(tokens, shapes)
    log_slots = -np.log10(scorer.vocabulary.mass[slots])
    for part, _, odds, outcome in scorer.softmaxes(tokens, slots, counts):
        log_slots[part] += np.log10(
            odds[np.arange(len(odds)), outcome] / (odds @ _CUMSUM_MATRIX[0])
        )
    known, seen = place >= 0, np.zeros(len(tokens))
    seen[known] = scorer.vocabulary.counts[place[known]]
    firsts = np.cumsum(counts) - counts
    n_known = np.add.reduceat(known.astype(np.int64), firsts)
    return {
        "n_tokens": counts,
        "n_known": n_known,
        "log_counts": np.add.reduceat(np.log10(seen + SMOOTHING), firsts),
        "log_slots": np.add.reduceat(log_slots, firsts),
        "rare": to_list_array(tokens[~known], counts - n_known),
    }
