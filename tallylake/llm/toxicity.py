"""Toxicity scoring on deobfuscated text.

Terms are the words of the deobfuscated text plus their four- to seven-byte prefixes, which act as
stems. Terms strongly overrepresented in toxic examples form the lexicon, and a logistic regression
with non-negative weights scores their counts, so benign text around an insult cannot dilute the
score. Each cluster of near-duplicates has the total weight of one example, which keeps ordinary
words in a heavily duplicated text from being learned as toxic.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.deobfuscation import (
    Deobfuscator,
    deobfuscate_texts,
    train_character_model,
)
from tallylake.llm.labels import sample_labelled_examples, with_prediction
from tallylake.llm.near_copies import with_near_duplicate_weights
from tallylake.llm.tasks import map_slices, make_text_udf, with_struct_fields
from tallylake.llm.words import (
    combine,
    to_list_array,
    mix64,
    run_start_mask,
    split_words,
    expand_group_indices,
)
from tallylake.session import materialize

STEM_BYTES = (4, 5, 6, 7)

# Minimum number of toxic examples containing a lexicon term, and their minimum share of all examples containing it.
MIN_SUPPORT, MIN_TOXIC_SHARE = 3, 0.3
# Minimum log-likelihood ratio of a term's toxic rate against the base rate.
MIN_EVIDENCE = 5.0

_FILTER_BITS = 20
_RIDGE, _LASSO = 0.02, 0.5
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    characters: Broadcast
    lexicon: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on at most `max_examples` with a `toxic` label.

    Every term that meets the thresholds enters the lexicon, and regularization selects among them.
    Without toxic examples, the lexicon is empty and every text scores below 0.5.
    """
    character_model = train_character_model(docs)
    examples = deobfuscate_texts(
        sample_labelled_examples(docs, labels, "toxic", max_examples), character_model
    )
    examples = examples.select(
        F.xxhash64("text").alias("key"), F.col("restored").alias("text"), "label"
    )
    examples = with_near_duplicate_weights(materialize(examples))
    lexicon = _build_lexicon(examples)
    count_terms = partial(_count_lexicon_terms, lexicon=lexicon)
    features = map_slices(
        examples,
        count_terms,
        "label int, weight double, terms array<int>, counts array<int>",
    )
    weights, bias = _fit_logistic_regression(features.toArrow(), len(lexicon))
    return ToxicityModel(character_model, lexicon, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label to every row, based only on its full `text`.

    Null and empty texts score the same as any text without lexicon terms. IDs may be null or duplicated.
    """
    deobfuscate = Deobfuscator(model.characters)

    def score_texts(texts: pa.Array) -> dict:
        text_indices, term_indices, counts = _match_lexicon(
            deobfuscate(texts), model.lexicon
        )
        return {
            "score": _sigmoid(
                model.bias
                + np.bincount(
                    text_indices,
                    model.weights[term_indices] * np.log1p(counts),
                    len(texts),
                )
            )
        }

    return with_prediction(
        with_struct_fields(docs, make_text_udf(score_texts, "score double")("text"))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, with their original columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct(*docs).alias("row")), model)
    return scored.filter(F.col("predicted") == 0).select("row.*")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every term occurrence."""
    words = split_words(texts, at_punctuation=True)
    lengths = words.ends - words.starts
    word_text_indices = words.owners()
    prefixes = words.first_bytes(8)
    occurrences = [(word_text_indices, words.hashes())]
    for size in STEM_BYTES:
        eligible_words = np.flatnonzero(lengths >= size)
        occurrences.append(
            (
                word_text_indices[eligible_words],
                mix64(prefixes[eligible_words] << np.uint64(64 - 8 * size)),
            )
        )
    text_indices, term_hashes = map(np.concatenate, zip(*occurrences))
    return text_indices, term_hashes.view(np.int64)


def _sum_term_weights(batch: pa.RecordBatch) -> dict:
    """Compute each term's weighted document frequency in the batch, over all texts and over toxic texts."""
    text_indices, term_hashes = _extract_terms(batch["text"])
    _, first_occurrences = np.unique(
        combine(term_hashes.view(np.uint64), text_indices.astype(np.uint64)),
        return_index=True,
    )
    unique_terms, term_indices = np.unique(
        term_hashes[first_occurrences], return_inverse=True
    )
    weights, labels = (
        batch[name].to_numpy()[text_indices[first_occurrences]]
        for name in ("weight", "label")
    )
    return {
        "term": unique_terms,
        "texts": np.bincount(term_indices, weights),
        "toxic": np.bincount(term_indices, weights * labels),
    }


def _rounded_weight_sum(weight: Column) -> Column:
    """Sum weights, rounding so that the weights of a full near-duplicate cluster add up to exactly 1."""
    return F.round(F.coalesce(F.sum(weight), F.lit(0.0)), 6)


def _build_lexicon(examples: DataFrame) -> np.ndarray:
    partial_sums = map_slices(
        examples, _sum_term_weights, "term long, texts double, toxic double"
    )
    term_totals = partial_sums.groupBy("term").agg(
        *(_rounded_weight_sum(F.col(name)).alias(name) for name in ("texts", "toxic"))
    )
    total_weight, toxic_weight = examples.agg(
        _rounded_weight_sum(F.col("weight")),
        _rounded_weight_sum(F.col("weight") * F.col("label")),
    ).first()
    base_rate = (toxic_weight + 0.5) / (total_weight + 1)
    toxic_freq = F.col("toxic")
    benign_freq = F.col("texts") - F.col("toxic")
    doc_freq = F.col("texts")
    log_likelihood_ratio = toxic_freq * F.log(
        toxic_freq / doc_freq / base_rate
    ) + F.coalesce(
        benign_freq * F.log(benign_freq / doc_freq / (1 - base_rate)), F.lit(0.0)
    )
    is_candidate = (toxic_freq >= MIN_SUPPORT) & (
        toxic_freq > doc_freq * max(base_rate, MIN_TOXIC_SHARE)
    )
    selected_terms = term_totals.filter(
        is_candidate & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())


def _match_lexicon(
    texts: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, lexicon index and count of each matched term, sorted by text index."""
    text_indices, term_hashes = _extract_terms(texts)
    hash_mask = (1 << _FILTER_BITS) - 1
    prefilter = np.zeros(hash_mask + 1, bool)
    prefilter[lexicon & hash_mask] = True
    candidates = np.flatnonzero(prefilter[term_hashes & hash_mask])
    lexicon_indices = np.searchsorted(lexicon, term_hashes[candidates]).clip(
        max=len(lexicon) - 1
    )
    pairs = np.sort(
        (text_indices[candidates] << 32 | lexicon_indices)[
            lexicon[lexicon_indices] == term_hashes[candidates]
        ]
    )
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _count_lexicon_terms(batch: pa.RecordBatch, lexicon: np.ndarray) -> dict:
    text_indices, term_indices, counts = _match_lexicon(batch["text"], lexicon)
    terms_per_text = np.bincount(text_indices, minlength=len(batch))
    features = {
        "terms": to_list_array(term_indices, terms_per_text),
        "counts": to_list_array(counts, terms_per_text),
    }
    return {"label": batch["label"], "weight": batch["weight"], **features}


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(examples: pa.Table, size: int) -> tuple[np.ndarray, float]:
    """Minimize weighted log loss with projected Adam. An elastic net drops terms that only co-occur with toxic ones.

    One synthetic empty, non-toxic example is added to regularize the bias.
    """
    labels = np.append(examples["label"].to_numpy(), 0)
    sample_weights = np.append(examples["weight"].to_numpy(), 1)
    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    row_indices, _ = expand_group_indices(terms.value_lengths().to_numpy())
    term_indices = terms.flatten().to_numpy()
    log_counts = np.log1p(counts.flatten().to_numpy())
    parameters, first_moment, second_moment = np.zeros((3, size + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        errors = sample_weights * (
            _sigmoid(
                bias
                + np.bincount(
                    row_indices, weights[term_indices] * log_counts, len(labels)
                )
            )
            - labels
        )
        gradient = (
            np.append(
                np.bincount(term_indices, errors[row_indices] * log_counts, size)
                + _LASSO,
                errors.sum(),
            )
            + _RIDGE * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        parameters -= (
            0.1
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])
