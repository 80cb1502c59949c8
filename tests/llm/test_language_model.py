import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.llm import language_model, queries
from tallylake.llm.language_model import (
    NUM_SLOTS,
    SOFTMAX_WIDTH,
    score_texts,
    train_language_model,
)
from tallylake.llm.words import combine
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)


def tokens(text):
    return [*words(text), None]


def test_base_scores_match_unigram_counts_including_non_broadcast_tokens(spark):
    train_texts = [generate_text(seed, 80) for seed in range(60)] + [
        None,
        "",
        "The the\tTHE",
    ]
    eval_rows = [
        *enumerate(train_texts),
        (100, generate_text("new", 200)),
        *EDGE_CASE_ROWS,
    ]
    model = train_language_model(
        documents(spark, train_texts), rounds=1, max_frequent=500
    )
    assert model.rare.count() > 1000
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id or 0,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokens(text)
            ),
        )
        for doc_id, text in eval_rows
    ]
    conflicting_df = documents(spark, eval_rows).withColumns(
        {name: F.lit(1) for name in ("score", "row", "rare")}
    )
    result = score_texts(conflicting_df, model).collect()
    actual = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score) for row in result
    ]
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0
        for row in result
    )


def test_model_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    phrases = [generate_text(seed, 4) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(1500)]
    model = train_language_model(documents(spark, texts[1:]))
    shuffled = " ".join(rng.sample(texts[0].split(), 120))
    actual = collect_by_doc_id(
        score_texts(documents(spark, [texts[0], shuffled]), model)
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[1].score < actual[0].base_score < 2 * actual[0].score

    scorer = language_model._Scorer(
        language_model.Vocabulary(*model.vocabulary.value), model.weights.value
    )
    sequences = np.column_stack(
        (np.full((NUM_SLOTS, 3), [5, 9, 2]), np.arange(NUM_SLOTS))
    ).reshape(-1)
    probs = np.ones(len(sequences))
    for batch, _, exp_scores, target in scorer.softmaxes(
        sequences, sequences, np.full(NUM_SLOTS, 4)
    ):
        probs[batch] *= exp_scores[np.arange(len(exp_scores)), target] / np.maximum(
            exp_scores.sum(axis=1), 1e-30
        )
    assert probs[3::4].sum() == pytest.approx(1, abs=1e-4)


def test_scores_match_per_token_reference_implementation(spark):
    train_texts = [generate_text(seed % 40, 60) for seed in range(200)]
    model = train_language_model(documents(spark, train_texts), max_frequent=2000)
    vocabulary = language_model.Vocabulary(*model.vocabulary.value)
    weights = model.weights.value.astype(float)
    counts = Counter(token for text in train_texts for token in tokens(text))
    mass = vocabulary.mass.reshape(SOFTMAX_WIDTH, SOFTMAX_WIDTH)

    def softmax(features, offset, priors, target):
        exp_scores = priors * np.exp(
            sum(
                weights[((int(feature[0]) >> 8) + offset) % len(weights)]
                for feature in features
            )
        )
        return exp_scores[target] / exp_scores.sum()

    def reference_score(text):
        hashes, shapes, _ = language_model._tokenize(pa.array([text]))
        slots = language_model._Scorer(vocabulary, weights).slots(hashes, shapes)[0]
        history = np.append([-1] * 3, hashes).view(np.uint64)
        log_prob = 0.0
        for i, (token, slot) in enumerate(zip(tokens(text), slots)):
            features = [
                reduce(
                    combine,
                    [history[3 + i - lag] for lag in lags],
                    np.array([feature_id], np.uint64),
                )
                for feature_id, lags in enumerate(language_model.FEATURES, 1)
            ]
            group, member = divmod(int(slot), SOFTMAX_WIDTH)
            slot_prob = softmax(
                features, SOFTMAX_WIDTH, mass.sum(axis=1), group
            ) * softmax(features, group, mass[group], member)
            log_prob += math.log10(
                slot_prob * (counts[token] + 0.5) / mass[group, member]
            )
        return log_prob

    texts = [train_texts[0], generate_text("new", 100), ""]
    actual = collect_by_doc_id(score_texts(documents(spark, texts), model))
    assert [actual[n].score for n in range(3)] == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


def test_model_is_independent_of_partitioning(spark):
    texts = [generate_text(seed, 100) for seed in range(300)]
    first, second = (
        train_language_model(documents(spark, texts, num_partitions), table_bits=7)
        for num_partitions in (1, 5)
    )
    assert first.weights.value.any() and np.array_equal(
        first.weights.value, second.weights.value
    )


def test_distinguishes_context_words_that_share_a_slot(spark):
    # The two words share a slot: they have the same prefix and suffix, and more frequent words outnumber the slots.
    frequent_words = " ".join(f"w{n}" for n in range(NUM_SLOTS))
    model = train_language_model(
        documents(spark, [frequent_words] * 120 + ["abxz w1", "abyz w2"] * 100)
    )
    actual = collect_by_doc_id(
        score_texts(
            documents(spark, ["abxz w1", "abyz w1", "abyz w2", "abxz w2"]), model
        )
    )
    assert (
        actual[0].score > actual[1].score + 0.3
        and actual[2].score > actual[3].score + 0.3
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    held_out = (
        queries.language_model_scores(spark, small_data).filter("held_out").collect()
    )
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.95 * len(held_out) > 100
    )


def test_empty_training_and_scoring_inputs(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_texts(documents(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    ) and row.score < 0
    assert score_texts(documents(spark, []), model).count() == 0
