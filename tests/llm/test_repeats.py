import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm import repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)


def brute_force_repeats(texts, min_words):
    """Return each text's words after deduplication and the number of its words covered by repeated n-grams."""
    tokenized = [words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[i : i + min_words]) for i in range(len(tokens) - min_words + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    results = []
    for tokens, ngrams in zip(tokenized, ngrams_by_doc):
        removed, repeated = set(), set()
        for i, ngram in enumerate(ngrams):
            removed.update(range(i, i + min_words) if ngram in seen else ())
            repeated.update(range(i, i + min_words) if counts[ngram] > 1 else ())
            seen.add(ngram)
        results.append(
            ([word for i, word in enumerate(tokens) if i not in removed], len(repeated))
        )
    return results


@pytest.mark.parametrize("block", [5, 8192])
def test_matches_brute_force_on_overlapping_repeats(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "_BLOCK_SUFFIXES", block)
    rng = random.Random(block)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(150)]
    texts += [texts[3]] * 40 + ["a " * 100, "a b " * 30]
    actual = collect_by_doc_id(
        repeats.remove_repeated_passages(
            documents(spark, texts), min_words=8, seed_words=3
        )
    )
    assert [
        (words(actual[n].text), actual[n].repeated_words) for n in range(len(texts))
    ] == brute_force_repeats(texts, 8)


def test_removes_exact_50_word_repeat_and_keeps_49_word_repeat(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("shorter", 49)
    texts = [
        f"A1 {passage} A2 {short_passage} A3",
        f"B1\n{passage.upper()}\tB2 {short_passage} B3",
        f"C1 {passage}\n",
        passage,
    ]
    actual = collect_by_doc_id(
        repeats.remove_repeated_passages(documents(spark, texts))
    )
    assert [actual[n].text for n in range(4)] == [
        texts[0],
        f"B1\nB2 {short_passage} B3",
        "C1",
        "",
    ]
    assert [actual[n].repeated_words for n in range(4)] == [50] * 4
    assert [tuple(span) for span in actual[1].removed_spans] == [(1, 51)] and actual[
        0
    ].removed_words == 0


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    passage = generate_text("passage", 60)
    rows = [
        *EDGE_CASE_ROWS,
        (None, passage),
        (9100, f"x {passage}"),
        (9100, f"x {passage}"),
    ]
    conflicting_df = documents(spark, rows).withColumns(
        {name: F.lit(1) for name in ("spans", "digest", "n_words")}
    )
    actual = Counter(
        (row.doc_id, row.text)
        for row in repeats.remove_repeated_passages(conflicting_df).collect()
    )
    assert actual == Counter([*EDGE_CASE_ROWS, (None, ""), *rows[-2:]])
    assert repeats.remove_repeated_passages(documents(spark, [])).count() == 0
