import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm import wand
from tallylake.llm.contamination import drop_contaminated, find_leaks
from tallylake.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_corpus_df,
    documents,
    generate_text,
)


@pytest.mark.parametrize("threshold", [0.3, 1.0, 2.0, 3.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((30, 900)) ** 8 * (rng.random((30, 900)) < rng.random((30, 1)))
    weights[:, 0], weights[:, 300:340] = 0.01, weights[:, 300:340] * 3
    terms, entries = np.nonzero(weights)
    index = wand.build_index(terms, entries, weights[terms, entries])
    for size in (1, 2, 5, 12, 30):
        query = rng.choice(30, size, replace=False)
        scores = weights[query].sum(axis=0)
        expected = {
            entry: score for entry, score in enumerate(scores) if score >= threshold
        }
        assert dict(wand.retrieve(index, query, threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [1_000_000, 250])
def test_detects_leaks_regardless_of_offset_case_and_small_edits(spark, shard_words):
    items = [
        generate_text(f"item{n}", length) for n, length in enumerate((6, 20, 55, 400))
    ]
    edited = items[2].split()
    edited[10] = edited[40] = "changed"
    texts = [
        f"{generate_text(n, 13 * n)} {items[n % 4]} {generate_text(-n, 50)}"
        for n in range(24)
    ]
    texts += [
        items[1].upper().replace(" ", ",\n"),
        " ".join(edited),
        f"{items[0]} {generate_text(1, 50_000)} {items[2]}",
    ]
    texts += [
        generate_text("clean", 5000),
        " ".join(items[2].split()[:8]),
        " ".join(reversed(items[2].split())),
    ]
    benchmark = make_corpus_df(
        spark, "benchmark", [*enumerate(items), (1, items[1]), (7, None), (8, "?!")]
    )
    actual = collect_by_doc_id(
        find_leaks(documents(spark, texts), benchmark, shard_words=shard_words)
    )
    leaked_ids = [[leak.item_id for leak in actual[n].leaks] for n in range(len(texts))]
    assert leaked_ids == [[n % 4] for n in range(24)] + [[1], [2], [0, 2], [], [], []]


def test_short_question_is_flagged_only_with_its_answer(spark):
    short_question = generate_text("short", 10)
    long_question = generate_text("long", 30)
    answer = generate_text("answer", 8)
    items = [(1, short_question, answer), (2, long_question, "ba")]
    benchmark = create_small_df(
        spark, items, "item_id long, question string, answer string"
    )
    actual = collect_by_doc_id(
        find_leaks(
            documents(
                spark,
                [short_question, f"Q: {short_question}? A: {answer}", long_question],
            ),
            benchmark,
        )
    )
    assert [actual[n].contaminated for n in range(3)] == [False, True, True]
    assert [tuple(actual[n].leaks[0])[2:] for n in (1, 2)] == [(1.0, 1.0), (1.0, 0.0)]


def test_long_question_or_answer_alone_is_flagged_regardless_of_item_length(spark):
    question = generate_text("question", 15)
    answer = generate_text("answer", 13)
    short_question = generate_text("short", 12)
    items = [
        (1, question, generate_text(1, 50)),
        (2, generate_text(2, 300), answer),
        (3, short_question, generate_text(3, 50)),
    ]
    benchmark = create_small_df(
        spark, items, "item_id long, question string, answer string"
    )
    texts = [
        f"{generate_text(4, 70)} {part} {generate_text(5, 70)}"
        for part in (question, answer, short_question)
    ]
    actual = collect_by_doc_id(find_leaks(documents(spark, texts), benchmark))
    leaks = [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in actual[n].leaks
        ]
        for n in range(3)
    ]
    assert leaks == [[(1, 1.0, 0.0)], [(2, 0.0, 1.0)], []]


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        (1, "Zugzwang?", "Chess"),
        (2, None, "Antidisestablishment"),
        (3, "长江的源头在哪个省？", "青海省"),
    ]
    benchmark = create_small_df(
        spark, items, "item_id long, question string, answer string"
    )
    texts = [
        "zugzwang: chess",
        "ANTIDISESTABLISHMENT",
        "问题：长江的源头在哪个省?青海省。谢谢",
        "zugzwang",
        "chess",
        "长江很长",
    ]
    actual = collect_by_doc_id(find_leaks(documents(spark, texts, 1), benchmark))
    assert [[leak.item_id for leak in actual[n].leaks] for n in range(len(texts))] == [
        [1],
        [2],
        [3],
        [],
        [],
        [],
    ]


def test_precision_and_recall_on_edited_items_against_brute_force(spark):
    def is_leaked(item, text):
        trigrams = set(zip(text, text[1:], text[2:]))
        matched_positions = {
            start + n
            for start, trigram in enumerate(zip(item, item[1:], item[2:]))
            if trigram in trigrams
            for n in range(3)
        }
        halves = range((len(item) + 1) // 2), range((len(item) + 1) // 2, len(item))
        overlaps = [
            len(matched_positions.intersection(half)) / len(half) for half in halves
        ]
        return min(overlaps) >= 0.6 or any(
            len(half) >= 13 and overlap >= 0.8
            for half, overlap in zip(halves, overlaps)
        )

    rng = random.Random(0)
    items = [generate_text(f"item{n}", 12 + n).split() for n in range(50)]
    texts = []
    for n in range(400):
        edited = [
            word if rng.random() > n / 1000 else "changed" for word in items[n % 50]
        ]
        texts.append(
            [
                *generate_text(n, n % 150).split(),
                *edited,
                *generate_text(-n, 30).split(),
            ]
        )
    benchmark = make_corpus_df(
        spark, "benchmark", list(enumerate(map(" ".join, items)))
    )
    rows = find_leaks(documents(spark, list(map(" ".join, texts))), benchmark).collect()
    expected = {
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if is_leaked(item, text)
    }
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert (
        200 < len(expected) < 400
        and actual <= expected
        and len(actual) >= 0.99 * len(expected)
    )


def test_edge_case_rows_and_empty_tables(spark):
    item = generate_text("item", 20)
    benchmark = make_corpus_df(spark, "benchmark", [(None, item)])
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, item)]).withColumns(
        {"leaks": F.lit(1), "contaminated": F.lit("no")}
    )
    assert Counter(map(tuple, drop_contaminated(docs, benchmark).collect())) == Counter(
        (*r, 1, "no") for r in EDGE_CASE_ROWS
    )
    assert (
        drop_contaminated(docs, make_corpus_df(spark, "benchmark", [])).count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert find_leaks(documents(spark, []), benchmark).count() == 0
