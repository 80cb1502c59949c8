import itertools
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallylake.llm import deobfuscation, quality, queries, toxicity
from tallylake.llm.labels import in_fold, sample_labelled_examples
from tallylake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_corpus_df,
    documents,
    generate_text,
)

# Synthetic insults and their deliberately obfuscated spellings.
INSULTS = ("idiot", "stupid", "loser", "trash")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup1d": "stupid",
    "L0S3R": "loser",
    "tr@sh": "trash",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "stuuuuupid": "stupid",
    "id!ooooot!": "idiot!",
    "5 t u p 1 d": "stupid",
    "tr*sh": "trash",
    "id iot": "idiot",
    "s.t.u.p.i.d l.o.s.e.r": "stupid loser",
}


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{generate_text(n, 30)} {INSULTS[n // 5 % 4] if n % 5 == 0 else ''} {generate_text(-n, 30)}"
        for n in range(400)
    ]
    labels = make_corpus_df(
        spark, "labels", [(n, None, int(n % 5 == 0)) for n in range(400)]
    )
    return toxicity.train_toxicity(documents(spark, texts), labels)


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, toxicity_model):
    plain_texts = ["bada, 1999 or 3.50 kiko!", "a", "b", "c", "été à la 😀", ""]
    texts = [
        f"bada {obfuscated} kiko" for obfuscated in OBFUSCATED_INSULTS
    ] + plain_texts
    actual = collect_by_doc_id(
        deobfuscation.deobfuscate_texts(
            documents(spark, texts, 1), toxicity_model.characters
        )
    )
    expected = [
        f"bada {word} kiko" for word in OBFUSCATED_INSULTS.values()
    ] + plain_texts
    assert [actual[n].restored for n in range(len(texts))] == expected


def test_deobfuscation_handles_doubled_letters_separators_and_symbol_only_words(spark):
    # Synthetic insults and their deliberately obfuscated spellings.
    obfuscations = {
        "stuupid": "stupid",
        "id.iot": "idiot",
        "stu-pid": "stupid",
        "i. d. i. o. t.": "idiot.",
        "@$$": "ass",
    }
    plain_texts = ["stupid...idiot", "$15! +49 10-12 *** !!!", "a.", "b.", "c."]
    char_model = deobfuscation.train_character_model(
        documents(
            spark,
            [
                f"{generate_text(n, 10)} stupid idiot {generate_text(-n, 10)} ass"
                for n in range(200)
            ],
        )
    )
    texts = [f"bada {obfuscated} kiko" for obfuscated in obfuscations] + plain_texts
    actual = collect_by_doc_id(
        deobfuscation.deobfuscate_texts(documents(spark, texts, 1), char_model)
    )
    expected = [f"bada {word} kiko" for word in obfuscations.values()] + plain_texts
    assert [actual[n].restored for n in range(len(texts))] == expected


def test_deobfuscator_unpickles_on_worker_without_package():
    worker_script = "import pickle, sys; sys.modules['tallylake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(deobfuscation.Deobfuscator(None)),
        check=True,
    )


def test_viterbi_finds_min_cost_path(toxicity_model):
    costs = memoryview(toxicity_model.characters.value)

    def path_cost(path):
        total = sum(choice[2] for choice in path)
        context = 0
        for symbol in b"".join(choice[1] for choice in path) + b"\0":
            if symbol or context % 32:
                total = total + costs[context * 32 + symbol]
                context = (context * 32 + symbol) % 32**3
        return total

    for span in ("1d10t", "b a d 4", "l*$$$er", "r3-e-e|11"):
        best_path = min(
            itertools.product(*deobfuscation.build_lattice(span)), key=path_cost
        )
        assert deobfuscation.best_reading(span, costs) == "".join(
            choice[0] for choice in best_path
        )


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, toxicity_model):
    texts = [f"{generate_text(word, 40)} {word}" for word in OBFUSCATED_INSULTS] + [
        f"{generate_text(1, 100_000)} 1d10t",
        generate_text(2, 40),
    ]
    actual = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, texts), toxicity_model)
    )
    assert [actual[n].predicted for n in range(len(texts))] == [1] * (
        len(texts) - 1
    ) + [0]


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, toxicity_model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "idiot")]).withColumns(
        {"score": F.lit("mine"), "row": F.lit(7)}
    )
    filtered_df = toxicity.drop_toxic(docs, toxicity_model)
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, "mine", 7) for row in EDGE_CASE_ROWS
    )


def find_held_out_errors(spark, data_dir, query, label_col):
    """Return the class counts and misclassified rows of the held-out set."""
    scored_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    rows = scored_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    return Counter(row[label_col] for row in rows), [
        row for row in rows if row[label_col] != row.predicted
    ]


def test_toxicity_error_rates_on_held_out_documents(spark, large_data):
    class_counts, errors = find_held_out_errors(
        spark, large_data, queries.toxicity_scores, "toxic"
    )
    # Some junk documents are labelled toxic but retain none of their original words, so only prose labels are reliable.
    prose_false_negatives = [row for row in errors if row.toxic and row.quality]
    assert (
        len(prose_false_negatives) <= 0.05 * class_counts[1]
        and sum(row.toxic for row in errors) <= 0.1 * class_counts[1]
    )
    assert sum(not row.toxic for row in errors) <= 0.002 * class_counts[0]


def test_detects_held_out_toxic_documents_with_every_word_obfuscated(spark, large_data):
    docs, labels = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(docs, labels.filter(~in_fold(5, 0)))
    held_out = (
        docs.join(labels, "doc_id")
        .filter(in_fold(5, 0))
        .filter("toxic = 1 OR doc_id % 8 = 0")
        .collect()
    )
    obfuscators = {
        "plain": lambda word: word,
        "dotted": ".".join,
        "spaced": lambda word: " ".join(word) + "  ",
        "split": lambda word: f"{word[:2]} {word[2:]}".strip(),
    }
    texts = [
        re.sub(r"\w+", lambda match: obfuscate(match[0]), row.text)
        for obfuscate in obfuscators.values()
        for row in held_out
    ]
    actual = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, texts, 8), model)
    )
    cases = enumerate(itertools.product(obfuscators, held_out))
    flagged = Counter(
        (name, row.toxic) for n, (name, row) in cases if actual[n].predicted
    )
    assert all(
        flagged[name, 1] >= 0.85 * flagged["plain", 1] > 0 and flagged[name, 0] <= 1
        for name in obfuscators
    )


def test_quality_error_rates_on_held_out_documents(spark, large_data):
    class_counts, errors = find_held_out_errors(
        spark, large_data, queries.quality_scores, "quality"
    )
    assert all(
        sum(row.quality == label for row in errors) <= 0.05 * class_counts[label]
        for label in (0, 1)
    )


def test_sampling_respects_limit_and_drops_null_labels_and_duplicates(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "d"), (None, "e"), (6, "f")]
    )
    labels = make_corpus_df(
        spark,
        "labels",
        [(1, 0, 0), (2, 1, 0), (3, 0, 0), (4, None, 0), (None, 1, 0), (9, 1, 0)],
    )
    assert sorted(
        map(tuple, sample_labelled_examples(docs, labels, "quality", 10).collect())
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_examples(docs, labels, "toxic", 1).count() <= 1


def test_blockwise_knn_matches_brute_force_and_includes_ties(monkeypatch):
    monkeypatch.setattr(quality, "_PRODUCTS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    vectors = rng.random((40, 6))
    examples = rng.random((200, 6))
    labels = rng.integers(0, 2, 200)
    expected = []
    for vector in vectors:
        nearest = np.argsort(-(examples @ vector))[:7]
        expected.append(
            np.average(labels[nearest], weights=(examples[nearest] @ vector) ** 3)
        )
    assert quality.predict_knn(vectors, examples, labels, 7, 3) == pytest.approx(
        expected, abs=1e-3
    )
    assert quality.predict_knn(
        np.ones((1, 1)), np.ones((4, 1)), np.array([1, 0, 0, 0]), 1, 1
    ) == pytest.approx(0.25, abs=1e-3)


def test_score_quality_handles_edge_case_rows(spark):
    texts = [
        generate_text(n, 60) if n % 4 else "BUY!! NOW!! " * (10 + n) for n in range(40)
    ]
    labels = make_corpus_df(
        spark, "labels", [(n, int(n % 4 > 0), None) for n in range(40)]
    )
    model = quality.train_quality_model(
        documents(spark, [*texts, *EDGE_CASE_ROWS]), labels
    )
    docs = documents(
        spark, [(1, generate_text("new", 50)), (2, "WIN!! " * 30), *EDGE_CASE_ROWS]
    ).withColumn("score", F.lit("x"))
    scored_rows = quality.score_quality(docs, model).collect()
    actual = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (actual[1].predicted, actual[2].predicted) == (1, 0)
    assert actual[9001].score == actual[9002].score == pytest.approx(30.5 / 41)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    labels = make_corpus_df(spark, "labels", [])
    toxicity_clf = toxicity.train_toxicity(empty_df, labels)
    quality_clf = quality.train_quality_model(empty_df, labels)
    assert (
        toxicity.score_toxicity(empty_df, toxicity_clf).count()
        == quality.score_quality(empty_df, quality_clf).count()
        == 0
    )
    assert (
        toxicity.score_toxicity(documents(spark, ["idiot"]), toxicity_clf)
        .first()
        .predicted
        == 0
    )
    assert (
        quality.score_quality(documents(spark, ["bada"]), quality_clf).first().score
        == 0.5
    )
