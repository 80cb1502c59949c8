"""Test spelling variant grouping against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tallylake.llm import spelling
from tallylake.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_groups(counts, ratio):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return {
        w: (
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    }


def collect_variant_groups(words_df, **options):
    return {
        row[0]: tuple(row[1:])
        for row in spelling.group_variants(words_df, **options).collect()
    }


@pytest.mark.parametrize("block_letters", [200, 1 << 19])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_letters):
    rng = random.Random(1)
    random_words = (
        "".join(rng.choices("aaabbé￮😀\0", k=rng.randint(0, 7))) for _ in range(1200)
    )
    counts = {word: 2 ** rng.randint(0, 12) for word in random_words}
    counts |= {"c" * 70 + "d" * n: 2**n for n in range(20)} | {
        "e" * n + "c" * 70: 3 for n in range(20)
    }
    words_df = create_small_df(
        spark, list(counts.items()), "word string, n long"
    ).repartition(3)
    actual = collect_variant_groups(words_df, ratio=2, block_letters=block_letters)
    assert (
        actual == expected_groups(counts, 2)
        and actual["c" * 70 + "d"][1] == "c" * 70 + "d" * 19
    )


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        "Receive, " * 20 + "recieve RECEIVE2x",
        "receeve receeve Éléphant ÉLéphant éléphant short short",
    ]
    words_df = spelling.count_words(spelling.extract_words(documents(spark, texts)))
    assert collect_variant_groups(words_df) == {
        "receive": (None, "receive", 21, 1, None),
        "receeve": ("receive", "receive", 2, 1, 21),
        "Éléphant": (None, "Éléphant", 2, 0, None),
    }


def test_edge_case_rows_and_very_long_words(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "x" * 699_999)]).withColumns(
        {"word": F.lit(1), "n": F.lit("n")}
    )
    words_df = spelling.count_words(spelling.extract_words(docs), min_count=1)
    edge_cases_df = create_small_df(
        spark,
        [(None, 5), ("unknown", None), ("twice", 1), ("twice", 2)],
        "word string, n long",
    )
    actual = collect_variant_groups(
        words_df.union(edge_cases_df).withColumns(
            {"word_no": F.lit("x"), "block": F.lit("y")}
        )
    )
    assert {len(word): row[2:] for word, row in actual.items()} == {
        5: (3, 0, None),
        699_999: (1, 1, None),
        700_000: (1, 1, None),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_variant_groups(
            spelling.count_words(spelling.extract_words(documents(spark, [])))
        )
        == {}
    )
