import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.llm.mixing import mix_documents, plan_mix
from tallylake.llm.totals import with_running_totals
from tallylake.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 6000, 100, 1500, 2400 and 0 words, weighted 1, 2, 3, 1 and 2 in code point order."""
    doc_counts = [("B", 600), ("a", 10), ("b", 150), ("é", 240)]
    sources = [source for source, count in doc_counts for _ in range(count)]
    rows = [
        (n, "w " * (5 if n % 2 else 15), source) for n, source in enumerate(sources)
    ] + [(-1, None, None)]
    return create_small_df(spark, rows, SOURCE_DOCS_SCHEMA).repartition(3)


def test_running_totals_span_range_partitions_for_skewed_key(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.randint(0, 9))
        for n in range(500)
    ]
    df = create_small_df(spark, rows, "key string, n int, value long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_running_totals(
            df, [F.col("n")], {"total": F.col("value")}, ["key"]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {
        n: sum(value for other_key, m, value in rows if other_key == key and m <= n)
        for key, n, _ in rows
    }
    assert {row.n: row.total for row in actual} == expected


def test_plan_approximates_targets_capped_at_three_epochs(docs):
    plan = plan_mix(docs).collect()
    # Sources a and b are capped at 300 and 4500 words; the other non-empty sources split the remaining 5200 evenly.
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(
        {"B": 2600, "a": 300, "b": 4500, "é": 2600, None: 0}
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 30
        )
    assert 10_000 - 15 < sum(row.taken for row in plan) <= 10_000
    assert all(row.taken <= 3 * row.size for row in plan)
    assert sorted(plan) == sorted(plan_mix(docs.coalesce(1)).collect())


def test_mix_matches_sequential_weighted_fair_queuing(docs):
    targets = {
        row.source: row.target for row in plan_mix(docs, budget_share=0.8).collect()
    }
    shuffled = (
        docs.filter("text IS NOT NULL")
        .orderBy(F.xxhash64(F.lit(0), "doc_id", F.xxhash64("text")))
        .collect()
    )
    queues = {
        source: [row for row in shuffled if row.source == source] * 3
        for source in targets
    }
    emitted_words, expected = Counter(), []

    def virtual_finish_key(source):
        return (emitted_words[source] + len(words(queues[source][0].text))) / targets[
            source
        ], queues[source][0].doc_id

    while emitted_words.total() <= 8000:
        row = queues[min(filter(queues.get, queues), key=virtual_finish_key)].pop(0)
        expected.append((emitted_words.total(), row.doc_id))
        emitted_words[row.source] += len(words(row.text))
    mix = mix_documents(docs, budget_share=0.8).collect()
    assert sorted((row.position, row.doc_id) for row in mix) == expected[:-1]


def test_sources_with_few_long_documents_are_within_one_percent_of_target(
    spark, data_root
):
    sources = (
        queries.source_mix(spark, f"{data_root}/sf0.001")
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert [taken for _, _, taken in sources] == pytest.approx(
        [target for _, target, _ in sources], rel=0.01
    )


def test_mix_prefixes_match_target_proportions(spark, docs):
    weights = create_small_df(spark, [("B", 1), ("b", 3)], "source string, weight int")
    mix = sorted(
        mix_documents(docs, weights, budget_share=0.4).collect(),
        key=lambda row: row.position,
    )
    sizes = [len(words(row.text)) for row in mix]
    assert [row.position for row in mix] == [0, *itertools.accumulate(sizes[:-1])]
    assert {(row.source, row.epoch) for row in mix} <= {
        ("B", 0),
        ("b", 0),
        ("b", 1),
        ("b", 2),
    }
    for end in (50, 200, len(mix)):
        assert sum(
            size for row, size in zip(mix[:end], sizes) if row.source == "B"
        ) == pytest.approx(sum(sizes[:end]) / 4, abs=20)


def test_edge_case_rows_and_empty_input(spark):
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "size": F.lit("mine"),
        "epoch": F.lit("mine"),
    }
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    planned = Counter(
        (row.doc_id, row.size, row.taken) for row in plan_mix(docs).collect()
    )
    assert planned == Counter(
        (doc_id, len(words(text)), len(words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    mixed = Counter(
        (row.doc_id, row.text, row.size, row.epoch)
        for row in mix_documents(docs).collect()
    )
    assert mixed == Counter(
        (*row, "mine", 0) for row in EDGE_CASE_ROWS if words(row[1])
    )
    assert plan_mix(docs.limit(0)).count() == 0
