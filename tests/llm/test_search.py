import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tallylake.llm import queries, sql
from tallylake.llm.search import quantize, search_top_k
from tallylake.session import create_small_df
from tests.llm.corpus import make_corpus_df

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def test_matches_brute_force_across_blocks_and_shards_with_ties(spark):
    rng = random.Random(0)
    terms = [0, 1, *range(10**12, 10**12 + 60)]
    vectors = {
        vec_id: {
            term: rng.randint(-2, 2)
            for term in terms
            if rng.random() < (0.9 if term < 2 else 0.05)
        }
        for vec_id in range(-20, 280)
    }
    vectors_df = create_small_df(
        spark,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ],
        SPARSE_VECTOR_SCHEMA,
    )
    expected = []
    for query_id in range(-20, 280, 4):
        scores = [
            (-sum(w * vector.get(t, 0) for t, w in vectors[query_id].items()), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(hit for hit in scores if hit[1] != query_id)[:7]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    result_df = search_top_k(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        k=7,
        block_rows=30,
        shard_rows=70,
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (6, []),
    ]
    rows += [(7, [0.5]), (7, [0.5]), (8, [0.0, 1.0, 9.0]), (None, [1.0])]
    embeddings = make_corpus_df(
        spark, "embeddings", [(*row, None) for row in rows]
    ).withColumn("terms", F.lit(1))
    vectors_df = quantize(embeddings)
    result_df = search_top_k(vectors_df.filter("vec_id < 6"), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 7, 256 * 128),
        (0, 2, 6, 0),
        (0, 3, 8, -256),
    ]
    assert (
        search_top_k(vectors_df, vectors_df.limit(0)).count()
        == search_top_k(vectors_df.limit(0), vectors_df).count()
        == 0
    )


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    large_weight = 256 * 12_000_000
    rows = {0: [1.0, 0.0], 1: [1.2e7, 0.0], 2: [0.5, 3e38], 3: [-3e38], 4: [0.25]}
    vectors_df = quantize(
        make_corpus_df(spark, "embeddings", [(*row, None) for row in rows.items()])
    )
    assert sorted(
        map(
            tuple,
            search_top_k(vectors_df.filter("vec_id < 2"), vectors_df, k=2).collect(),
        )
    ) == [
        (0, 1, 1, 256 * large_weight),
        (0, 2, 2, 256 * 128),
        (1, 1, 0, 256 * large_weight),
        (1, 2, 2, 128 * large_weight),
    ]
    with pytest.raises(Exception, match="0 and 3 overflows"):
        search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, k=4).collect()


def test_nearest_embeddings_matches_reference_sql(spark, large_data):
    conn = duckdb.connect()
    conn.read_parquet(f"{large_data}/embeddings.parquet").create_view("embeddings")
    expected = sorted(conn.sql(sql.NEAREST_EMBEDDINGS).fetchall())
    assert (
        expected
        and sorted(map(tuple, queries.nearest_embeddings(spark, large_data).collect()))
        == expected
    )
