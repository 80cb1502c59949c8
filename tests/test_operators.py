import datetime as dt
import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.operators import calendar, graphs, joins, ranking, shaping, versions
from tests.support import collect_by_key, day, make_df, rows, settings

VERSIONED_SCHEMA = "key string, version int, value string"


@hypothesis_settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "A", "", "b"]), st.sampled_from([None, "x", "y"])
        ),
        max_size=12,
    ),
    st.randoms(),
)
def test_versioned_upserts_in_any_order_match_full_rebuild(spark, records, rng):
    versioned_rows = [
        (key, version, value) for version, (key, value) in enumerate(records)
    ]
    expected = sorted({row[0]: row for row in versioned_rows}.values())
    rng.shuffle(versioned_rows)
    target_df = make_df(spark, VERSIONED_SCHEMA, [])
    for batch in (versioned_rows[::2], versioned_rows[1::2], versioned_rows[::2]):
        changes_df = versions.latest_per_key(
            make_df(spark, VERSIONED_SCHEMA, batch), ["key"], ["version"]
        )
        target_df = make_df(
            spark,
            VERSIONED_SCHEMA,
            rows(versions.upsert(target_df, changes_df, ["key"], ["version"])),
        )
    assert rows(target_df) == expected


def test_unversioned_upsert_overwrites_newer_row_even_with_nulls(spark):
    target_df = make_df(spark, VERSIONED_SCHEMA, [("a", 9, "x"), ("b", 9, "x")])
    changes_df = make_df(spark, VERSIONED_SCHEMA, [("a", 1, None), ("c", 1, "y")])
    assert rows(versions.upsert(target_df, changes_df, ["key"])) == [
        ("a", 1, None),
        ("b", 9, "x"),
        ("c", 1, "y"),
    ]


def test_null_and_duplicate_keys_are_violations(spark):
    keys_df = make_df(spark, "key string", [("a",), ("a",), ("",), (None,)])
    assert rows(versions.key_violations(keys_df, ["key"])) == [("a", 2), (None, 1)]
    with pytest.raises(versions.KeyViolationError):
        versions.assert_unique_key(keys_df, ["key"], "keys")


def test_join_expand_and_lookup_value_differ_on_null_keys_and_multiple_matches(spark):
    facts_df = make_df(spark, "key string", [("one",), ("two",), ("none",), (None,)])
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("one", 1), ("one", 1), ("one", None), ("two", 1), ("two", 2), (None, 3)],
    )
    assert rows(
        joins.join_expand(facts_df, lookup_df.distinct(), "key", ["value"])
    ) == [("none", None), ("one", 1), ("one", None), ("two", 1), ("two", 2), (None, 3)]
    result_df = joins.lookup_value(facts_df, lookup_df, ["key"], "value")
    assert collect_by_key(result_df, "key", "value", "match_count") == {
        "one": (1, 1),
        "two": (None, 2),
        "none": (None, 0),
        None: (None, 0),
    }
    with pytest.raises(PySparkException, match="Conflicting value for two"):
        joins.lookup_value(facts_df, lookup_df, ["key"], "value", strict=True).collect()


def test_union_with_schema_drift_preserves_all_columns_and_values(spark):
    union_df = joins.union_with_schema_drift(
        make_df(spark, "id bigint, old int", [(1, 2)]),
        make_df(spark, "new int, id string", [(3, "T1")]),
    )
    assert rows(union_df, "id", "old", "new") == [("1", 2, None), ("T1", None, 3)]


@pytest.mark.parametrize("limit_threshold", ["1000", "1"])
def test_top_n_keeps_ties_with_and_without_salting(spark, limit_threshold):
    scores_df = make_df(
        spark, "name string, score int", list(zip("abcdef", [9, 7, 7, 7, 1, None]))
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold}
    ):
        assert collect_by_key(
            ranking.top_n_with_ties(scores_df, [], "score", 2), "name", "rank"
        ) == {"a": 1, "b": 2, "c": 2, "d": 2}
        assert ranking.top_n_with_ties(scores_df, [], "score", 0).isEmpty()


def test_percentiles_are_exact_at_the_boundary(spark):
    histogram_df = make_df(
        spark, "value int, frequency bigint", [(None, 50), (1, 50), (2, 45), (3, 5)]
    )
    result_df = ranking.with_percentiles(
        histogram_df, [], "value", {"p50": 50, "p95": 95, "p96": 96}
    )
    assert set(rows(result_df, "p50", "p95", "p96")) == {(1, 2, 3)}


def test_calendar_covers_six_years(spark):
    calendar_df = calendar.calendar_table(spark)
    assert calendar_df.count() == 2191
    assert rows(calendar_df.filter("calendar_date = '2024-02-29'")) == [
        (
            day("2024-02-29"),
            2024,
            2,
            "February",
            "Feb",
            "Q1",
            "2024 Q1",
            "Feb24",
            day("2024-02-29"),
        )
    ]
    with pytest.raises(ValueError, match="before it starts"):
        calendar.date_spine(spark, day("2024-01-02"), day("2024-01-01"))


def test_fill_gaps_includes_groups_with_only_null_periods(spark):
    series_df = make_df(
        spark,
        "name string, month int, value int",
        [("a", 2, 7), ("a", None, 8), (None, None, 9)],
    )
    assert rows(
        calendar.fill_gaps(series_df, ["name"], "month", F.lit(1), F.lit(3))
    ) == [
        ("a", 1, None),
        ("a", 2, 7),
        ("a", 3, None),
        (None, 1, None),
        (None, 2, None),
        (None, 3, None),
    ]


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(70)]
    cycle = [("tail", "r0"), *[(f"r{i}", f"r{(i + 1) % 3}") for i in range(3)]]
    result_df = graphs.resolve_roots(
        make_df(spark, "node string, parent string", [*chain, *cycle, ("alone", None)])
    )
    expected = {f"n{i}": ("n70", 70 - i) for i in range(70)} | {
        node: (None, None) for node, _ in cycle
    }
    assert collect_by_key(result_df, "node", "root", "depth") == expected | {
        "alone": ("alone", 0)
    }


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *[(rng.randrange(100, 220), rng.randrange(100, 220)) for _ in range(80)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        rows(graphs.connected_components(make_df(spark, "left int, right int", edges)))
        == expected
    )


def test_enforce_types_rounds_half_to_even_and_rejects_invalid_input(spark):
    df = make_df(
        spark, "count string, other string", [("2.5", "x"), ("3.5", "x"), (None, "x")]
    )
    assert rows(shaping.enforce_types(df, {"count": "bigint"})) == [
        (2, "x"),
        (4, "x"),
        (None, "x"),
    ]
    with pytest.raises(PySparkException, match="other must be date, but holds x"):
        shaping.enforce_types(df, {"other": "date"}).collect()
    with pytest.raises(ValueError, match="Missing columns"):
        shaping.enforce_types(df, {"absent": "date"})


def test_refresh_window_truncates_to_dates_and_excludes_end(spark):
    dates_df = make_df(
        spark, "day date", [("2023-12-31",), ("2024-01-01",), ("2024-02-01",), (None,)]
    )
    filtered_df = shaping.filter_date_window(
        dates_df, "day", dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 2, 1, 12)
    )
    assert rows(filtered_df) == [(day("2024-01-01"),)]


def test_columns_are_renamed_reordered_and_conformed(spark):
    df = make_df(
        spark,
        "a string, `CCRate(USD)` string, c string, d string",
        [("1", "2", None, "4")],
    )
    assert shaping.reorder_columns(df, ["d", "a"]).columns == [
        "d",
        "CCRate(USD)",
        "c",
        "a",
    ]
    for renames in ({"absent": "x"}, {"a": "c"}):
        with pytest.raises(ValueError):
            shaping.rename_columns(df, renames)
    conformed_df = shaping.conform_column(df, "rate", ["c", "CCRate(USD)"], F.lit(None))
    conformed_df = shaping.conform_column(
        conformed_df, "currency", ["Curr"], F.lit("USD")
    )
    assert rows(conformed_df, "rate", "currency") == [("2", "USD")]
    assert rows(
        shaping.conform_column(df, "a", ["d"], F.lit(None), strict=False), "a"
    ) == [("1",)]
    with pytest.raises(PySparkException, match="several"):
        shaping.conform_column(df, "a", ["d"], F.lit(None)).collect()
