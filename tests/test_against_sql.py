"""Check each built-in query against the reference SQL in its package's `sql` module, where defined."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylake.__main__ import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()


def get_reference_sql(name):
    module = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data):
    """Run the selected comparisons concurrently, since on small tables each spends most of its time waiting."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, odd_data), get_reference_sql(name), odd_data
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql_on_edge_cases(comparisons, name):
    comparisons[name].result()
