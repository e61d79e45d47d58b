"""Tests that every query with a plain SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.plain_sql import has_plain_sql, load_plain_sql
from playmart.ready_made import discover_queries
from tests.compare import assert_matches_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(name)
}
NONDETERMINISTIC_COLUMNS = ("songplay_id", "first_file", "last_file", "file_no")


def compare(spark, name, data_dir):
    statement = load_plain_sql(name)
    header = statement.splitlines()[0]
    ignored_cols = [
        column
        for column in NONDETERMINISTIC_COLUMNS
        if header.startswith("-- Without") and column in header
    ]
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, statement, ignored_cols
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {}
        for case in cases:
            name, data = case["name"], case["data"]
            pool = stream_pool if name.startswith("stream_") else batch_pool
            futures[name, data] = pool.submit(
                compare, spark.newSession(), name, request.getfixturevalue(data)
            )
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize("data", ["rough_data", "small_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()
