"""Test that each query with a SQL definition returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reelwise.queries.catalog import Query, all_queries, sql_definition
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [query for query in all_queries().values() if sql_definition(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one query on small tables leaves most cores idle."""

    def assert_query_matches_sql(query: Query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), sql_definition(query), data_dir)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for test in selected_tests:
        query, fixture_name = (
            test.callspec.params[name] for name in ("query", "folder")
        )
        futures[test.name] = pool.submit(
            assert_query_matches_sql, query, request.getfixturevalue(fixture_name)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, comparisons, query, folder):
    comparisons[request.node.name].result()
