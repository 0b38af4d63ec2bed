"""Test that each query matches its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.sql import run_sql, get_reference_sql
from tests.support.tables import assert_rows_equal, collect_rows
from threadpulse.queries.catalog import get_all_queries

QUERIES_WITH_SQL = [
    query for query in get_all_queries().values() if get_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in get_all_queries().values() if not get_reference_sql(query)
]


@pytest.fixture(scope="module", params=["empty", "awkward", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each uses only one core on small tables."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.dtypes, collect_rows(result_df)

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, results, query):
    expected = run_sql(get_reference_sql(query), data_dir)
    dtypes, rows = results[query].result()
    assert dtypes == spark.createDataFrame(expected.schema.empty_table()).dtypes
    assert_rows_equal(rows, collect_rows(expected))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, query
):
    assert_rows_equal(query(spark, empty_dir), [])
