"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import AS_ON_A_CLUSTER, to_multiset, run_sql, settings
from touchloom.queries.catalog import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]


@pytest.fixture(scope="class")
def folder(request) -> str:
    return request.getfixturevalue(request.cls.data)


@pytest.fixture(scope="class")
def results(request, spark, folder) -> dict[str, Future]:
    """Run the class's selected queries concurrently, as a single query leaves most cores idle."""
    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    with settings(spark, request.cls.settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def assert_matches_sql(results: dict[str, Future], name: str, folder: str) -> int:
    actual = results[name].result()
    expected = run_sql(SQL_STATEMENTS[name], folder)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    return expected.num_rows


class TestOnSampleData:
    data, settings = "sample_folder", {}

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_returns_expected_rows(self, results, folder, name):
        assert assert_matches_sql(results, name, folder) > 0


class TestOnOddRowsWithSaltingAndSlicing(TestOnSampleData):
    data, settings = "odd_folder", AS_ON_A_CLUSTER


class TestOnEmptyTables:
    data, settings = "empty_folder", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_expected_rows(self, results, folder, name):
        if SQL_STATEMENTS[name]:
            assert_matches_sql(results, name, folder)
        else:
            assert results[name].result().num_rows == 0
