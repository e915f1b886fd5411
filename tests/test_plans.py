"""Test the built-in queries against their reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    collect_rows,
    tiny_size_limits,
)
from tillwise.plans import discover_queries, get_query_sql
from tillwise.session import temporary_settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@dataclass
class QueryResults:
    data_dir: str
    outcomes: dict[str, Future]

    def of(self, name: str) -> pa.Table:
        return self.outcomes[name].result()

    def assert_matches_sql(self, name: str) -> None:
        assert_matches_sql(self.of(name), self.data_dir, get_query_sql(QUERIES[name]))


def run_selected_queries(request, spark, data_dir: str, settings: dict) -> QueryResults:
    """Run the queries for tests that use the calling fixture, concurrently since small queries are mostly idle."""

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        with temporary_settings(session, settings):
            return QUERIES[name](session, data_dir).toArrow()

    # The first streaming query would start the callback server itself, but concurrent queries would race.
    ensure_callback_server_started(spark.sparkContext._gateway)
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return QueryResults(
            data_dir, {name: pool.submit(run_query, name) for name in names}
        )


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def shop_results(request, spark, data_root):
    return run_selected_queries(request, spark, str(data_root / "sf0.01"), {})


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with tiny_size_limits():
        return run_selected_queries(request, spark, awkward_dir, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {}), {}
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_shop_tables(shop_results, name):
    shop_results.assert_matches_sql(name)


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_tables_on_large_data_code_paths(awkward_results, name):
    if name in QUERIES_WITH_SQL:
        awkward_results.assert_matches_sql(name)
    else:
        assert awkward_results.of(name).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_results, name):
    if name in QUERIES_WITH_SQL:
        empty_results.assert_matches_sql(name)
    else:
        assert collect_rows(empty_results.of(name)) == (
            [(None, None, 0, 0)] if name == "approx_distinct_clients" else []
        )
