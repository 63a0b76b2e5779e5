"""Test the named queries against their reference SQL and on empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cartwake.catalog import PACKAGES, get_all_queries, get_package_queries
from cartwake.session import settings
from cartwake.sources.raw import MissingCustomersError
from tests.compare import assert_same_rows, run_sql
from tests.shop import LARGE_DATA_CONF, write_tables

QUERIES = get_all_queries()
QUERIES_REQUIRING_CUSTOMER_FILES = (
    "load_customer_files",
    "promotion_daily_job",
    "trend_daily_job",
    "daily_run_counts",
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for package in PACKAGES
    if find_spec(f"cartwake.{package}.sql")
    for module in [import_module(f"cartwake.{package}.sql")]
    for name in get_package_queries(package)
    if hasattr(module, name.upper())
}


class QueryResults:
    """Query results for one data directory. The queries are small, so they run concurrently."""

    def __init__(self, spark, data_dir, query_names):
        def run_query(name):
            result_df = QUERIES[name](spark, data_dir)
            return result_df.columns, result_df.collect()

        self._data_dir = data_dir
        with ThreadPoolExecutor(6) as pool:
            self._runs = {name: pool.submit(run_query, name) for name in query_names}

    def rows(self, name):
        return self._runs[name].result()[1]

    def assert_matches_sql(self, name):
        columns, rows = self._runs[name].result()
        expected_columns, expected_rows = run_sql(REFERENCE_SQL[name], self._data_dir)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)


@pytest.fixture(scope="module")
def on_sample_shop(spark, data_root):
    return QueryResults(spark, str(data_root / "sf0.001"), REFERENCE_SQL)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    ):
        return QueryResults(spark, odd_dir, REFERENCE_SQL)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return QueryResults(spark, write_tables(tmp_path_factory.mktemp("empty")), QUERIES)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(on_sample_shop, name):
    on_sample_shop.assert_matches_sql(name)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_key_splitting(on_odd_rows, name):
    on_odd_rows.assert_matches_sql(name)


def test_preview_returns_ten_published_rows(spark, odd_dir):
    preview_counts = Counter(
        map(tuple, QUERIES["published_output_preview"](spark, odd_dir).collect())
    )
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        run_sql(REFERENCE_SQL["enriched_activity"], odd_dir)[1]
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_CUSTOMER_FILES)
def test_raises_when_customer_files_are_missing(on_empty_tables, name):
    with pytest.raises(MissingCustomersError, match="prod"):
        on_empty_tables.rows(name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_CUSTOMER_FILES]
)
def test_runs_on_empty_tables(on_empty_tables, name):
    if name in REFERENCE_SQL:
        on_empty_tables.assert_matches_sql(name)
    else:
        assert on_empty_tables.rows(name) == []
