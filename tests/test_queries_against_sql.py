"""Verify that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gradedesk.queries.catalog import QUERIES
from gradedesk.queries.sql import duckdb_sql, has_duckdb_sql
from tests.support import LARGE_DATA_CONF, NON_UTC_CONF, assert_same_rows, run_sql

SETTINGS_BY_FOLDER = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_CONF | NON_UTC_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures of the selected queries' columns and rows. Small jobs mostly wait for Spark, so they run concurrently."""

    def run_query(name, folder, data_dir):
        session = spark.newSession()
        for setting, value in SETTINGS_BY_FOLDER[folder].items():
            session.conf.set(setting, value)
        result_df = QUERIES[name](session, data_dir)
        return result_df.dtypes, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, **case, data_dir=request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SETTINGS_BY_FOLDER)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_duckdb_sql(name)])
def test_query_matches_sql(request, results, name, folder):
    columns, rows = results[name, folder].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(folder), duckdb_sql(name)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
