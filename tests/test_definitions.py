"""Test that every query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobloom.queries.catalog import get_all_queries
from jobloom.queries.definitions import list_sql_names
from tests.helpers import assert_same_rows, run_reference_sql, collect_dicts

DEFINED_QUERIES = [name for name in get_all_queries() if name in list_sql_names()]
UNDEFINED_QUERIES = [name for name in get_all_queries() if name not in DEFINED_QUERIES]


@pytest.fixture(scope="module")
def answers(request, spark, odd_dir, sample_dir, empty_dir):
    """Yield futures of the Spark and DuckDB results for each selected test case.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    data_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}

    def run_case(name, tables):
        rows = collect_dicts(
            get_all_queries()[name](spark.newSession(), data_dirs[tables])
        )
        return rows, (
            run_reference_sql(name, data_dirs[tables])
            if name in DEFINED_QUERIES
            else None
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_query_matches_reference_sql(answers, name, tables):
    rows, expected = answers[name, tables].result()
    assert expected or tables != "odd"
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", UNDEFINED_QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_queries_without_reference_sql_handle_empty_tables(answers, name, tables):
    expected_counts = {
        "export_bundle": 8,
        "analyze_warehouse": 8,
        "approx_distinct_overview": 1,
        "etl_each_raw_file": 1,
    }
    rows, _ = answers[name, tables].result()
    assert len(rows) == expected_counts.get(name, 0)
