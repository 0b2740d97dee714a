"""Test that the slicer cube computes exact distinct employer counts without shuffling one row per employer
and grouping set. All jobs are synthetic."""

import re
from itertools import product

from jobloom.analytics.dashboard import slicer_cube
from jobloom.schemas import JOBS
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    append_rows,
    make_df,
    get_physical_plan,
    settings,
    utc,
)


def count_shuffled_rows(node) -> int:
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_employers_are_not_shuffled_once_per_grouping_set(spark):
    jobs = [{"company": f"Employer {i}", "city": "Pune"} for i in range(1000)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cube_df = slicer_cube(make_df(spark, JOBS, jobs))
        assert [row.companies for row in cube_df.collect()] == [len(jobs)] * 16
    assert (
        len(jobs)
        <= count_shuffled_rows(cube_df._jdf.queryExecution().executedPlan())
        < 5 * len(jobs)
    )


def test_every_shuffle_key_includes_city(spark):
    exchanges = re.findall(
        "Exchange .*",
        get_physical_plan(slicer_cube(make_df(spark, JOBS, [{"company": "a"}]))),
    )
    assert exchanges and all(re.search(r"\bcity#", exchange) for exchange in exchanges)


def test_handles_nulls_empty_values_and_duplicate_rows(spark, tmp_path):
    values_by_column = {
        "scraped_at": [None, utc("2025-01-31T23:59:59"), utc("2025-02-01")],
        **dict.fromkeys(
            ("search_query", "city", "experience_level", "company"), [None, "", "a"]
        ),
    }
    jobs = [
        {
            "job_id": str(i % 50),
            "salary_min": i / 4 if i % 4 else None,
            **dict(zip(values_by_column, combination)),
        }
        for i, combination in enumerate(product(*values_by_column.values()))
        if i % 7 > 2
    ]
    jobs += [*jobs[::5], {}]
    append_rows(tmp_path, JOBS, jobs)
    assert_same_rows(
        slicer_cube(make_df(spark, JOBS, jobs)),
        run_reference_sql("slicer_cube", tmp_path),
    )
    assert slicer_cube(make_df(spark, JOBS, [])).isEmpty()
