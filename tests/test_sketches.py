"""Test that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from jobloom.analytics import sketches
from jobloom.queries import dashboard, market, salaries
from jobloom.schemas import JOBS, RAW_POSTINGS
from jobloom.sources.tables import DataFolder
from tests import odd_tables
from tests.helpers import collect_dicts, read_stored_rows, utc, values


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write the edge-case rows plus enough distinct values to put every sketch in estimation mode."""
    rng = random.Random(0)
    synthetic_jobs = [
        {
            "company": f"Firm {int(60_000 * rng.random() ** 4)}",
            "salary_min": rng.randrange(10**9) / 100,
            "scraped_at": utc("2025-03-03T00:00:00")
            + timedelta(days=rng.randrange(21)),
        }
        for _ in range(40_000)
    ]
    raw_postings = odd_tables.raw_postings() * 10 + [
        {"company": f" {row['company']}\u00a0"} for row in synthetic_jobs
    ]
    tables = {JOBS: odd_tables.jobs() + synthetic_jobs, RAW_POSTINGS: raw_postings}
    return odd_tables.write_tables(tmp_path_factory.mktemp("varied"), tables)


def week_of(job: dict) -> date | None:
    return job["scraped_at"] and job["scraped_at"].date() - timedelta(
        days=job["scraped_at"].weekday()
    )


def assert_distinct_count_estimates(row: dict, jobs: list[dict]) -> None:
    assert row["job_count"] == len(jobs)
    for name, column in sketches.SKETCH_COLUMNS.items():
        assert row[name] == pytest.approx(
            len({job[column] for job in jobs} - {None}), rel=0.05
        )


def test_distinct_counts_per_week_and_overall(spark, varied_dir):
    jobs = read_stored_rows(varied_dir, JOBS)
    rows = collect_dicts(dashboard.approx_distinct_overview(spark, varied_dir))
    assert Counter(row["scope"] for row in rows) == {
        "all": 1,
        "week": len(set(map(week_of, jobs))),
    }
    for row in rows:
        assert_distinct_count_estimates(
            row,
            [
                job
                for job in jobs
                if row["scope"] == "all" or week_of(job) == row["week"]
            ],
        )


def test_merged_sketches_estimate_distinct_counts_over_week_range(spark, varied_dir):
    weeks = [date(2025, 3, 3), date(2025, 3, 10)]
    weekly_sketches = sketches.build_weekly_sketches(DataFolder(spark, varied_dir).jobs)
    (row,) = collect_dicts(
        sketches.merge_sketch_estimates(
            weekly_sketches.filter(col("week").between(*weeks))
        )
    )
    assert_distinct_count_estimates(
        row,
        [job for job in read_stored_rows(varied_dir, JOBS) if week_of(job) in weeks],
    )


def test_quartile_rank_error_is_within_one_percent(spark, varied_dir):
    salaries_by_group = defaultdict(list)
    for job in read_stored_rows(varied_dir, JOBS):
        if job["salary_min"] is not None:
            group_key = (
                job["search_query"],
                job["experience_level"],
                job["salary_currency"],
            )
            salaries_by_group[group_key].append(float(job["salary_min"]))
    rows = collect_dicts(salaries.approx_salary_quartiles(spark, varied_dir))
    assert len(rows) == len(salaries_by_group)
    for row in rows:
        amounts = salaries_by_group[
            row["role"], row["experience_level"], row["salary_currency"]
        ]
        assert row["job_count"] == len(amounts)
        assert (
            min(amounts)
            <= row["q1"]
            <= row["median_salary"]
            <= row["q3"]
            <= max(amounts)
        )
        for name, quantile in sketches.QUARTILES.items():
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)


def test_top_advertisers_finds_all_heavy_hitters(spark, varied_dir):
    company_counts = Counter(
        " ".join((row["company"] or "").split())
        for row in read_stored_rows(varied_dir, RAW_POSTINGS)
    )
    del company_counts[""]
    expected = [
        (name, count, company_counts.total())
        for name, count in company_counts.items()
        if count >= 0.01 * company_counts.total()
    ]
    actual = values(
        market.approx_top_advertisers(spark, varied_dir),
        "company",
        "sightings",
        "total_sightings",
    )
    assert sorted(actual) == sorted(expected) and len(expected) > 1
