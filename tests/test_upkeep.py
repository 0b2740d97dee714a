"""Tests for warehouse maintenance: ID formats, migration, archiving and publishing."""

import hashlib
import uuid
from collections import defaultdict
from dataclasses import replace

import pytest
from jobloom.queries import stages
from jobloom.queries.trial import TRIAL_RUN
from jobloom.schemas import JOB_SKILLS, JOBS, RAW_POSTINGS, SNAPSHOT_FILES
from jobloom.warehouse.parquet import ParquetWarehouse
from jobloom.warehouse.views import run_sql
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    utc,
    values,
)


def md5_prefix(title: str, length: int = 12) -> str:
    return hashlib.md5(title.encode()).hexdigest()[:length]


class FailingJobsWarehouse(ParquetWarehouse):
    def replace(self, table, df):
        if table is JOBS:
            raise ConnectionError
        super().replace(table, df)


def test_published_views_match_reference_rows_and_sort_order(spark, odd_dir):
    rows_by_view = defaultdict(list)
    for row in sorted(
        collect_dicts(stages.publish_dashboard_sources(spark, odd_dir)),
        key=lambda row: row["position"],
    ):
        rows_by_view[row["view_name"]].append(row)
    view_specs = {
        "v_skill_demand": ("skill_demand", lambda row: -row["job_count"]),
        "v_salary_by_role": ("salary_cells", lambda row: -row["median_salary"]),
        "v_jobs_over_time": ("weekly_postings", lambda row: str(row["week"])),
        "v_location_heatmap": ("city_summary", lambda row: -row["job_count"]),
        "v_top_companies": ("company_summary", lambda row: -row["job_count"]),
    }
    column_mapping = {"jobs_posted": "job_count", "open_roles": "job_count"}
    column_mapping |= {"avg_salary_min": "avg_salary", "avg_min_salary": "avg_salary"}
    assert set(rows_by_view) == set(view_specs)
    for view, (query, sort_key) in view_specs.items():
        rows, expected = rows_by_view[view], run_reference_sql(query, odd_dir)
        assert [row["position"] for row in rows] == list(
            range(1, len(rows) + 1)
        ) and rows == sorted(rows, key=sort_key)
        assert_same_rows(
            [
                {name: row[column_mapping.get(name, name)] for name in expected[0]}
                for row in rows
            ],
            expected,
        )
