"""Test that warehouse loads are insert-only, idempotent and resumable after a failure at any step."""

import re
import uuid
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from jobloom.analytics.dashboard import jobs_flat
from jobloom.analytics.skills import skill_demand, skill_trends, top_skill_combo
from jobloom.operators.cleaning import clean_postings
from jobloom.queries.trial import TRIAL_RUN
from jobloom.schemas import JOB_SKILLS, JOBS, SCRAPE_RUNS, SKILLS
from jobloom.scratch import stage
from jobloom.sources.records import postings_from_records
from jobloom.warehouse.bucketed import BucketedWarehouse
from jobloom.warehouse.loading import Run, load_batch
from jobloom.warehouse.parquet import ParquetClone, ParquetWarehouse
from jobloom.warehouse.views import run_sql
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    settings,
    values,
)

NEXT_RUN = Run.starting(TRIAL_RUN.at + timedelta(days=1))
LOAD_COUNT_FIELDS = ("total_scraped", "inserted", "skipped", "skills_inserted")


def batch(spark, **descriptions):
    common_fields = {"source": "indeed", "scraped_at": None}
    records = [
        common_fields | {"title": title, "description": description}
        for title, description in descriptions.items()
    ]
    return stage(clean_postings(postings_from_records(spark, records)), "batch")


@pytest.fixture(scope="module")
def monday(spark):
    return batch(spark, analyst="SQL, Python", engineer="Python, Kafka")


@pytest.fixture(scope="module")
def tuesday(spark):
    return batch(spark, analyst="Scala", tester="SQL, Git")


def create_empty_warehouse(spark, warehouse_dir, warehouse_factory=ParquetWarehouse):
    warehouse = warehouse_factory(spark, str(warehouse_dir))
    warehouse.set_up()
    return warehouse


def bucketed(spark, path):
    return BucketedWarehouse(spark, f"test_{uuid.uuid4().hex}", path, buckets=3)


def create_parquet_clone(spark, path):
    return ParquetClone(
        create_empty_warehouse(spark, f"{path}/source"), f"{path}/clone"
    )


@pytest.fixture(scope="module")
def unbroken(spark, monday, tmp_path_factory):
    warehouse = create_empty_warehouse(spark, tmp_path_factory.mktemp("unbroken"))
    load_batch(warehouse, monday, TRIAL_RUN)
    return warehouse


class FlakyWarehouse(ParquetWarehouse):
    """Warehouse that raises `ConnectionError` after a given number of table writes."""

    def __init__(self, spark, path, max_appends):
        super().__init__(spark, path)
        self.appends_left = max_appends

    def take_in(self, table, planned, resuming):
        self.write(super().take_in, table, planned, resuming)

    def append(self, table, df):
        self.write(super().append, table, df)

    def write(self, write_fn, *args):
        if self.appends_left:
            write_fn(*args)
            self.appends_left -= 1
        if not self.appends_left:
            raise ConnectionError


def test_bound_parameters_prevent_sql_injection(unbroken):
    statement = "SELECT title FROM jobs WHERE title = :title"
    assert values(run_sql(unbroken, statement, {"title": "Analyst"}), "title") == [
        "Analyst"
    ]
    assert run_sql(unbroken, statement, {"title": "x' OR '1' = '1"}).isEmpty()


def test_set_up_completes_replace_interrupted_during_swap(spark, tmp_path):
    warehouse = create_empty_warehouse(spark, tmp_path)
    job_skills = [{"job_id": "a", "skill_name": "SQL"}]
    make_df(spark, JOB_SKILLS, job_skills).write.parquet(
        f"{warehouse.journal}/next/job_skills.parquet"
    )
    (tmp_path / "job_skills.parquet").rename(tmp_path / "journal" / "before")
    warehouse.set_up()
    assert collect_dicts(warehouse.read(JOB_SKILLS)) == job_skills


@pytest.mark.parametrize("kind, write", [(bucketed, "_write")])
def test_replace_interrupted_during_write_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, kind, write
):
    warehouse = create_empty_warehouse(spark, tmp_path, kind)
    job_skills = [
        {"job_id": "a", "skill_name": "SQL"},
        {"job_id": "b", "skill_name": "R"},
    ]
    warehouse.append(JOB_SKILLS, make_df(spark, JOB_SKILLS, job_skills))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, write, Mock(side_effect=ConnectionError))
        warehouse.replace(JOB_SKILLS, warehouse.read(JOB_SKILLS).filter("job_id = 'a'"))

    warehouse.set_up()
    assert collect_dicts(warehouse.read(JOB_SKILLS)) == job_skills[:1]
    warehouse.append(JOB_SKILLS, make_df(spark, JOB_SKILLS, job_skills[1:]))
    warehouse.set_up()
    assert_same_rows(warehouse.read(JOB_SKILLS), job_skills)


def test_reports_on_bucketed_warehouse_avoid_shuffle_on_job_id(spark, monday, tmp_path):
    warehouse = create_empty_warehouse(spark, tmp_path, bucketed)
    load_batch(warehouse, monday, TRIAL_RUN)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for report in (skill_demand, skill_trends, top_skill_combo, jobs_flat):
            plan = get_physical_plan(
                report(warehouse.read(JOBS), warehouse.read(JOB_SKILLS))
            )
            assert not re.search("Exchange hashpartitioning.*job_id", plan)
