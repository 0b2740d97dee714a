"""Sandbox for built-in queries that write data: a warehouse clone and fixed run metadata."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobloom.functions.text import join_with_commas
from jobloom.operators.links import with_linked_skills
from jobloom.plans.etl import Etl
from jobloom.plans.workspace import Workspace
from jobloom.schemas import JOB_SKILLS, JOBS
from jobloom.scratch import new_scratch_path
from jobloom.sources.tables import DataFolder
from jobloom.warehouse.loading import Run
from jobloom.warehouse.parquet import ParquetClone, ParquetWarehouse

# A fixed run ID and load timestamp keep the results deterministic.
TRIAL_RUN = Run.starting(datetime(2025, 10, 15, tzinfo=timezone.utc))


def create_workspace(data: DataFolder) -> Workspace:
    return Workspace(new_scratch_path(data.spark, "workspace"))


def clone_warehouse(data: DataFolder, workspace: Workspace) -> ParquetClone:
    return ParquetClone(ParquetWarehouse(data.spark, data.path), workspace.warehouse)


def create_etl_on_clone(data: DataFolder) -> Etl:
    """Create an ETL stage that uses the data folder's rules and loads into a clone of its warehouse."""
    workspace = create_workspace(data)
    return Etl(clone_warehouse(data, workspace), workspace, data.rules)


def read_inserted_jobs(clone: ParquetClone) -> DataFrame:
    """Return the jobs inserted into the clone, with `skills` as a comma-separated string."""
    jobs = clone.written(JOBS)
    return _with_skills_string(
        jobs, clone.read(JOB_SKILLS).join(jobs, "job_id", "left_semi")
    ).drop("created_at")


def read_all_jobs(clone: ParquetClone) -> DataFrame:
    """Return all jobs in the clone, with comma-separated `skills` and an `is_new` flag for inserted jobs."""
    existing_jobs = clone.source.read(JOBS)
    inserted_jobs = clone.written(JOBS)
    jobs = existing_jobs.withColumn("is_new", lit(False)).unionByName(
        inserted_jobs.withColumn("is_new", lit(True))
    )
    return _with_skills_string(jobs, clone.read(JOB_SKILLS))


def _with_skills_string(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    return with_linked_skills(jobs, job_skills).withColumn(
        "skills", join_with_commas("skills")
    )
