"""Queries for dry-run loads of `raw_postings` and for warehouse table maintenance."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from jobloom.analytics import market
from jobloom.ids import JobIdFormat
from jobloom.operators import deltas
from jobloom.operators.cleaning import clean_postings
from jobloom.operators.links import with_linked_skills
from jobloom.plans import upkeep
from jobloom.queries.trial import TRIAL_RUN, clone_warehouse, create_workspace
from jobloom.schemas import INPUT_ORDER, JOB_SKILLS, JOBS, SCRAPE_RUNS
from jobloom.scratch import stage, staged
from jobloom.sources.tables import DataFolder, repartition_small_scan
from jobloom.warehouse import views
from jobloom.warehouse.base import Warehouse
from jobloom.warehouse.parquet import ParquetWarehouse

# Default statement for `run_sql`: companies hiring in a city that have at least `min_roles` open roles overall.
EMPLOYERS_IN_CITY_SQL = """
    WITH hiring AS (
        SELECT company, count(*) AS roles_in_city FROM jobs WHERE city = :city GROUP BY company
    )
    SELECT company, open_roles, roles_in_city,
           (SELECT job_count FROM v_location_heatmap WHERE city = :city) AS city_jobs
    FROM v_top_companies JOIN hiring USING (company)
    WHERE open_roles >= :min_roles
"""
EXAMPLE_PARAMETERS = {"city": "Bengaluru", "min_roles": 3}

ARCHIVE_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _load_cleaned_postings(data: DataFolder) -> DataFrame:
    return clean_postings(data.raw_postings, data.rules)


def conform_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the cleaned postings to the warehouse schema."""
    return deltas.conform_jobs(_load_cleaned_postings(DataFolder(spark, data_dir)))


def new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load would insert into `jobs` (dry run)."""
    data = DataFolder(spark, data_dir)
    return deltas.conform_jobs(
        deltas.find_new_jobs(_load_cleaned_postings(data), data.jobs)
    ).withColumn("created_at", lit(TRIAL_RUN.at))


def new_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that a load would insert into `job_skills` (dry run)."""
    data = DataFolder(spark, data_dir)
    cleaned = stage(_load_cleaned_postings(data).select("job_id", "skills"), "cleaned")
    return deltas.get_new_links(
        deltas.plan_inserts(cleaned, data.jobs, data.job_skills)
    )


def new_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill names that a load would insert into `skills` (dry run)."""
    data = DataFolder(spark, data_dir)
    return deltas.find_new_skills(
        deltas.find_new_jobs(_load_cleaned_postings(data), data.jobs), data.skills
    )


def log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load statistics and insert the audit row into a clone of `scrape_runs` if it is missing."""
    data = DataFolder(spark, data_dir)
    run_id = lit(TRIAL_RUN.run_id).alias("run_id")
    search_cols = ("source", "search_query", "search_location")
    postings = _load_cleaned_postings(data).select(
        run_id, "job_id", "skills", *search_cols, *INPUT_ORDER
    )
    with staged(postings, "cleaned") as cleaned:
        planned_inserts = deltas.plan_inserts(cleaned, data.jobs, data.job_skills)
        batch_summary = deltas.summarize_batch(cleaned).select("*", run_id)
        audit_rows = stage(
            deltas.build_audit_rows(batch_summary, planned_inserts, TRIAL_RUN.at),
            "statistics",
        )
    clone_warehouse(data, create_workspace(data)).insert_missing(
        SCRAPE_RUNS, audit_rows
    )
    return audit_rows


def repost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored jobs that are reposted in the batch with a different salary or experience level."""
    data = DataFolder(spark, data_dir)
    return deltas.find_repost_changes(_load_cleaned_postings(data), data.jobs)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the warehouse's key, not-null and length constraints."""
    return upkeep.check_constraints(ParquetWarehouse(spark, data_dir))


def retag_stored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the current skill rules to a warehouse clone and return the added and removed skill links."""
    data = DataFolder(spark, data_dir)
    clone = clone_warehouse(data, create_workspace(data))
    return upkeep.retag_jobs(
        clone, repartition_small_scan(data.jobs), data.rules, TRIAL_RUN.at
    )


def migrate_job_ids(spark: SparkSession, data_dir: str, digits: int = 20) -> DataFrame:
    """Migrate a warehouse clone to longer job IDs and return each job's old ID, new ID, status and link count."""
    data = DataFolder(spark, data_dir)
    workspace = create_workspace(data)
    clone = clone_warehouse(data, workspace)
    id_mapping = upkeep.migrate_job_ids(
        clone, JobIdFormat(digits), workspace, TRIAL_RUN
    )
    return id_mapping.join(_count_links_per_job(clone), "job_id").select(
        "old_job_id", "job_id", "status", "link_count"
    )


def archive_old_jobs(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive jobs last seen before `cutoff` from a warehouse clone and return each job's live or archived status."""
    data = DataFolder(spark, data_dir)
    workspace = create_workspace(data)
    clone = clone_warehouse(data, workspace)
    archive = ParquetWarehouse(spark, workspace.archive)
    last_seen_by_job = upkeep.archive_old_jobs(
        clone, archive, data.raw_postings, cutoff
    )
    live_jobs = _count_links_per_job(clone).withColumn("status", lit("live"))
    all_jobs = live_jobs.unionByName(
        _count_links_per_job(archive).withColumn("status", lit("archived"))
    )
    return all_jobs.join(last_seen_by_job, "job_id").select(
        "job_id", "status", "last_seen", "link_count"
    )


def _count_links_per_job(warehouse: Warehouse) -> DataFrame:
    jobs_with_skills = with_linked_skills(
        warehouse.read(JOBS), warehouse.read(JOB_SKILLS)
    )
    return jobs_with_skills.select(
        "job_id", size("skills").cast("bigint").alias("link_count")
    )


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly yield of new jobs for each scheduled search."""
    return market.weekly_scrape_yield(DataFolder(spark, data_dir).scrape_runs)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = EMPLOYERS_IN_CITY_SQL,
    parameters: Mapping[str, Any] = EXAMPLE_PARAMETERS,
) -> DataFrame:
    """Run a SQL statement with named parameters against the warehouse's four tables and five views."""
    return views.run_sql(ParquetWarehouse(spark, data_dir), statement, parameters)
