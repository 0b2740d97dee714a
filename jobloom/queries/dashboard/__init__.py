"""Queries for the dashboard's tables and KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import dashboard, sketches
from jobloom.analytics.dashboard import SlicerSelection
from jobloom.analytics.skills import skill_demand
from jobloom.operators.ranking import row_count
from jobloom.rules import LEVELS
from jobloom.scratch import new_scratch_path, save
from jobloom.sources.tables import DataFolder

# Early-career data jobs in the main hubs, in the first five months of 2025.
EXAMPLE_SLICE = SlicerSelection(
    first_day=date(2025, 1, 1),
    last_day=date(2025, 5, 31),
    role_keyword="data",
    cities=("Bengaluru", "Hyderabad", "Mumbai", "Remote"),
    levels=LEVELS[:3],
)
EXAMPLE_DAY = date(2025, 6, 28)


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs for the whole warehouse."""
    return dashboard.overview_kpis(DataFolder(spark, data_dir).jobs)


def headline_measures(
    spark: SparkSession, data_dir: str, as_of: date = EXAMPLE_DAY
) -> DataFrame:
    """Return total jobs, mean salary, salary coverage, top skill and the trailing seven-day job count."""
    data = DataFolder(spark, data_dir)
    return dashboard.headline_kpis(data.jobs, data.job_skills, as_of)


def jobs_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per job, with its skills in a single column."""
    data = DataFolder(spark, data_dir)
    return dashboard.jobs_flat(data.jobs, data.job_skills)


def jobs_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored jobs per job board."""
    return dashboard.jobs_by_source(DataFolder(spark, data_dir).jobs)


def experience_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of jobs per experience level."""
    return dashboard.experience_level_distribution(DataFolder(spark, data_dir).jobs)


def salary_vs_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary and skill count of each job that has a salary."""
    data = DataFolder(spark, data_dir)
    return dashboard.salary_vs_skills(data.jobs, data.job_skills)


def slice_jobs(
    spark: SparkSession, data_dir: str, slicers: SlicerSelection = EXAMPLE_SLICE
) -> DataFrame:
    """Return skill demand for jobs filtered by the date, role, city and level slicers."""
    data = DataFolder(spark, data_dir)
    jobs, job_skills = slicers.of(data.jobs, data.job_skills)
    return skill_demand(jobs, job_skills).select(
        "skill_name", "job_count", row_count(jobs).alias("total_jobs"), "pct_of_jobs"
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every combination of the month, role, city and level slicers."""
    return dashboard.slicer_cube(DataFolder(spark, data_dir).jobs)


def approx_distinct_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies, roles and cities per week and overall from persisted weekly sketches."""
    weekly_sketches = sketches.build_weekly_sketches(DataFolder(spark, data_dir).jobs)
    return sketches.distinct_count_estimates(
        save(weekly_sketches, new_scratch_path(spark, "weekly_summaries"))
    )
