"""Salary queries over the stored jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import salaries, sketches
from jobloom.sources.tables import DataFolder


def salary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics grouped by role, level, city and currency."""
    return salaries.salary_cells(DataFolder(spark, data_dir).jobs)


def salary_by_role(spark: SparkSession, data_dir: str, min_jobs: int = 5) -> DataFrame:
    """Return salary statistics for groups large enough to publish (at least `min_jobs` jobs)."""
    return salaries.salary_cells(DataFolder(spark, data_dir).jobs, min_jobs)


def salary_rows(
    spark: SparkSession, data_dir: str, keyword: str = "engineer"
) -> DataFrame:
    """Return individual salaries for roles matching `keyword`. An empty keyword matches all roles."""
    return salaries.salary_rows(DataFolder(spark, data_dir).jobs, keyword)


def role_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary range and median for the twelve most common roles."""
    return salaries.role_salary_bands(DataFolder(spark, data_dir).jobs)


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary box plot statistics (quartiles and whiskers) per experience level."""
    return salaries.salary_box_stats(DataFolder(spark, data_dir).jobs)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose salary falls outside the box plot whiskers for their experience level."""
    return salaries.salary_outliers(DataFolder(spark, data_dir).jobs)


def top_paying_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the highest mean salary."""
    return salaries.top_paying_cities(DataFolder(spark, data_dir).jobs)


def salary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary with its abbreviated INR display label."""
    return salaries.salary_labels(DataFolder(spark, data_dir).jobs)


def role_median_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median advertised salary range per standard role and currency."""
    return salaries.role_median_range(DataFolder(spark, data_dir).jobs)


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's salary premium among INR jobs, controlling for experience level."""
    data = DataFolder(spark, data_dir)
    return salaries.skill_salary_premium(data.jobs, data.job_skills)


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quartiles per searched role, level and currency in a single pass."""
    return sketches.salary_quartiles(DataFolder(spark, data_dir).jobs)
