"""Skill demand queries over the stored jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import skills
from jobloom.sources.tables import DataFolder


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of jobs that require each skill."""
    data = DataFolder(spark, data_dir)
    return skills.skill_demand(data.jobs, data.job_skills)


def top_skills(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Return the most in-demand skills."""
    data = DataFolder(spark, data_dir)
    return skills.top_skills(data.jobs, data.job_skills, limit)


def skills_by_role(
    spark: SparkSession, data_dir: str, keyword: str = "data analyst"
) -> DataFrame:
    """Return the top 25 skills for roles matching `keyword`."""
    data = DataFolder(spark, data_dir)
    return skills.skills_by_role(data.jobs, data.job_skills, keyword)


def skill_pairs(spark: SparkSession, data_dir: str, leading: int = 15) -> DataFrame:
    """Count how often each pair of the top `leading` skills co-occurs in a job."""
    return skills.skill_pairs(DataFolder(spark, data_dir).job_skills, leading)


def ranked_skills(
    spark: SparkSession, data_dir: str, keyword: str = "data engineer"
) -> DataFrame:
    """Return the top-skills chart data, both overall and for roles matching `keyword`."""
    data = DataFolder(spark, data_dir)
    tables = data.jobs, data.job_skills
    return skills.ranked_skills(*tables).unionByName(
        skills.ranked_skills(*tables, keyword)
    )


def skill_matrix(spark: SparkSession, data_dir: str, leading: int = 15) -> DataFrame:
    """Return the full skill co-occurrence matrix for the heatmap."""
    return skills.skill_matrix(DataFolder(spark, data_dir).job_skills, leading)


def role_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills for each standard role."""
    data = DataFolder(spark, data_dir)
    return skills.role_top_skills(data.jobs, data.job_skills)


def role_skill_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table comparing the standard roles on their shared top skills."""
    data = DataFolder(spark, data_dir)
    return skills.role_skill_pivot(data.jobs, data.job_skills)


def skill_share_by_role_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of jobs that require each skill, per standard role and city."""
    data = DataFolder(spark, data_dir)
    return skills.skill_share_by_role_city(data.jobs, data.job_skills)


def top_skill_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common skill pair for each standard role and level."""
    data = DataFolder(spark, data_dir)
    return skills.top_skill_combo(data.jobs, data.job_skills)


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's monthly share and rank."""
    data = DataFolder(spark, data_dir)
    return skills.skill_trends(data.jobs, data.job_skills)
