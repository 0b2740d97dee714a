"""Machine learning and data mining queries over the postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import entities
from jobloom.learning import centrality, forecast, levels, pay, rule_mining, skill_sets
from jobloom.sources.tables import DataFolder, repartition_small_scan


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent skill itemsets, with a minimum support of 2% of jobs and at least five jobs."""
    data = DataFolder(spark, data_dir)
    return skill_sets.frequent_skill_sets(data.jobs, data.job_skills)


def cluster_jobs_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into eight clusters using only skills as features."""
    data = DataFolder(spark, data_dir)
    return skill_sets.cluster_jobs(data.jobs, data.job_skills)


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph."""
    return centrality.skill_centrality(DataFolder(spark, data_dir).job_skills)


def posting_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the job IDs in `raw_postings` into connected components linked by shared listing URLs."""
    return entities.group_related_postings(DataFolder(spark, data_dir).raw_postings)


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its canonical name and its group's open role count."""
    return entities.canonicalize_company_names(DataFolder(spark, data_dir).jobs)


def estimate_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the annual salary in INR for jobs without one, and for a holdout set for validation."""
    data = DataFolder(spark, data_dir)
    return pay.estimate_salaries(data.jobs, data.job_skills)


def infer_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the experience level for jobs without one, and for a holdout set for validation."""
    return levels.infer_levels(repartition_small_scan(DataFolder(spark, data_dir).jobs))


def forecast_weekly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly postings per job board and role, four weeks ahead."""
    return forecast.forecast_weekly_postings(DataFolder(spark, data_dir).jobs)


def suggest_skill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules for skills and spelling variants in stored descriptions that the current rules miss."""
    data = DataFolder(spark, data_dir)
    return rule_mining.suggest_skill_rules(
        repartition_small_scan(data.jobs), data.rules
    )
