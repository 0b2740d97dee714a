"""Queries that run individual cleaning steps, or the full cleaning pipeline, on `raw_postings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.text import join_with_commas
from jobloom.operators import cleaning
from jobloom.schemas import INPUT_ORDER
from jobloom.sources.tables import DataFolder


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized title, company, location and role of each posting that has a title."""
    postings = cleaning.with_role(
        cleaning.identify(DataFolder(spark, data_dir).raw_postings)
    )
    return postings.select(
        *INPUT_ORDER, "title", "company", "location", "title_normalized"
    )


def salary_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the currency and pay period from each posting's salary text."""
    postings = cleaning.with_salary(DataFolder(spark, data_dir).raw_postings)
    return postings.select(*INPUT_ORDER, "salary_currency", "salary_period")


def salary_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the annualized minimum and maximum salary from each posting's salary text."""
    postings = cleaning.with_salary(DataFolder(spark, data_dir).raw_postings)
    return postings.select(*INPUT_ORDER, "salary_min", "salary_max")


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skills mentioned in each posting's description."""
    data = DataFolder(spark, data_dir)
    postings = cleaning.with_skills(data.raw_postings, data.rules)
    return postings.select(
        *INPUT_ORDER, join_with_commas("skills").alias("skills"), "skills_count"
    )


def experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experience level of each posting that has a title."""
    data = DataFolder(spark, data_dir)
    postings = cleaning.with_experience_level(
        cleaning.identify(data.raw_postings), data.rules
    )
    return postings.select(*INPUT_ORDER, "experience_level")


def canonical_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical city of each posting."""
    data = DataFolder(spark, data_dir)
    return cleaning.with_city(
        cleaning.normalize_text_columns(data.raw_postings), data.rules
    ).select(*INPUT_ORDER, "city")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings by job ID, returning each job's first input position and occurrence count."""
    postings = cleaning.identify(DataFolder(spark, data_dir).raw_postings)
    return cleaning.first_sightings(postings.select("job_id", *INPUT_ORDER))


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, enriched row per job."""
    data = DataFolder(spark, data_dir)
    return cleaning.clean_postings(data.raw_postings, data.rules).withColumn(
        "skills", join_with_commas("skills")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by cleaning outcome, and field completeness, for each job board and search."""
    data = DataFolder(spark, data_dir)
    return cleaning.cleaning_funnel(data.raw_postings, data.rules)
