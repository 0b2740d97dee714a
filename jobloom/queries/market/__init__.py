"""Job market queries by company, location, role and time period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import market, search, sketches
from jobloom.schemas import RAW_POSTINGS
from jobloom.sources.tables import DataFolder, repartition_small_scan

EXAMPLE_PHRASES = ("data analist", "machine lerning engineer", "bussiness analyst")


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count and mean salary per city."""
    return market.city_summary(DataFolder(spark, data_dir).jobs)


def weekly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per week, job board and searched role."""
    return market.weekly_postings(DataFolder(spark, data_dir).jobs)


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open roles, cities and mean salary per company."""
    return market.company_summary(DataFolder(spark, data_dir).jobs)


def top_companies(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the companies with the most open roles."""
    return market.top_companies(DataFolder(spark, data_dir).jobs, limit)


def top_roles(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most frequently advertised roles."""
    return market.top_roles(DataFolder(spark, data_dir).jobs, limit)


def monthly_role_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth per searched role and city."""
    return market.monthly_role_growth(DataFolder(spark, data_dir).jobs)


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find openings advertised on more than one job board."""
    return market.cross_source_matches(DataFolder(spark, data_dir).jobs)


def fuzzy_title_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = EXAMPLE_PHRASES
) -> DataFrame:
    """Find all jobs whose title fuzzy-matches any of the phrases, tolerating misspellings."""
    return search.fuzzy_title_search(
        repartition_small_scan(DataFolder(spark, data_dir).jobs), phrases
    )


def approx_top_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that account for at least 1% of raw postings."""
    return sketches.top_advertisers(DataFolder(spark, data_dir).read(RAW_POSTINGS))
