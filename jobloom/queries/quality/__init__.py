"""Data quality queries that find gaps in scraping and cleaning rule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import quality
from jobloom.operators import extraction
from jobloom.schemas import RAW_POSTINGS
from jobloom.sources.tables import DataFolder, repartition_small_scan


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail pages that were never fetched, or whose latest fetch has no description."""
    data = DataFolder(spark, data_dir)
    pages = extraction.parse_result_pages(data.result_pages)
    details = extraction.parse_detail_pages(data.detail_pages)
    return extraction.build_refetch_queue(pages, details)


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored jobs that each rule matches and labels, to identify unused and shadowed rules."""
    data = DataFolder(spark, data_dir)
    return quality.rule_hits(repartition_small_scan(data.jobs), data.rules)


def salary_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the salary text formats in `raw_postings` and how each is parsed."""
    return quality.profile_salary_formats(
        DataFolder(spark, data_dir).read(RAW_POSTINGS)
    )


def posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each job's posting date and discovery lag, resolving relative dates such as '3 days ago'."""
    return quality.infer_posting_dates(DataFolder(spark, data_dir).raw_postings)


def job_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct jobs that would collide at each ID length, to help choose a length for a warehouse."""
    return quality.job_id_collisions(DataFolder(spark, data_dir).raw_postings)
