"""Queries that read scraped inputs: raw files, CSV snapshots and stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.functions.boards import CARD_FIELDS, DETAIL_FIELDS
from jobloom.functions.text import join_with_commas
from jobloom.operators import extraction
from jobloom.schemas import RAW_POSTINGS
from jobloom.scratch import stage
from jobloom.sources.tables import DataFolder


def _load_job_cards(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    pages = DataFolder(spark, data_dir).result_pages.filter(col("source") == source)
    return extraction.explode_job_cards(extraction.parse_result_pages(pages)).select(
        "page_id", "card_no", *CARD_FIELDS
    )


def linkedin_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job cards that have a title from the stored LinkedIn search pages."""
    return _load_job_cards(spark, data_dir, "linkedin").drop("salary_raw")


def indeed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job cards that have a title, with their salary text, from the stored Indeed search pages."""
    return _load_job_cards(spark, data_dir, "indeed")


def page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description and salary text from each detail page fetch, dropping duplicate rows."""
    details = extraction.parse_detail_pages(DataFolder(spark, data_dir).detail_pages)
    return details.select("fetch_id", "source", "url", *DETAIL_FIELDS).distinct()


def _load_parsed_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    pages = stage(extraction.parse_result_pages(data.result_pages), "pages")
    return pages, extraction.parse_detail_pages(data.detail_pages)


def assemble_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich job cards from their detail pages, preserving their order within each run."""
    return extraction.assemble_postings(*_load_parsed_pages(spark, data_dir))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize blocked pages and empty fields per job board and day."""
    return extraction.summarize_extraction_health(*_load_parsed_pages(spark, data_dir))
