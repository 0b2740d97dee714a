"""Streaming queries that update live tables from the input tables until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import DETAIL_PAGES, JOBS, RAW_POSTINGS, RESULT_PAGES, TableSpec
from jobloom.scratch import new_scratch_path
from jobloom.sources.tables import DataFolder, repartition_small_scan
from jobloom.streaming.card_details import CardDetails
from jobloom.streaming.counters import JobsLastSevenDays, SkillDemand, WeeklyPostings
from jobloom.streaming.spells import ListingSessions


def _read_stream(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return repartition_small_scan(data.stream(table), sized_as=data.read(table))


def stream_weekly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of postings and distinct jobs per job board and search."""
    live_table = WeeklyPostings(spark, new_scratch_path(spark, "weekly_postings"))
    return live_table.catch_up(_read_stream(spark, data_dir, RAW_POSTINGS))


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill demand across incoming postings, deduplicated by job."""
    live_table = SkillDemand(
        spark,
        new_scratch_path(spark, "skill_demand"),
        DataFolder(spark, data_dir).rules,
    )
    return live_table.catch_up(_read_stream(spark, data_dir, RAW_POSTINGS))


def stream_jobs_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing seven-day job count per day and job board."""
    live_table = JobsLastSevenDays(spark, new_scratch_path(spark, "jobs_last_7_days"))
    return live_table.catch_up(DataFolder(spark, data_dir).stream(JOBS))


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows during which each job was advertised."""
    live_table = ListingSessions(spark, new_scratch_path(spark, "listing_spells"))
    return live_table.catch_up(_read_stream(spark, data_dir, RAW_POSTINGS))


def stream_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join job cards to their detail pages fetched within one hour, keeping unmatched cards."""
    live_table = CardDetails(spark, new_scratch_path(spark, "card_details"))
    return live_table.catch_up(
        _read_stream(spark, data_dir, RESULT_PAGES),
        _read_stream(spark, data_dir, DETAIL_PAGES),
    )
