"""Exact streaming counts. No watermark is used, so late data is never dropped.

Distinct jobs are counted by a stateful aggregation keyed by job, which flags jobs seen for the first
time. Unlike streaming deduplication, an aggregation partially aggregates rows before the shuffle, so
a heavily duplicated listing reaches the state store as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    current_timestamp,
    date_sub,
    explode_outer,
    isnotnull,
    window,
)

from jobloom.functions.dates import utc_date, week_start
from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.operators.cleaning import identify_postings, with_skills
from jobloom.rules import DEFAULT_RULES, RuleBook
from jobloom.schemas import texts
from jobloom.streaming.live_table import VersionedTable


def _with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp. In a stream, `current_timestamp` is fixed per batch, even on replay."""
    return df.withColumn("batch_time", current_timestamp())


def _is_new_key() -> Column:
    """Return whether a key updated by this batch has appeared in no earlier batch."""
    return F.min("batch_time") == F.max("batch_time")


class _RunningTotals(VersionedTable):
    """A small table of running totals per `key`, merged with each batch using the aggregate functions in `folds`."""

    key: tuple[str, ...]
    folds: dict[str, str]
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, ids: JobIdFormat = DEFAULT_ID_FORMAT
    ):
        super().__init__(spark, folder)
        self.ids = ids

    def successor(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        agg_exprs = [
            call_function(agg_func, column).alias(column)
            for column, agg_func in self.folds.items()
        ]
        return existing_df.unionByName(changes).groupBy(*self.key).agg(*agg_exprs)


class WeeklyPostings(_RunningTotals):
    """Posting counts and distinct job counts per week, source and searched role, from raw postings."""

    types = {
        "week": "date",
        **texts("source", "role"),
        "sightings": "bigint",
        "job_count": "bigint",
    }
    key = ("week", "source", "role")
    folds = {"sightings": "max", "job_count": "sum"}

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Emit one row per job seen, plus a subtotal row with each group's running posting count."""
        postings_df = identify_postings(raw_df, self.ids).withColumns(
            {"week": week_start("seen_at"), "role": col("search_query")}
        )
        is_new_job = isnotnull("job_id") & col("is_new")
        return (
            _with_batch_time(postings_df)
            .groupingSets([[*self.key, "job_id"], list(self.key)], *self.key, "job_id")
            .agg(count("*").alias("sightings"), _is_new_key().alias("is_new"))
            .select(
                *self.key, "sightings", is_new_job.cast("bigint").alias("job_count")
            )
        )


class SkillDemand(_RunningTotals):
    """Distinct job counts and first and last seen timestamps per skill, from raw postings.

    Skills are extracted from every version of a job, not just the first.
    """

    types = {
        "skill_name": "string",
        "job_count": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    }
    key = ("skill_name",)
    folds = {"job_count": "sum", "first_seen": "min", "last_seen": "max"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleBook = DEFAULT_RULES,
        ids: JobIdFormat = DEFAULT_ID_FORMAT,
    ):
        super().__init__(spark, folder, ids)
        self.rules = rules

    def changes(self, raw_df: DataFrame) -> DataFrame:
        job_skills_df = with_skills(
            identify_postings(raw_df, self.ids), self.rules
        ).select("job_id", "seen_at", explode_outer("skills").alias("skill_name"))
        return (
            _with_batch_time(job_skills_df.dropna(subset="skill_name"))
            .groupBy("skill_name", "job_id")
            .agg(
                _is_new_key().cast("bigint").alias("job_count"),
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
            )
            .drop("job_id")
        )


class JobsLastSevenDays(VersionedTable):
    """Counts of stored jobs per source, over a sliding seven-day window of scrape times ending on each day."""

    types = {"as_of": "date", "source": "string", "job_count": "bigint"}
    # With one row per day and source, the full result is cheap to rewrite on every batch.
    output_mode = "complete"

    def changes(self, jobs_df: DataFrame) -> DataFrame:
        return (
            jobs_df.groupBy(window("scraped_at", "7 days", "1 day"), "source")
            .agg(count("*").alias("job_count"))
            .select(
                date_sub(utc_date("window.end"), 1).alias("as_of"),
                "source",
                "job_count",
            )
        )

    def successor(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        return changes
