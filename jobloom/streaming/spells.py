"""Sessionize postings to track how long each job stays listed and when it is reposted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from jobloom.functions.dates import SECONDS_PER_DAY, epoch_period_index
from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.operators.cleaning import identify_postings
from jobloom.scratch import staged
from jobloom.streaming.live_table import (
    PERIOD_COLUMN,
    LiveTable,
    list_period_partitions,
    overwrite_period_partitions,
)
from jobloom.streaming.runner import BatchId


class ListingSessions(LiveTable):
    """One row per job and session, where a session is a sequence of postings with no gap over `gap_days`.

    A late posting can merge two sessions, which a session window could not retract, so the table itself
    holds the state. It is partitioned by the `gap_days`-long period in which each session ends, and a
    batch rewrites only the partitions from one period before its earliest posting onward.
    """

    types = {
        "job_id": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "sightings": "bigint",
        PERIOD_COLUMN: "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_days: int = 14,
        ids: JobIdFormat = DEFAULT_ID_FORMAT,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_days * SECONDS_PER_DAY
        self.ids = ids

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return identify_postings(raw_df, self.ids).select("job_id", "seen_at").dropna()

    def update(self, changes: DataFrame, batch_id: BatchId) -> None:
        # A job's postings within one period always belong to the same session. Pre-aggregating them
        # leaves one row per job and period, however often the job was scraped.
        intervals_df = changes.groupBy(
            "job_id",
            epoch_period_index("seen_at", self.gap_seconds).alias(PERIOD_COLUMN),
        ).agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        with staged(intervals_df, "stretches") as new_intervals_df:
            min_period = new_intervals_df.agg(F.min(PERIOD_COLUMN)).first()[0]
            if min_period is None:
                return

            def merge_sessions(existing_df: DataFrame) -> DataFrame:
                return self._joined_up(
                    existing_df.filter(
                        col(PERIOD_COLUMN) >= min_period - 1
                    ).unionByName(new_intervals_df)
                )

            sessions_df = self._merge_once(merge_sessions, changes, batch_id)
            affected_periods = {
                period
                for period in list_period_partitions(self.spark, self.result)
                if period >= min_period - 1
            }
            overwrite_period_partitions(sessions_df, self.result)
            if affected_periods:
                self._clear(
                    affected_periods
                    - {
                        row[PERIOD_COLUMN]
                        for row in sessions_df.select(PERIOD_COLUMN)
                        .distinct()
                        .collect()
                    }
                )

    def _joined_up(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each job's intervals into sessions where they overlap or are within the session gap."""
        job_window = Window.partitionBy("job_id").orderBy("first_seen", "last_seen")
        prev_max_end = F.max(unix_micros("last_seen")).over(
            job_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "comeback",
                unix_micros("first_seen") - prev_max_end > self.gap_seconds * 1_000_000,
            )
            .withColumn("spell", count_if("comeback").over(job_window))
            .groupBy("job_id", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("sightings").alias("sightings"),
                F.max(PERIOD_COLUMN).alias(PERIOD_COLUMN),
            )
            .drop("spell")
        )

    def _clear(self, periods: set[int]) -> None:
        """Truncate stale partitions whose sessions have all been extended into later periods."""
        for period in periods:
            self._no_rows().drop(PERIOD_COLUMN).write.parquet(
                f"{self.result}/{PERIOD_COLUMN}={period}", mode="overwrite"
            )
