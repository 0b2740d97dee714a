"""Resumable loading of cleaned batches into the warehouse.

No transaction spans the four tables, so a load runs in two phases. First it computes the new rows
for each table and stages them in the warehouse's journal. Then it appends them, writing the audit
row last. A failure in the first phase leaves the tables unchanged. After a failure in the second,
the load resumes from the journal alone and reports the same statistics as an uninterrupted load.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobloom.operators import deltas
from jobloom.schemas import INPUT_ORDER, JOB_SKILLS, JOBS, SCRAPE_RUNS, SKILLS
from jobloom.scratch import save, staging
from jobloom.session import run_in_parallel
from jobloom.sources import folders
from jobloom.sources.tables import DataFolder
from jobloom.warehouse.base import Warehouse

_PENDING_FOLDER = "unfinished"

# The audit row is written after these, so readers never see a job without its links or a run without its jobs.
_TABLE_WRITE_ORDER = (SKILLS, JOB_SKILLS, JOBS)


@dataclass(frozen=True)
class Run:
    """A load's id in the audit log and the timestamp it assigns to new rows."""

    run_id: str
    at: datetime

    @classmethod
    def starting(cls, started_at: datetime | None = None) -> Run:
        """Create a run whose id is derived from its start time, which defaults to now."""
        started_at = (started_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        return cls(f"{started_at:%Y%m%d_%H%M%S}", started_at)


def load_batch(
    warehouse: Warehouse,
    cleaned_df: DataFrame,
    run: Run,
    order: Sequence[str] = INPUT_ORDER,
) -> DataFrame:
    """Insert a batch's new jobs with their links and skills, and log it as one run.

    `cleaned_df` has one row per `job_id`; it is read several times and should be staged. Returns the
    run's audit row together with `skills_inserted`, the number of links added.
    """
    run_id = lit(run.run_id)
    summary_df = deltas.summarize_batch(cleaned_df, order=order).withColumn(
        "run_id", run_id
    )
    return load_runs(
        warehouse, cleaned_df.withColumn("run_id", run_id), summary_df, run
    )


def load_runs(
    warehouse: Warehouse, cleaned_df: DataFrame, runs_df: DataFrame, load: Run
) -> DataFrame:
    """Like `load_batch`, but for a batch of several runs: each job's `run_id` references a row of `runs_df`.

    Any interrupted load is first resumed as originally planned. If it has this load's run id, nothing else is done.
    """
    resumed_stats = resume_interrupted_loads(warehouse)
    if load.run_id in resumed_stats:
        return resumed_stats[load.run_id]
    entry = _JournalEntry(
        warehouse, f"{uuid.uuid4().hex}-{quote(load.run_id, safe='')}"
    )
    stats_df = entry.plan(cleaned_df, runs_df, load.at)
    entry.apply(resuming=False)
    entry.discard_own_rows()
    return stats_df


def resume_interrupted_loads(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Complete all loads that are pending in the journal and return their statistics by run id."""
    warehouse.finish_replacements()
    run_stats = {}
    for name in folders.children(
        warehouse.spark, f"{warehouse.journal}/{_PENDING_FOLDER}"
    ):
        entry = _JournalEntry(warehouse, name)
        entry.apply(resuming=True)
        run_stats[unquote(name.partition("-")[2])] = warehouse.spark.read.parquet(
            entry.planned.location(SCRAPE_RUNS)
        )
    return run_stats


class _JournalEntry:
    """One load's staged rows for each table. A marker file flags the load as pending until all are written."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.planned = DataFolder(self.spark, f"{warehouse.journal}/loads/{name}")
        self.marker = f"{warehouse.journal}/{_PENDING_FOLDER}/{name}"
        self._own_folders: list[str] = []

    def plan(
        self, cleaned_df: DataFrame, runs_df: DataFrame, loaded_at: datetime
    ) -> DataFrame:
        """Stage each table's new rows in the journal and return the load statistics."""
        read_table = self.warehouse.read
        audit_cols = {"created_at": lit(loaded_at)}
        batch_df = cleaned_df.select("job_id", "run_id", "skills")
        with staging() as stage:
            inserts_df = deltas.plan_inserts(
                batch_df, read_table(JOBS), read_table(JOB_SKILLS), stage
            )
            new_rows_by_table = {
                SCRAPE_RUNS: deltas.build_audit_rows(runs_df, inserts_df, loaded_at),
                SKILLS: deltas.find_new_skills(inserts_df, read_table(SKILLS))
                .withColumns(audit_cols)
                .select(SKILLS.columns),
                JOB_SKILLS: deltas.get_new_links(inserts_df),
                JOBS: deltas.conform_jobs(
                    cleaned_df.join(inserts_df, "job_id", "left_semi")
                ).withColumns(audit_cols),
            }
            writes = (
                partial(save, df, self.planned.location(table))
                for table, df in new_rows_by_table.items()
            )
            stats_df, *_ = run_in_parallel(self.spark, *writes)
        self._own_folders = [
            self.planned.location(table) for table in _TABLE_WRITE_ORDER
        ]
        folders.touch(self.spark, self.marker)
        return stats_df

    def apply(self, resuming: bool) -> None:
        for table in _TABLE_WRITE_ORDER:
            self.warehouse.take_in(table, self.planned, resuming)
        self.warehouse.insert_missing(SCRAPE_RUNS, self.planned.read(SCRAPE_RUNS))
        folders.rename(self.spark, self.marker, f"{self.planned.path}/_FINISHED")

    def discard_own_rows(self) -> None:
        """Delete the data this instance staged in `plan`, except the statistics, to avoid storing jobs twice."""
        for folder in self._own_folders:
            fs, path = folders.get_fs_and_path(self.spark, folder)
            fs.delete(path, True)
