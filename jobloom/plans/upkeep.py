"""Warehouse maintenance: constraint checks, compaction, retagging, id migration and archiving."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.operators.cleaning import identify_postings
from jobloom.operators.constraints import warehouse_violations
from jobloom.operators.deltas import diff_skill_links
from jobloom.plans.workspace import Workspace
from jobloom.rules import RuleBook
from jobloom.schemas import JOB_SKILLS, JOBS, SKILLS, WAREHOUSE_TABLES
from jobloom.scratch import stage
from jobloom.warehouse.base import Warehouse
from jobloom.warehouse.loading import Run, resume_interrupted_loads

# Names of the reports that an id migration writes to the workspace.
ID_MAP, KEPT_IDS = "id_map", "kept_ids"


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Return the constraint violations in the stored tables; the result is empty for a valid warehouse."""
    return warehouse_violations(*map(warehouse.read, WAREHOUSE_TABLES))


def compact(warehouse: Warehouse) -> None:
    """Compact the small files from incremental loads into fewer large ones, without changing any rows.

    Jobs are sorted by `scraped_at`, so date filters can skip most of their files.
    """
    warehouse.finish_replacements()
    for table in WAREHOUSE_TABLES:
        sort_columns = ["scraped_at", *table.key] if table is JOBS else table.key
        warehouse.replace(table, warehouse.read(table).orderBy(*sort_columns))


def retag_jobs(
    warehouse: Warehouse, jobs: DataFrame, rules: RuleBook, created_at: datetime
) -> DataFrame:
    """Update the links of `jobs`, which may be all stored jobs or a subset, to match edited skill rules.

    Returns the added and removed links. Rule labels that are linked but missing from `skills` are
    inserted; no skill is deleted and no job is modified. This operation is idempotent.
    """
    warehouse.finish_replacements()
    links = warehouse.read(JOB_SKILLS)
    changes = stage(diff_skill_links(jobs, links, rules), "link_changes")
    if not changes.isEmpty():
        removed, added = (
            changes.filter(col("change") == change_type).drop("change")
            for change_type in ("removed", "added")
        )
        warehouse.replace(
            JOB_SKILLS,
            links.join(removed, list(JOB_SKILLS.key), "left_anti").unionByName(added),
        )

    is_rule_label = col("skill_name").isin([rule.label for rule in rules.skills])
    linked_skills = (
        warehouse.read(JOB_SKILLS).select("skill_name").distinct().filter(is_rule_label)
    )
    new_skills = linked_skills.join(warehouse.read(SKILLS), "skill_name", "left_anti")
    warehouse.append(
        SKILLS,
        new_skills.withColumns(
            {"category": lit(None).cast("string"), "created_at": lit(created_at)}
        ),
    )
    return changes


def migrate_job_ids(
    warehouse: Warehouse, target_format: JobIdFormat, workspace: Workspace, run: Run
) -> DataFrame:
    """Migrate the stored jobs and their links to a new id format, which all later loads then use.

    A job is 'migrated' if its current id can be recomputed from its fields and its new id does not collide
    with a stored one; otherwise it is 'kept' unchanged. Returns `old_job_id, job_id, status` for every job,
    and writes that mapping and the kept ids as reports. An interrupted migration blocks loads until it is
    rerun; rerunning a completed one changes no ids.
    """
    resume_interrupted_loads(warehouse)
    jobs = warehouse.read(JOBS)
    current_format = warehouse.id_format() or DEFAULT_ID_FORMAT
    candidate_ids = jobs.select(
        col("job_id").alias("old_job_id"),
        target_format.column().alias("job_id"),
        (current_format.column() == col("job_id")).alias("sound"),
    )
    can_migrate = col("sound") & isnull("taken")
    id_mapping = candidate_ids.join(
        jobs.select("job_id", lit(True).alias("taken")), "job_id", "left"
    ).select(
        "old_job_id",
        when(can_migrate, col("job_id")).otherwise(col("old_job_id")).alias("job_id"),
        when(can_migrate, "migrated").otherwise("kept").alias("status"),
    )
    id_mapping = stage(id_mapping, "id_map")
    workspace.write_report(ID_MAP, run.run_id, id_mapping)
    workspace.write_report(
        KEPT_IDS,
        run.run_id,
        id_mapping.filter(col("status") == "kept").select("job_id"),
    )
    new_ids = id_mapping.select(
        col("old_job_id").alias("job_id"), col("job_id").alias("new_id")
    )
    with warehouse.changing_ids(target_format):
        # Rewrite the jobs table last, so that a retry computes the same mapping.
        for table in (JOB_SKILLS, JOBS):
            joined_df = warehouse.read(table).join(new_ids, "job_id", "left")
            warehouse.replace(
                table, joined_df.withColumn("job_id", coalesce("new_id", "job_id"))
            )
    return id_mapping


def archive_old_jobs(
    warehouse: Warehouse, archive: Warehouse, postings: DataFrame, cutoff: datetime
) -> DataFrame:
    """Move the jobs last seen before `cutoff`, and their links, to the corresponding tables in `archive`.

    Returns every job's `last_seen`: the latest of its `scraped_at` and its occurrences in the raw `postings`.
    Jobs with no timestamp are retained. Rows are archived before they are deleted and are never archived
    twice, so an interrupted call can safely be retried.
    """
    resume_interrupted_loads(warehouse)
    tables = (JOB_SKILLS, JOBS)
    archive.set_up(tables)
    job_timestamps = warehouse.read(JOBS).select(
        "job_id", col("scraped_at").alias("seen_at"), lit(True).alias("stored")
    )
    posting_timestamps = identify_postings(
        postings, warehouse.id_format() or DEFAULT_ID_FORMAT
    ).select("job_id", "seen_at", lit(False))
    latest_timestamps = (
        job_timestamps.union(posting_timestamps)
        .groupBy("job_id")
        .agg(F.max("seen_at").alias("last_seen"), bool_or("stored").alias("stored"))
    )
    last_seen_df = stage(latest_timestamps.filter("stored").drop("stored"), "last_seen")
    stale_jobs = last_seen_df.filter(col("last_seen") < lit(cutoff))
    if not stale_jobs.isEmpty():
        for table in tables:
            archive.insert_missing(
                table, warehouse.read(table).join(stale_jobs, "job_id", "left_semi")
            )
        for table in tables:
            warehouse.replace(
                table, warehouse.read(table).join(stale_jobs, "job_id", "left_anti")
            )
    return last_seen_df
