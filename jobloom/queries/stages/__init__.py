"""Queries that run full pipeline stages on a warehouse clone or copy and read back the written output."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from jobloom.functions.numbers import zero_if_null
from jobloom.functions.text import join_with_commas
from jobloom.operators.cleaning import clean_postings
from jobloom.operators.ranking import with_positions
from jobloom.plans.analyze import ReportBuilder, analyze, export
from jobloom.plans.scrape import scrape
from jobloom.plans.stages import run_stages
from jobloom.queries.trial import (
    TRIAL_RUN,
    read_all_jobs,
    clone_warehouse,
    create_etl_on_clone,
    read_inserted_jobs,
    create_workspace,
)
from jobloom.schemas import (
    CLEANED_TYPES,
    JOB_SKILLS,
    JOBS,
    RAW_FILES,
    SCRAPE_RUNS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from jobloom.scratch import staging
from jobloom.session import run_in_parallel, create_literal_df
from jobloom.sources.files import read_files
from jobloom.sources.tables import BYTES_PER_BATCH, DataFolder
from jobloom.streaming.ingest import start_ingest
from jobloom.warehouse.loading import resume_interrupted_loads
from jobloom.warehouse.parquet import ParquetWarehouse
from jobloom.warehouse.views import (
    DASHBOARD_TABLES,
    create_temp_views,
    publish_to_catalog,
)


def etl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load `raw_postings`, then return all jobs in the warehouse, both existing and new."""
    data = DataFolder(spark, data_dir)
    etl = create_etl_on_clone(data)
    etl.load_records(data.raw_postings, TRIAL_RUN)
    return read_all_jobs(etl.warehouse).select(
        *(
            "job_id",
            "is_new",
            "source",
            "title",
            "company",
            "city",
            "date_posted",
            "job_url",
            "salary_min",
        ),
        *(
            "salary_max",
            "salary_currency",
            "experience_level",
            "scraped_at",
            "created_at",
            "skills",
        ),
    )


def etl_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all of `raw_files` in a single run and return the inserted jobs."""
    data = DataFolder(spark, data_dir)
    etl = create_etl_on_clone(data)
    etl.load_files(data.raw_files, TRIAL_RUN)
    return read_inserted_jobs(etl.warehouse)


def etl_each_raw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file in `raw_files` as a separate run and return per-file statistics."""
    data = DataFolder(spark, data_dir)
    return (
        create_etl_on_clone(data)
        .load_each_file(data.raw_files, TRIAL_RUN)
        .drop("ran_at")
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Replay `raw_files` through the streaming ingest in arrival order and return the inserted jobs.

    The ingest stops after the first half of the files and is restarted for the rest. Files are loaded
    in batches of approximately `bytes_per_batch` bytes.
    """
    data = DataFolder(spark, data_dir)
    etl = create_etl_on_clone(data)
    landing_zone = DataFolder(spark, etl.workspace.raw)
    raw_files = data.raw_files
    arrival_micros = unix_micros("arrived_at")
    is_first_half = arrival_micros <= lit(
        raw_files.agg(percentile_approx(arrival_micros, 0.5)).first()[0]
    )
    for arrival_filter in (is_first_half, ~is_first_half):
        raw_files.filter(arrival_filter).write.parquet(
            landing_zone.location(RAW_FILES), mode="append"
        )
        file_stream = landing_zone.stream(RAW_FILES, bytes_per_batch=None)
        start_ingest(
            file_stream,
            etl,
            clock=lambda: TRIAL_RUN.at,
            bytes_per_batch=bytes_per_batch,
        ).awaitTermination()
    return read_inserted_jobs(etl.warehouse).select(
        *(
            "job_id",
            "source",
            "title",
            "company",
            "city",
            "job_url",
            "salary_min",
            "salary_max",
        ),
        *("experience_level", "scraped_at", "skills"),
    )


class _AuditFailingWarehouse(ParquetWarehouse):
    """Warehouse that simulates an outage after a load has written everything except its audit row."""

    def append(self, table: TableSpec, df: DataFrame) -> None:
        if table is SCRAPE_RUNS:
            raise InterruptedError("the load was stopped before its audit row")
        super().append(table, df)


def export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's eight CSV extracts and return each extract's size and header, or its error."""
    data = DataFolder(spark, data_dir)
    return export(
        spark,
        ReportBuilder(data.jobs, data.job_skills).extracts(),
        create_workspace(data).extracts,
    )


def publish_dashboard_sources(
    spark: SparkSession, data_dir: str, database: str = "jobloom_trial"
) -> DataFrame:
    """Publish the dashboard's tables, sorted views and extracts under fixed names and return all view rows.

    Rows are read from `database` in the catalog and numbered in each view's output order.
    """
    workspace = create_workspace(DataFolder(spark, data_dir))
    warehouse = ParquetWarehouse(spark, workspace.warehouse)
    warehouse.copy_from(ParquetWarehouse(spark, data_dir), DASHBOARD_TABLES)
    column_renames = dict.fromkeys(("jobs_posted", "open_roles"), "job_count")
    column_renames |= dict.fromkeys(("avg_salary_min", "avg_min_salary"), "avg_salary")
    views = [
        spark.table(f"{database}.{name}")
        .withColumnsRenamed(column_renames)
        .withColumn("view_name", lit(name))
        for name in publish_to_catalog(warehouse, database)
    ]
    unioned_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), views)
    extracts = ReportBuilder(
        warehouse.read(JOBS), warehouse.read(JOB_SKILLS)
    ).extracts()
    numbered_df, _ = run_in_parallel(
        spark,
        partial(with_positions, unioned_df, "view_name"),
        partial(export, spark, extracts, workspace.extracts),
    )
    return numbered_df.select(
        *(
            "view_name",
            "position",
            "skill_name",
            "role",
            "experience_level",
            "city",
            "salary_currency",
            "week",
        ),
        *(
            "source",
            "company",
            "job_count",
            "pct_of_jobs",
            "avg_salary",
            "avg_salary_max",
            "median_salary",
            "cities",
        ),
    )


def analyze_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five chart tables and the extracts, and return all plotted values and extract sizes."""
    data = DataFolder(spark, data_dir)
    return analyze(data.jobs, data.job_skills, create_workspace(data))
