"""SQL access to a warehouse's four tables and five standard views."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, md5, struct, to_json

from jobloom.analytics import market, salaries, skills
from jobloom.operators.ranking import sort_descending
from jobloom.schemas import JOB_SKILLS, JOBS, SKILLS, WAREHOUSE_TABLES, TableSpec
from jobloom.session import run_in_parallel
from jobloom.sources import folders
from jobloom.warehouse.base import Warehouse

DASHBOARD_TABLES = (JOBS, JOB_SKILLS, SKILLS)


def build_standard_views(
    jobs: DataFrame, job_skills: DataFrame
) -> dict[str, DataFrame]:
    """Build the standard views by name, each sorted so that a LIMIT returns its top rows."""
    return {
        "v_skill_demand": sort_descending(
            skills.skill_demand(jobs, job_skills), "job_count"
        ),
        "v_salary_by_role": sort_descending(
            salaries.salary_cells(jobs), "median_salary"
        ),
        "v_jobs_over_time": market.weekly_postings(jobs).orderBy(
            asc_nulls_last("week"), "source", "role"
        ),
        "v_location_heatmap": sort_descending(market.city_summary(jobs), "job_count"),
        "v_top_companies": sort_descending(market.company_summary(jobs), "open_roles"),
    }


def create_temp_views(warehouse: Warehouse) -> list[str]:
    """Register the tables and standard views as temp views and return the standard views' names."""
    jobs, job_skills, _, _ = map(warehouse.expose, WAREHOUSE_TABLES)
    views = build_standard_views(jobs, job_skills)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_to_catalog(warehouse: Warehouse, database: str) -> list[str]:
    """Create or replace the three dashboard tables and the five sorted views in a catalog database.

    Any catalog client can query them by name. They are not materialized, so they reflect later
    loads without being republished. Returns the names of the views.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    spark = warehouse.spark
    sources = {table: warehouse.sql_source(table) for table in DASHBOARD_TABLES}
    db_location = folders.absolute_path(spark, f"{warehouse.journal}/catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home",
        {"home": db_location},
    )
    for table, source in sources.items():
        if source != f"{database}.{table.name}":
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{table.name} AS SELECT {', '.join(table.columns)} FROM {source}"
            )
    script = Path(__file__).with_name("catalog_views.sql").read_text(encoding="utf-8")
    for statement in script.format(db=database).split(";\n"):
        spark.sql(statement)
    return re.findall(r"VIEW \{db\}\.(\w+)", script)


def materialize_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Materialize or refresh the views as warehouse tables, for dashboards that connect to a database.

    Each table gets a `row_key` column so that task retries cannot insert duplicates. Returns the stored tables.
    """

    def materialize_view(name: str, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("row_key", md5(to_json(struct("*"))))
        table = TableSpec(name, dict(keyed_df.dtypes), key=("row_key",))
        write = warehouse.replace if warehouse.exists(table) else warehouse.create
        write(table, keyed_df)
        return warehouse.read(table)

    views = build_standard_views(warehouse.read(JOBS), warehouse.read(JOB_SKILLS))
    return dict(
        zip(
            views,
            run_in_parallel(
                warehouse.spark,
                *(partial(materialize_view, *view) for view in views.items()),
            ),
        )
    )


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL against the tables and views. Each `:name` parameter is bound, never interpolated."""
    create_temp_views(warehouse)
    return warehouse.spark.sql(statement, args=dict(parameters or {}))
