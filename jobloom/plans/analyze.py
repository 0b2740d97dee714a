"""The analyze stage: build the standard chart tables and the dashboard's CSV extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, lit

from jobloom.analytics import dashboard, market, salaries, skills
from jobloom.operators.links import collect_skills_per_job
from jobloom.operators.ranking import sort_descending, top
from jobloom.plans.workspace import Workspace
from jobloom.scratch import save, stage_lazily
from jobloom.session import run_in_parallel, create_literal_df
from jobloom.sources.csv_files import csv_reader, write_csv

log = logging.getLogger(__name__)

ExtractBuilders = Mapping[str, Callable[[], DataFrame]]


class ChartSpec(NamedTuple):
    """A chart's table builder, label columns and value column."""

    build: Callable[[], DataFrame]
    labels: tuple[str, ...]
    value: str


class ReportBuilder:
    """Builds the chart tables and extracts for one snapshot of the warehouse.

    Shared intermediate results are staged once, so the links are shuffled once for all thirteen outputs.
    Staging is lazy, so a failure only affects the outputs that depend on the failed result.
    """

    def __init__(self, jobs: DataFrame, job_skills: DataFrame):
        self.jobs = jobs
        self._sets = stage_lazily(
            lambda: collect_skills_per_job(job_skills), "skill_sets"
        )
        self._counts = stage_lazily(
            lambda: skills.skill_counts_from_sets(self._sets()), "skill_counts"
        )
        self._cells = stage_lazily(
            lambda: salaries.salary_cells(jobs, min_jobs=3), "salary_cells"
        )

    def charts(self) -> dict[str, ChartSpec]:
        build_box_stats = partial(salaries.salary_box_stats, self.jobs)
        build_top_cities = partial(salaries.top_paying_cities, self.jobs)
        return {
            "top_skills": ChartSpec(
                lambda: skills.ranked_skills_from_demand(self._demand()),
                ("skill_name",),
                "job_count",
            ),
            "skill_cooccurrence": ChartSpec(
                lambda: self._pairs(leading=15), ("skill_a", "skill_b"), "co_count"
            ),
            "salary_by_role": ChartSpec(
                lambda: salaries.salary_bands_from_stats(self._cells()),
                ("role_label",),
                "median_salary",
            ),
            "salary_by_experience": ChartSpec(
                build_box_stats, ("experience_level",), "median_salary"
            ),
            "salary_by_city": ChartSpec(build_top_cities, ("city",), "avg_salary"),
        }

    def extracts(self) -> ExtractBuilders:
        """Return builders for the eight dashboard tables, each sorted in display order."""
        jobs = self.jobs
        weekly_order = [asc_nulls_last("week"), "source", "role"]
        return {
            "jobs_clean": lambda: dashboard.build_jobs_flat(
                jobs, self._sets(), newest_first=True
            ),
            "skills_frequency": lambda: top(
                self._demand(), 50, "job_count", "skill_name"
            ),
            "skill_cooccurrence": lambda: sort_descending(
                self._pairs(leading=20), "co_count"
            ),
            "salary_bands": lambda: sort_descending(self._cells(), "median_salary"),
            "location_heatmap": lambda: sort_descending(
                market.city_summary(jobs), "job_count"
            ),
            "jobs_over_time": lambda: market.weekly_postings(jobs).orderBy(
                weekly_order
            ),
            "top_companies": lambda: market.top_companies(jobs, limit=30),
            "overview_kpis": lambda: dashboard.overview_kpis(jobs),
        }

    def _demand(self) -> DataFrame:
        return skills.with_pct_of_jobs(self._counts(), self.jobs)

    def _pairs(self, leading: int) -> DataFrame:
        return skills.skill_pairs_from_sets(self._sets(), self._counts(), leading)


def export(spark: SparkSession, extracts: ExtractBuilders, folder: str) -> DataFrame:
    """Write the extracts in parallel, overwriting existing ones, and read each back to verify it.

    Returns `name, row_count, header, error` per extract. A failed extract does not stop the others.
    """

    def export_extract(name: str) -> tuple:
        try:
            written_df = csv_reader(spark).csv(
                write_csv(extracts[name](), folder, name)
            )
            return name, written_df.count(), ",".join(written_df.columns), None
        except Exception as exc:
            log.exception("extract %s failed", name)
            return name, None, None, f"{type(exc).__name__}: {exc}".splitlines()[0]

    results = run_in_parallel(
        spark, *(partial(export_extract, name) for name in extracts)
    )
    return create_literal_df(
        spark, results, "name string, row_count bigint, header string, error string"
    )


def analyze(jobs: DataFrame, job_skills: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the chart tables and extracts, overwriting existing ones.

    Returns `report, label, value` for every chart data point and every extract's row count, as written.
    """
    spark = jobs.sparkSession
    builder = ReportBuilder(jobs, job_skills)

    def to_summary_rows(
        report_name: str,
        df: DataFrame,
        label_columns: tuple[str, ...],
        value_column: str,
    ) -> DataFrame:
        label = concat_ws(" & ", *label_columns)
        return df.select(
            lit(report_name), label, col(value_column).cast("double")
        ).toDF("report", "label", "value")

    def write_chart(name: str, chart: ChartSpec) -> DataFrame:
        written_df = save(
            chart.build(), f"{workspace.charts}/{name}.parquet", mode="overwrite"
        )
        return to_summary_rows(name, written_df, chart.labels, chart.value)

    def write_extracts() -> DataFrame:
        manifest = export(spark, builder.extracts(), workspace.extracts)
        return to_summary_rows("exports", manifest, ("name",), "row_count")

    chart_tasks = (
        partial(write_chart, name, chart) for name, chart in builder.charts().items()
    )
    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, *chart_tasks, write_extracts)
    )
