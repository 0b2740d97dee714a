"""Dashboard tables, measures and slicers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from jobloom.analytics.roles import filter_by_role
from jobloom.analytics.salaries import filter_with_salary
from jobloom.functions.dates import start_of_day, month_start, utc_date
from jobloom.functions.numbers import mean, zero_if_null, round_to_integer
from jobloom.functions.text import join_with_commas
from jobloom.operators.links import collect_skills_per_job
from jobloom.operators.ranking import row_count, top
from jobloom.operators.skew import get_shuffle_partitions

SLICERS = ("month", "role", "city", "experience_level")


@dataclass(frozen=True)
class SlicerSelection:
    """Optional dashboard slicer filters. Rows with a null in a filtered column are excluded."""

    first_day: date | None = None
    last_day: date | None = None
    role_keyword: str = ""
    cities: Sequence[str] | None = None
    levels: Sequence[str] | None = None

    def of(self, jobs: DataFrame, job_skills: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the filtered `jobs` and `job_skills`, which can replace the full tables in any report."""
        if self.first_day is not None:
            jobs = jobs.filter(col("scraped_at") >= start_of_day(self.first_day))
        if self.last_day is not None:
            jobs = jobs.filter(
                col("scraped_at") < start_of_day(self.last_day + timedelta(days=1))
            )
        if self.cities is not None:
            jobs = jobs.filter(col("city").isin(list(self.cities)))
        if self.levels is not None:
            jobs = jobs.filter(col("experience_level").isin(list(self.levels)))
        jobs = filter_by_role(jobs, self.role_keyword)
        return jobs, job_skills.join(jobs, "job_id", "left_semi")


def overview_kpis(jobs: DataFrame) -> DataFrame:
    """Return warehouse-wide KPIs as a single row."""
    return jobs.agg(
        count("*").alias("total_jobs"),
        count_distinct("company").alias("companies"),
        count_distinct("city").alias("cities"),
        count_distinct("source").alias("sources"),
        round_to_integer(mean("salary_min")).alias("avg_salary"),
        utc_date(F.min("scraped_at")).alias("first_scraped"),
        utc_date(F.max("scraped_at")).alias("last_scraped"),
    )


def headline_kpis(jobs: DataFrame, job_skills: DataFrame, as_of: date) -> DataFrame:
    """Return one row with job count, mean salary, salary coverage, top skill and 7-day job count through `as_of`."""
    top_skill = (
        top(job_skills.groupBy("skill_name").count(), 1, "count", "skill_name")
        .select("skill_name")
        .scalar()
    )
    in_last_7_days = utc_date("scraped_at").between(as_of - timedelta(days=6), as_of)
    return jobs.agg(
        count("*").alias("total_jobs"),
        mean("salary_min").cast("double").alias("avg_salary"),
        try_divide(count("salary_min"), count("*")).alias("salary_coverage"),
        count_if(in_last_7_days).alias("jobs_last_7_days"),
    ).select(
        "total_jobs",
        "avg_salary",
        "salary_coverage",
        top_skill.alias("top_skill"),
        "jobs_last_7_days",
    )


def jobs_flat(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return the main denormalized table: one row per job, with comma-separated skills (null if none)."""
    return build_jobs_flat(jobs, collect_skills_per_job(job_skills))


def build_jobs_flat(
    jobs: DataFrame, skills_per_job: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Build the `jobs_flat` table from the output of `collect_skills_per_job`."""
    jobs_with_skills = jobs.join(skills_per_job, "job_id", "left")
    if newest_first:
        jobs_with_skills = jobs_with_skills.orderBy(desc("scraped_at"), "job_id")
    return jobs_with_skills.select(
        *(
            "job_id",
            "source",
            "title",
            "title_normalized",
            "company",
            "location",
            "city",
            "date_posted",
        ),
        *(
            "experience_level",
            "salary_min",
            "salary_max",
            "salary_currency",
            "salary_period",
            "search_query",
        ),
        utc_date("scraped_at").alias("scraped_date"),
        join_with_commas("skills").alias("skills"),
    )


def jobs_by_source(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("source").agg(count("*").alias("job_count"))


def experience_level_distribution(jobs: DataFrame) -> DataFrame:
    """Return the count and share of jobs per experience level."""
    level_counts = jobs.groupBy("experience_level").agg(count("*").alias("job_count"))
    return level_counts.withColumn("share", col("job_count") / row_count(jobs))


def salary_vs_skills(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return the salary and skill count of each job with a salary, for the scatter plot."""
    skill_counts = job_skills.groupBy("job_id").count()
    return (
        filter_with_salary(jobs)
        .join(skill_counts, "job_id", "left")
        .select(
            "job_id",
            "salary_min",
            "salary_currency",
            zero_if_null("count").alias("skills_count"),
        )
    )


def slicer_cube(jobs: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of the four slicers; `sliced_by` lists the active dimensions.

    Jobs are pre-aggregated per company, both by city and across all cities, then repartitioned by company
    and city. Each task explodes its rows into all subsets of the other slicers and counts each company
    once per combination, so the exploded rows are never shuffled. Skew is bounded: however many jobs and
    cities a company has, each (company, city) key has at most one row per month, role and level.
    """
    non_city_slicers = [name for name in SLICERS if name != "city"]
    # `subset` is a bitmask over the non-city slicers. Unlike grouping sets, `explode` preserves partitioning.
    subset_masks = explode(lit(list(range(2 ** len(non_city_slicers)))))
    is_active = {
        name: bit_get("subset", lit(bit)) == 1
        for bit, name in enumerate(non_city_slicers)
    }
    is_active["city"] = col("by_city")
    group_cols = ["by_city", "subset", *SLICERS]
    is_first_company_row = (
        row_number().over(Window.partitionBy("company", *group_cols).orderBy("company"))
        == 1
    )

    sum_aggs = [F.sum(name).alias(name) for name in ("job_count", "salaried", "pay")]
    sliced_by = concat_ws(
        ",", *(when(is_active[name], name) for name in SLICERS)
    ).alias("sliced_by")
    avg_salary = try_divide(col("pay").cast("double"), "salaried")
    return (
        jobs.withColumns(
            {"month": month_start("scraped_at"), "role": col("search_query")}
        )
        .groupingSets(
            [[*SLICERS, "company"], [*non_city_slicers, "company"]], *SLICERS, "company"
        )
        .agg(
            (grouping("city") == 0).alias("by_city"),
            count("*").alias("job_count"),
            count("salary_min").alias("salaried"),
            F.sum("salary_min").alias("pay"),
        )
        # Set an explicit partition count, or AQE would coalesce partitions based on their pre-explode size.
        .repartition(get_shuffle_partitions(jobs.sparkSession), "company", "city")
        .withColumn("subset", subset_masks)
        .withColumns(
            {name: when(is_active[name], col(name)) for name in non_city_slicers}
        )
        .withColumn("counted_company", when(is_first_company_row, col("company")))
        .groupBy(*group_cols)
        .agg(*sum_aggs, count("counted_company").alias("companies"))
        .select(
            sliced_by,
            *SLICERS,
            "job_count",
            "salaried",
            avg_salary.alias("avg_salary"),
            "companies",
        )
    )
