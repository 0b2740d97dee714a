"""Hiring activity by company, location and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lower,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from jobloom.functions.dates import month_start, week_start
from jobloom.functions.numbers import mean, zero_if_null, round_to_integer
from jobloom.operators.ranking import top_with_rank, top


def city_summary(jobs: DataFrame) -> DataFrame:
    """Return the job count and mean salary per city, excluding null and empty cities."""
    return (
        jobs.filter(col("city") != "")
        .groupBy("city")
        .agg(
            count("*").alias("job_count"),
            round_to_integer(mean("salary_min")).alias("avg_salary"),
        )
    )


def weekly_postings(jobs: DataFrame) -> DataFrame:
    """Count jobs per scrape week, source and searched role. Weeks without jobs are omitted."""
    week = week_start("scraped_at").alias("week")
    role = col("search_query").alias("role")
    return jobs.groupBy(week, "source", role).agg(count("*").alias("jobs_posted"))


def company_summary(jobs: DataFrame) -> DataFrame:
    """Return open roles, '|'-separated cities and mean salary per company, excluding null and empty names.

    Pre-aggregating by city limits skew: a large company reaches the final aggregation as one row per city.
    """
    return (
        jobs.filter(col("company") != "")
        .groupBy("company", "city")
        .agg(
            count("*").alias("jobs"),
            F.sum("salary_min").alias("pay"),
            count("salary_min").alias("salaried"),
        )
        .groupBy("company")
        .agg(
            F.sum("jobs").alias("open_roles"),
            array_join(sort_array(collect_list("city")), "|").alias("cities"),
            round_to_integer(
                try_divide(F.sum("pay").cast("decimal(25,2)"), F.sum("salaried"))
            ).alias("avg_min_salary"),
        )
    )


def top_companies(jobs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the companies with the most open roles, with their mean salary."""
    company_stats = (
        jobs.filter(col("company") != "")
        .groupBy("company")
        .agg(
            count("*").alias("open_roles"),
            round_to_integer(mean("salary_min")).alias("avg_min_salary"),
        )
    )
    return top(company_stats, limit, "open_roles", "company")


def top_roles(jobs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequently advertised roles, ranked by job count."""
    role = col("title_normalized")
    role_counts = (
        jobs.filter(role != "")
        .groupBy(role.alias("role"))
        .agg(count("*").alias("job_count"))
    )
    return top_with_rank(role_counts, limit, "job_count", "role")


def monthly_role_growth(jobs: DataFrame) -> DataFrame:
    """Compute month-over-month growth per searched role and city, zero-filling missing months."""
    dated_jobs = jobs.filter(isnotnull("scraped_at") & (col("city") != "")).select(
        col("search_query").alias("role"),
        "city",
        month_start("scraped_at").alias("month"),
    )
    month_spine = dated_jobs.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    ).scalar()
    current = zero_if_null(try_element_at("counts", "month"))
    previous = when(
        col("months_passed") > 0,
        zero_if_null(try_element_at("counts", add_months("month", -1))),
    )
    return (
        dated_jobs.groupBy("role", "city", "month")
        .count()
        .groupBy("role", "city")
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("counts"))
        .withColumn("calendar", month_spine)
        .select(
            "role",
            "city",
            "counts",
            posexplode("calendar").alias("months_passed", "month"),
        )
        .select(
            "role",
            "city",
            "month",
            current.alias("job_count"),
            previous.alias("previous_count"),
            try_divide(100 * (current - previous), previous).alias("growth_pct"),
        )
    )


def cross_source_matches(jobs: DataFrame) -> DataFrame:
    """Find openings advertised on multiple sources, which get a separate job id per source."""
    match_cols = ["role", "company_key", "city"]
    first_seen_order = struct(
        isnull("scraped_at").alias("undated"), "scraped_at", "job_id", "source"
    )
    return (
        jobs.withColumns(
            {"role": col("title_normalized"), "company_key": lower("company")}
        )
        .filter((col("role") != "") & (col("company") != "") & (col("city") != ""))
        .groupBy(match_cols)
        .agg(
            count("*").alias("job_count"),
            count_distinct("source").alias("source_count"),
            F.min(first_seen_order)["job_id"].alias("first_job_id"),
            F.min(first_seen_order)["source"].alias("first_source"),
        )
        .filter(col("source_count") > 1)
    )


def weekly_scrape_yield(scrape_runs: DataFrame) -> DataFrame:
    """Aggregate the audit log into weekly new-job counts for each scheduled search."""
    return (
        scrape_runs.groupBy(week_start("ran_at").alias("week"), "source", "query")
        .agg(
            count("*").alias("runs"),
            count_if(zero_if_null("inserted") == 0).alias("dry_runs"),
            *(
                F.sum(zero_if_null(name)).alias(name)
                for name in ("total_scraped", "inserted", "skipped")
            ),
        )
        .withColumn("new_share", try_divide("inserted", "total_scraped"))
    )
