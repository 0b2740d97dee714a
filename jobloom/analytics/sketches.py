"""Approximate aggregations using fixed-size sketches, for tables too large to shuffle in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from jobloom.analytics.salaries import QUARTILES, filter_with_salary
from jobloom.functions.dates import week_start
from jobloom.functions.numbers import zero_if_null
from jobloom.functions.text import normalize_whitespace

# Maps each weekly sketch to the column whose distinct values it counts.
SKETCH_COLUMNS = {"companies": "company", "roles": "title_normalized", "cities": "city"}

# A sketch of 2 ** 14 buckets takes about 8 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_weekly_sketches(jobs: DataFrame) -> DataFrame:
    """Return one row per week with its job count and HyperLogLog sketches of companies, roles and cities."""
    # HLL sketches ignore empty strings, so prefix every value to ensure '' is counted.
    sketches = [
        hll_sketch_agg(concat(lit("="), column), HLL_LG_CONFIG_K).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    ]
    return jobs.groupBy(week_start("scraped_at").alias("week")).agg(
        count("*").alias("job_count"), *sketches
    )


def merge_sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Merge any subset of weekly sketches into one row of estimates. Values seen in multiple weeks count once."""
    estimates = [
        zero_if_null(hll_sketch_estimate(hll_union_agg(name))).alias(name)
        for name in SKETCH_COLUMNS
    ]
    return sketches.agg(zero_if_null(F.sum("job_count")).alias("job_count"), *estimates)


def distinct_count_estimates(sketches: DataFrame) -> DataFrame:
    """Return approximate distinct counts per week (`scope` 'week') and across all weeks (`scope` 'all')."""
    estimates = [hll_sketch_estimate(name).alias(name) for name in SKETCH_COLUMNS]
    weekly = sketches.select(
        lit("week").alias("scope"), "week", "job_count", *estimates
    )
    return weekly.unionByName(
        merge_sketch_estimates(sketches).withColumn("scope", lit("all")),
        allowMissingColumns=True,
    )


def salary_quartiles(jobs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate salary quartiles per searched role, level and currency, with relative rank error up to `rank_error`."""
    estimates = percentile_approx(
        col("salary_min").cast("double"), list(QUARTILES.values()), int(1 / rank_error)
    )
    return (
        filter_with_salary(jobs)
        .groupBy(
            col("search_query").alias("role"), "experience_level", "salary_currency"
        )
        .agg(
            count("*").alias("job_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def top_advertisers(raw_postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return companies that account for at least `min_share` of the raw postings with a company name.

    A frequent-items sketch with 2 / `min_share` counters finds all heavy hitters, possibly with false
    positives. A second pass counts only those candidates, so the long tail of names is never shuffled.
    """
    company = col("company")
    company_names = raw_postings.select(
        normalize_whitespace(company).alias("company")
    ).filter(company != "")
    candidates = company_names.stat.freqItems(["company"], min_share / 2).first()[0]
    counts = company_names.groupBy(
        when(company.isin(candidates), company).alias("company")
    ).agg(count("*").alias("sightings"))
    with_total = counts.withColumn(
        "total_sightings", counts.agg(F.sum("sightings")).scalar()
    )
    return with_total.filter(
        when(company.isNotNull(), col("sightings") / col("total_sightings"))
        >= min_share
    )
