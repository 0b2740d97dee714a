"""Salary reports. "Salary" means the advertised annual lower bound, `salary_min`.

No currency conversion is applied. Reports that do not group by currency mix currencies; filter `jobs`
first to avoid that. All medians and quartiles are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    substring,
    try_divide,
    when,
)

from jobloom.analytics.roles import STANDARD_ROLES, explode_by_role, filter_by_role
from jobloom.functions.numbers import mean, zero_if_null, rank_tier, round_to_integer
from jobloom.functions.salary import format_rupees
from jobloom.functions.text import title_case
from jobloom.operators.quantiles import (
    interpolated_quantile,
    exact_quantiles,
    build_cumulative_counts,
    lookup_values_at_positions,
)
from jobloom.operators.ranking import ranked, top_with_rank, top
from jobloom.rules import LEVELS, UNSPECIFIED_LEVEL
from jobloom.scratch import stage

BOX_PLOT_LEVELS = (*LEVELS, UNSPECIFIED_LEVEL)
QUARTILES = {"q1": 0.25, "median_salary": 0.5, "q3": 0.75}

# Tukey's rule: a whisker extends at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = Decimal("1.5")
ROLE_LABEL_LENGTH = 30


def filter_with_salary(jobs: DataFrame) -> DataFrame:
    return jobs.filter(isnotnull("salary_min"))


def salary_rows(jobs: DataFrame, keyword: str = "") -> DataFrame:
    """Return row-level salaries for a distribution, optionally filtered by role keyword."""
    return filter_by_role(filter_with_salary(jobs), keyword).select(
        "salary_min",
        "salary_max",
        "salary_currency",
        "experience_level",
        "city",
        "title_normalized",
    )


def salary_labels(jobs: DataFrame) -> DataFrame:
    """Return each salary with the short display label used in reports."""
    return filter_with_salary(jobs).select(
        "job_id", "salary_min", format_rupees(col("salary_min")).alias("label")
    )


def salary_cells(jobs: DataFrame, min_jobs: int = 1) -> DataFrame:
    """Compute salary statistics, rounded to integers, per role, level, city and currency.

    Means and medians are derived from job counts per group and salary value. Groups with fewer than
    `min_jobs` salaries are dropped before their values are sorted.
    """
    group_key = struct(
        col("title_normalized").alias("role"),
        "experience_level",
        "city",
        "salary_currency",
    )
    salary_max_aggs = [
        F.sum("salary_max").alias("upper_sum"),
        count("salary_max").alias("uppers"),
    ]
    cum_counts = build_cumulative_counts(
        jobs.withColumn("cell", group_key),
        ["cell"],
        "salary_min",
        col("total") >= min_jobs,
        salary_max_aggs,
    )

    def rounded_mean(sum_col: Column | str, count_col: str) -> Column:
        return round_to_integer(
            try_divide(F.sum(sum_col).cast("decimal(25,2)"), F.sum(count_col))
        )

    measures = {
        "job_count": F.sum("copies"),
        "avg_salary_min": rounded_mean(col("value") * col("copies"), "copies"),
        "avg_salary_max": rounded_mean("upper_sum", "uppers"),
        "median_salary": round_to_integer(interpolated_quantile(0.5)),
    }
    stats = cum_counts.groupBy("cell").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return stats.select(
        "cell.role",
        "cell.experience_level",
        "cell.city",
        *measures,
        "cell.salary_currency",
    )


def role_salary_bands(jobs: DataFrame, limit: int = 12, min_jobs: int = 5) -> DataFrame:
    """Return the salary range and median of the most common roles for the salary-by-role chart, lowest median first.

    Each of a role's `salary_cells` groups is weighted equally.
    """
    return salary_bands_from_stats(
        stage(salary_cells(jobs, min_jobs), "salary_cells"), limit, min_jobs
    )


def salary_bands_from_stats(
    stats: DataFrame, limit: int = 12, min_jobs: int = 5
) -> DataFrame:
    """Compute `role_salary_bands` from `salary_cells` output, which is read several times and should be staged."""
    stats = stats.filter(isnotnull("role") & (col("job_count") >= min_jobs))
    top_roles = top(
        stats.groupBy("role").agg(F.sum("job_count").alias("jobs")),
        limit,
        "jobs",
        "role",
    )
    label = substring(title_case("role"), 1, ROLE_LABEL_LENGTH)
    top_role_stats = stats.join(broadcast(top_roles), "role", "left_semi").withColumn(
        "role_label", label
    )
    medians = exact_quantiles(
        top_role_stats, ["role_label"], "median_salary", {"median": 0.5}
    )
    return (
        top_role_stats.groupBy("role_label")
        .agg(
            avg("avg_salary_min").alias("band_min"),
            avg("avg_salary_max").alias("band_max"),
        )
        .join(
            medians.select(
                "role_label", col("median").cast("double").alias("median_salary")
            ),
            "role_label",
        )
        .transform(ranked, limit, "median_salary", "role_label")
    )


def _with_box_plot_stats(jobs: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Join salaried jobs to their level's quartiles and Tukey fences, broadcast as one row per level."""
    salaried_jobs = filter_with_salary(jobs).filter(
        col("experience_level").isin(*levels)
    )
    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    level_stats = exact_quantiles(
        salaried_jobs, ["experience_level"], "salary_min", QUARTILES
    ).withColumns(
        {"low_fence": col("q1") - fence_offset, "high_fence": col("q3") + fence_offset}
    )
    return salaried_jobs.join(broadcast(level_stats), "experience_level")


def salary_box_stats(
    jobs: DataFrame, levels: Sequence[str] = BOX_PLOT_LEVELS
) -> DataFrame:
    """Compute box-plot statistics per level. Whiskers end at the most extreme salaries within the fences."""
    salary = col("salary_min")
    min_inlier = F.min(when(salary >= col("low_fence"), salary))
    max_inlier = F.max(when(salary <= col("high_fence"), salary))
    return (
        _with_box_plot_stats(jobs, levels)
        .groupBy("experience_level", *QUARTILES)
        .agg(
            count("*").alias("job_count"),
            least(min_inlier, "q1").alias("whisker_low"),
            greatest(max_inlier, "q3").alias("whisker_high"),
        )
        .select(
            "experience_level",
            array_position(lit(list(levels)), col("experience_level"))
            .cast("int")
            .alias("level_order"),
            "job_count",
            *(
                col(name).cast("double")
                for name in ("whisker_low", *QUARTILES, "whisker_high")
            ),
        )
    )


def salary_outliers(
    jobs: DataFrame, levels: Sequence[str] = BOX_PLOT_LEVELS
) -> DataFrame:
    """Return jobs with salaries outside their level's fences, often a sign of misparsed salary text."""
    salary = col("salary_min")
    side = when(salary < col("low_fence"), "low").when(
        salary > col("high_fence"), "high"
    )
    return (
        _with_box_plot_stats(jobs, levels)
        .select(
            "job_id",
            "experience_level",
            "salary_raw",
            "salary_min",
            "salary_currency",
            side.alias("side"),
        )
        .dropna(subset="side")
    )


def top_paying_cities(jobs: DataFrame, limit: int = 10, min_jobs: int = 3) -> DataFrame:
    """Return the cities with the highest mean salary, among those with at least `min_jobs` salaried jobs."""
    city_stats = (
        filter_with_salary(jobs)
        .filter(col("city") != "")
        .groupBy("city")
        .agg(mean("salary_min").alias("avg_salary"), count("*").alias("job_count"))
        .filter(col("job_count") >= min_jobs)
    )
    return top_with_rank(city_stats, limit, "avg_salary", "city").withColumns(
        {
            "avg_salary": col("avg_salary").cast("double"),
            "tier": rank_tier(col("rank"), 3, 6),
        }
    )


def role_median_range(
    jobs: DataFrame, roles: Sequence[str] = STANDARD_ROLES
) -> DataFrame:
    """Return the median lower and upper salary bounds per role and currency."""
    group_cols = ["role", "salary_currency"]
    bounds = explode_by_role(filter_with_salary(jobs), roles).unpivot(
        group_cols, ["salary_min", "salary_max"], "bound", "amount"
    )
    is_lower_bound = col("bound") == "salary_min"
    median = col("median").cast("double")
    return (
        exact_quantiles(bounds, [*group_cols, "bound"], "amount", {"median": 0.5})
        .groupBy(group_cols)
        .agg(
            F.max("total").alias("job_count"),
            F.max(when(is_lower_bound, median)).alias("median_min"),
            F.max(when(~is_lower_bound, median)).alias("median_max"),
        )
    )


def skill_salary_premium(
    jobs: DataFrame, job_skills: DataFrame, currency: str = "INR", min_jobs: int = 5
) -> DataFrame:
    """Compare the median salary of jobs with and without each skill, within each experience level.

    Jobs without a skill are never materialized, as that would require a cross join of jobs and skills.
    Instead, the k-th such job is looked up in the level's sorted salaries, at position k plus the
    number of preceding jobs that have the skill.
    """
    salaried_jobs = jobs.filter(
        (col("salary_currency") == currency) & (col("salary_min") > 0)
    ).select("job_id", struct("experience_level").alias("level"), "salary_min")
    level_cum_counts = stage(
        build_cumulative_counts(salaried_jobs, ["level"], "salary_min"), "salary_ladder"
    )
    level_offsets = level_cum_counts.select(
        "level",
        "value",
        col("offset").alias("all_below"),
        col("total").alias("all_jobs"),
    )
    skill_cum_counts = build_cumulative_counts(
        salaried_jobs.join(job_skills, "job_id").distinct(),
        ["level", "skill_name"],
        "salary_min",
    )

    total_without = col("all_jobs") - col("total")
    offset_without = col("all_below") - col("offset")
    median_indices = (floor((total_without - 1) / 2), floor(total_without / 2))
    positions = [
        F.max(k) + zero_if_null(F.sum(when(offset_without <= k, col("copies"))))
        for k in median_indices
    ]
    skill_stats = (
        skill_cum_counts.join(level_offsets, ["level", "value"])
        .groupBy("level", "skill_name")
        .agg(
            F.max("total").alias("jobs_with"),
            F.max(total_without).alias("jobs_without"),
            interpolated_quantile(0.5).cast("double").alias("median_with"),
            array(*positions).alias("positions"),
        )
        .filter(least("jobs_with", "jobs_without") >= max(min_jobs, 1))
        .withColumn("position", explode("positions"))
    )
    return (
        lookup_values_at_positions(skill_stats, level_cum_counts, ["level"])
        .groupBy(
            col("level.experience_level"),
            "skill_name",
            "jobs_with",
            "jobs_without",
            "median_with",
        )
        .agg(avg("value").cast("double").alias("median_without"))
        .withColumn("pay_ratio", col("median_with") / col("median_without"))
    )
