"""Skill demand analytics: overall counts, role and city breakdowns, co-occurrence and trends.

Job-skill links are joined to jobs on `job_id`, which is not skewed, and are aggregated per skill before
any shuffle on skill name. Windows run over those aggregates, so their size is bounded by the skill vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    lag,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from jobloom.analytics.roles import STANDARD_ROLES, explode_by_role, filter_by_role
from jobloom.functions.dates import month_start
from jobloom.functions.numbers import zero_if_null, percent, rank_tier
from jobloom.functions.text import title_case
from jobloom.operators.links import count_cooccurrences, collect_skills_per_job
from jobloom.operators.ranking import top_with_rank, row_count, top


def skill_counts(job_skills: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct jobs per skill, optionally also grouped by `group_cols`."""
    return job_skills.groupBy(*group_cols, "skill_name").agg(
        count_distinct("job_id").alias("job_count")
    )


def skill_counts_from_sets(skill_sets: DataFrame) -> DataFrame:
    """Compute `skill_counts` from `collect_skills_per_job` output without shuffling the links again."""
    skill_names = skill_sets.select(explode("skills").alias("skill_name"))
    return skill_names.groupBy("skill_name").agg(count("*").alias("job_count"))


def with_pct_of_jobs(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    return counts.withColumn("pct_of_jobs", percent("job_count", row_count(jobs)))


def skill_demand(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return each skill's job count and its percentage of all jobs."""
    return with_pct_of_jobs(skill_counts(job_skills), jobs)


def top_skills(jobs: DataFrame, job_skills: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top skills by job count, in descending order."""
    return top(skill_demand(jobs, job_skills), limit, "job_count", "skill_name")


def _role_skill_counts(
    jobs: DataFrame, job_skills: DataFrame, keyword: str
) -> DataFrame:
    return skill_counts(
        job_skills.join(filter_by_role(jobs, keyword), "job_id", "left_semi")
    )


def skills_by_role(
    jobs: DataFrame, job_skills: DataFrame, keyword: str, limit: int = 25
) -> DataFrame:
    """Return the top skills among jobs whose role contains the keyword."""
    counts = _role_skill_counts(jobs, job_skills, keyword).withColumnRenamed(
        "job_count", "freq"
    )
    return top(counts, limit, "freq", "skill_name")


def ranked_skills(
    jobs: DataFrame, job_skills: DataFrame, keyword: str = "", limit: int = 25
) -> DataFrame:
    """Return the top-skills chart data, overall or for one role, with ranks and colour tiers.

    `pct_of_jobs` is populated only for the overall chart.
    """
    if not keyword:
        return ranked_skills_from_demand(skill_demand(jobs, job_skills), limit=limit)
    demand = _role_skill_counts(jobs, job_skills, keyword).withColumn(
        "pct_of_jobs", lit(None).cast("double")
    )
    return ranked_skills_from_demand(demand, keyword, limit)


def ranked_skills_from_demand(
    demand: DataFrame, scope: str = "overall", limit: int = 25
) -> DataFrame:
    """Compute `ranked_skills` from a DataFrame with the `skill_demand` schema."""
    return top_with_rank(demand, limit, "job_count", "skill_name").select(
        lit(scope).alias("scope"), "*", rank_tier(col("rank"), 5, 15).alias("tier")
    )


def skill_pairs(job_skills: DataFrame, top_n: int = 15) -> DataFrame:
    """Count the jobs in which each pair of the `top_n` most frequent skills co-occurs."""
    skill_sets = collect_skills_per_job(job_skills)
    return skill_pairs_from_sets(skill_sets, skill_counts_from_sets(skill_sets), top_n)


def skill_pairs_from_sets(
    skill_sets: DataFrame, counts: DataFrame, top_n: int = 15
) -> DataFrame:
    """Compute `skill_pairs` from the outputs of `collect_skills_per_job` and `skill_counts`."""
    top_skill_names = (
        top(counts, top_n, "job_count", "skill_name")
        .agg(collect_list("skill_name"))
        .scalar()
    )
    return count_cooccurrences(
        skill_sets.withColumn("skills", array_intersect("skills", top_skill_names))
    )


def skill_matrix(job_skills: DataFrame, top_n: int = 15) -> DataFrame:
    """Return `skill_pairs` as symmetric, zero-filled heat map cells, with `shown` marking the lower triangle.

    The pairs, at most `top_n` squared, are aggregated into a single row and then exploded into the grid.
    """
    row_skill = col("row_skill")
    column_skill = col("column_skill")
    map_entry = struct(array("skill_a", "skill_b"), "co_count")
    return (
        skill_pairs(job_skills, top_n)
        .agg(map_from_entries(collect_list(map_entry)).alias("counts"))
        .withColumn("axis", sort_array(array_distinct(flatten(map_keys("counts")))))
        .withColumn("row_skill", explode("axis"))
        .withColumn("column_skill", explode("axis"))
        .select(
            row_skill,
            column_skill,
            zero_if_null(
                try_element_at("counts", sort_array(array(row_skill, column_skill)))
            ).alias("co_count"),
            (row_skill > column_skill).alias("shown"),
        )
    )


def _rank_within_group(counts: DataFrame, group: str, measure: str) -> DataFrame:
    window = Window.partitionBy(group).orderBy(desc(measure), "skill_name")
    return counts.withColumn("rank", row_number().over(window))


def _rank_role_skills(
    jobs: DataFrame, job_skills: DataFrame, roles: Sequence[str], limit: int
) -> DataFrame:
    role_skills = explode_by_role(jobs, roles).join(job_skills, "job_id")
    counts = skill_counts(role_skills, "role").withColumnRenamed("job_count", "freq")
    return _rank_within_group(counts, "role", "freq").filter(col("rank") <= limit)


def role_top_skills(
    jobs: DataFrame,
    job_skills: DataFrame,
    roles: Sequence[str] = STANDARD_ROLES,
    limit: int = 10,
) -> DataFrame:
    """Return the top skills for each role. A job counts towards every role it matches."""
    ranked = _rank_role_skills(jobs, job_skills, roles, limit)
    return ranked.select(title_case("role").alias("role"), "rank", "skill_name", "freq")


def role_skill_pivot(
    jobs: DataFrame,
    job_skills: DataFrame,
    roles: Sequence[str] = STANDARD_ROLES,
    per_role: int = 10,
    limit: int = 15,
) -> DataFrame:
    """Return skills in the top `per_role` of two or more roles, pivoted to one column per role.

    Rows are sorted by their frequency in the alphabetically first role that has any ranked skills.
    """
    role, freq = col("role"), col("freq")
    role_conditions = {
        keyword.replace(" ", "_"): role == keyword for keyword in sorted(roles)
    }
    ranked = _rank_role_skills(jobs, job_skills, roles, per_role)
    return (
        ranked.withColumn("first_role", ranked.agg(F.min(role)).scalar())
        .groupBy("skill_name")
        .agg(
            *(
                zero_if_null(F.max(when(is_role, freq))).alias(name)
                for name, is_role in role_conditions.items()
            ),
            zero_if_null(F.max(when(role == col("first_role"), freq))).alias(
                "sort_key"
            ),
            count("*").alias("leads_in"),
        )
        .filter(col("leads_in") >= 2)
        .transform(top, limit, "sort_key", "skill_name")
        .drop("sort_key", "leads_in")
    )


def _with_group_sizes(
    counts: DataFrame, jobs: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add `total_jobs`, the job count of each row's group. The struct join key makes the join null-safe."""
    join_key = struct(*group).alias("group")
    group_sizes = (
        jobs.groupBy(*group)
        .agg(count("*").alias("total_jobs"))
        .select(join_key, "total_jobs")
    )
    return counts.select("*", join_key).join(group_sizes, "group").drop("group")


def _skill_demand_by_group(
    jobs: DataFrame, job_skills: DataFrame, *group: str
) -> DataFrame:
    return _with_group_sizes(
        skill_counts(jobs.join(job_skills, "job_id"), *group), jobs, group
    )


def skill_share_by_role_city(
    jobs: DataFrame, job_skills: DataFrame, roles: Sequence[str] = STANDARD_ROLES
) -> DataFrame:
    """Return the percentage of jobs requiring each skill, per role and city."""
    role_jobs = explode_by_role(jobs.filter(col("city") != ""), roles)
    return _skill_demand_by_group(role_jobs, job_skills, "role", "city").withColumn(
        "pct_of_jobs", percent("job_count", "total_jobs")
    )


def top_skill_combo(
    jobs: DataFrame, job_skills: DataFrame, roles: Sequence[str] = STANDARD_ROLES
) -> DataFrame:
    """Return the most frequent skill pair for each role and experience level."""
    group = ["role", "experience_level"]
    role_jobs = explode_by_role(jobs, roles)
    top_pair = min_by(
        struct("skill_a", "skill_b", "co_count"),
        struct(-col("co_count"), "skill_a", "skill_b"),
    )
    return (
        count_cooccurrences(
            role_jobs.join(collect_skills_per_job(job_skills), "job_id"), by=group
        )
        .groupBy(group)
        .agg(top_pair.alias("best"))
        .select(*group, "best.*")
        .transform(_with_group_sizes, role_jobs, group)
    )


def skill_trends(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return each skill's monthly share of jobs and rank, along with the previous calendar month's values."""
    job_months = jobs.dropna(subset="scraped_at").select(
        "job_id", month_start("scraped_at").alias("month")
    )
    window = Window.partitionBy("skill_name").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return (
        _skill_demand_by_group(job_months, job_skills, "month")
        .withColumn("share", col("job_count") / col("total_jobs"))
        .drop("total_jobs")
        .transform(_rank_within_group, "month", "job_count")
        .withColumns(
            {
                f"previous_{name}": when(is_consecutive, lag(name).over(window))
                for name in ("share", "rank")
            }
        )
    )
