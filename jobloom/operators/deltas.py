"""Compute the deltas between a cleaned batch and the warehouse. Loads are insert-only and never update a job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    length,
    lit,
    min_by,
    size,
    struct,
    substring,
    when,
)

from jobloom.functions.dates import parse_date, parse_timestamp
from jobloom.functions.numbers import zero_if_null
from jobloom.functions.text import or_empty
from jobloom.operators.cleaning import with_skills
from jobloom.operators.links import collect_skills_per_job, with_linked_skills
from jobloom.rules import RuleBook
from jobloom.schemas import INPUT_ORDER, JOBS, MONEY_TYPE, STORED_DESCRIPTION_LENGTH
from jobloom.scratch import Stager

CONFORMED_COLUMNS = [name for name in JOBS.columns if name != "created_at"]

# Maps each audit log column to its source field in the run's first posting.
_AUDIT_SEARCH_COLUMNS = {
    "source": "source",
    "query": "search_query",
    "location": "search_location",
}


def column_conversions() -> dict[str, Column]:
    """Return the expressions that convert cleaned columns to the `jobs` schema. Failed casts yield null."""
    return {
        "date_posted": parse_date("date_posted"),
        "scraped_at": parse_timestamp("scraped_at"),
        "salary_min": col("salary_min").try_cast(MONEY_TYPE),
        "salary_max": col("salary_max").try_cast(MONEY_TYPE),
        "description": substring(or_empty("description"), 1, STORED_DESCRIPTION_LENGTH),
    }


def conform_jobs(cleaned_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform cleaned postings to the `jobs` schema, followed by any `extra_columns`."""
    return cleaned_df.withColumns(column_conversions()).select(
        *CONFORMED_COLUMNS, *extra_columns
    )


def find_missing_rows(
    batch_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `target_df`.

    The target keys are first semi-joined to the batch. Spark can broadcast a small batch for that
    step, which it cannot do for an anti-join, so a daily load does not shuffle the warehouse.
    """
    key_columns = list(key_columns)
    existing_keys = target_df.select(key_columns).join(
        batch_df.select(key_columns), key_columns, "left_semi"
    )
    return batch_df.join(existing_keys, key_columns, "left_anti")


def plan_inserts(
    cleaned_df: DataFrame,
    jobs: DataFrame,
    job_skills: DataFrame,
    stage_fn: Stager = lambda df, purpose: df,
) -> DataFrame:
    """Return the rows of a staged batch whose job is not stored yet, with a `new_links` column.

    `new_links` holds the job's distinct skills, excluding any that are already stored as orphan links.

    If `stage_fn` materializes its input, the result is cheap to reuse and Spark knows the size of the new
    jobs before scanning the links: it skips the link shuffle for a few new jobs, and the scan for none.
    """
    new_jobs = stage_fn(find_missing_rows(cleaned_df, jobs, JOBS.key), "unseen")
    orphan_links = collect_skills_per_job(
        stage_fn(
            job_skills.join(new_jobs.select("job_id"), "job_id", "left_semi"),
            "stray_links",
        )
    )
    return (
        new_jobs.join(
            orphan_links.withColumnRenamed("skills", "stray"), "job_id", "left"
        )
        .withColumn("new_links", array_except("skills", coalesce("stray", array())))
        .drop("stray")
    )


def find_new_jobs(cleaned_df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the cleaned postings whose job is not stored. Reads `cleaned_df` once, so it need not be staged."""
    return cleaned_df.join(jobs, "job_id", "left_anti")


def get_new_links(inserts_df: DataFrame) -> DataFrame:
    """Explode the output of `plan_inserts` into the rows to append to `job_skills`."""
    return inserts_df.select("job_id", explode("new_links").alias("skill_name"))


def find_new_skills(inserts_df: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the inserted jobs' skills that are not in `skills`, with a null category and a count of those jobs."""
    return (
        inserts_df.select(explode(array_distinct("skills")).alias("skill_name"))
        .groupBy("skill_name")
        .agg(count("*").alias("new_jobs"))
        .join(skills, "skill_name", "left_anti")
        .select("skill_name", lit(None).cast("string").alias("category"), "new_jobs")
    )


def _first_search(order: Sequence[str]) -> Column:
    search = struct(
        *(col(field).alias(name) for name, field in _AUDIT_SEARCH_COLUMNS.items())
    )
    return min_by(search, struct(*order)).alias("search")


def summarize_batch(
    cleaned_df: DataFrame, order: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Return one row with a cleaned batch's job count and the `search` parameters of its first posting."""
    return cleaned_df.agg(_first_search(order), count("*").alias("total_scraped"))


def summarize_files(postings: DataFrame) -> DataFrame:
    """Compute `summarize_batch` per file of identified postings, as if each file were cleaned separately."""
    return postings.groupBy("file_name").agg(
        _first_search(INPUT_ORDER), count_distinct("job_id").alias("total_scraped")
    )


def build_audit_rows(
    runs: DataFrame, inserts_df: DataFrame, ran_at: datetime
) -> DataFrame:
    """Build one row per run with the `scrape_runs` columns and `skills_inserted`, the number of links added.

    `runs` holds `summarize_batch` rows and `inserts_df` holds `plan_inserts` rows; both need a `run_id`.
    Any other columns of `runs` come first in the output.
    """
    search = col("search")
    total_scraped = zero_if_null("total_scraped")
    inserted_count = zero_if_null("inserted")
    run_counts = inserts_df.groupBy("run_id").agg(
        count("*").alias("inserted"), F.sum(size("new_links")).alias("links")
    )
    return runs.join(run_counts, "run_id", "left").select(
        *runs.drop("run_id", "search", "total_scraped").columns,
        "run_id",
        *(
            when(search.isNull(), "").otherwise(search[name]).alias(name)
            for name in _AUDIT_SEARCH_COLUMNS
        ),
        total_scraped.alias("total_scraped"),
        inserted_count.alias("inserted"),
        (total_scraped - inserted_count).alias("skipped"),
        zero_if_null("links").alias("skills_inserted"),
        lit(ran_at).alias("ran_at"),
    )


def find_repost_changes(cleaned_df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find stored jobs reposted with a different salary or experience level, which an insert-only load ignores.

    `pay_change` is the relative change in `salary_min`, set only when both values share a known currency.
    """
    tracked_columns = {
        "salary_min": "salary_min",
        "salary_max": "salary_max",
        "currency": "salary_currency",
        "level": "experience_level",
    }
    tracked_values = struct(
        *(col(column).alias(name) for name, column in tracked_columns.items())
    )
    old, new = col("old"), col("new")
    is_comparable = (
        (old.salary_min > 0) & (old.currency == new.currency) & (old.currency != "")
    )
    relative_change = (new.salary_min - old.salary_min).cast(
        "double"
    ) / old.salary_min.cast("double")
    return (
        # Spark pushes the semi-join below the cleaning rules, so they only run on jobs that are already stored.
        conform_jobs(cleaned_df.join(jobs, "job_id", "left_semi"))
        .select("job_id", tracked_values.alias("new"))
        .join(jobs.select("job_id", tracked_values.alias("old")), "job_id")
        .filter(old != new)
        .select(
            "job_id",
            *(
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in tracked_columns
                for side in ("old", "new")
            ),
            when(is_comparable, relative_change).alias("pay_change"),
        )
    )


def diff_skill_links(
    jobs: DataFrame, job_skills: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the links to add and remove so that stored jobs match the skills extracted by `rules`.

    A description at the maximum stored length may be truncated, so no links are removed from its job.
    """
    is_complete = length(or_empty("description")) < STORED_DESCRIPTION_LENGTH
    tagged_df = with_skills(jobs, rules).select(
        "job_id", col("skills").alias("found"), is_complete.alias("complete")
    )
    changes = create_map(
        lit("added"),
        array_except("found", "skills"),
        lit("removed"),
        when(col("complete"), array_except("skills", "found")),
    )
    return (
        with_linked_skills(tagged_df, job_skills)
        .select("job_id", explode(changes).alias("change", "names"))
        .select("job_id", explode("names").alias("skill_name"), "change")
    )
