"""Clean, deduplicate and enrich raw postings into one row per job.

Each step is a `DataFrame -> DataFrame` transform built from native expressions. The whole pipeline
shuffles once, to deduplicate by `job_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    lit,
    min_by,
    size,
    struct,
    substring_index,
    trim,
)

from jobloom.functions import matching, salary
from jobloom.functions.dates import format_timestamp, parse_timestamp
from jobloom.functions.text import (
    has_text,
    or_empty,
    normalize_title,
    normalize_whitespace,
    title_case,
)
from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.rules import DEFAULT_RULES, UNSPECIFIED_LEVEL, RuleBook
from jobloom.schemas import CLEANED_TYPES, INPUT_ORDER, RAW_FIELDS


def add_missing_columns(postings: DataFrame) -> DataFrame:
    """Add raw columns that the collector omitted, defaulting to '' or, for `scraped_at`, the current time."""
    missing_columns = set(RAW_FIELDS).difference(postings.columns)
    return postings.withColumns(
        {
            name: (
                format_timestamp(current_timestamp())
                if name == "scraped_at"
                else lit("")
            )
            for name in sorted(missing_columns)
        }
    )


def drop_blank_titles(postings: DataFrame) -> DataFrame:
    return postings.filter(has_text("title"))


def normalize_text_columns(postings: DataFrame) -> DataFrame:
    """Normalize whitespace in title, company and location, and convert the title to title case."""
    return postings.withColumns(
        {
            "title": title_case(normalize_whitespace("title")),
            "company": normalize_whitespace("company"),
            "location": normalize_whitespace("location"),
        }
    )


def with_role(postings: DataFrame) -> DataFrame:
    """Add `title_normalized`, the canonical role used to group cleaned titles."""
    return postings.withColumn("title_normalized", normalize_title("title"))


def identify(postings: DataFrame, ids: JobIdFormat = DEFAULT_ID_FORMAT) -> DataFrame:
    """Drop blank titles, normalize text columns and add the `job_id` shared by all postings of the same job."""
    return normalize_text_columns(drop_blank_titles(postings)).withColumn(
        "job_id", ids.column()
    )


def identify_postings(
    raw: DataFrame, ids: JobIdFormat = DEFAULT_ID_FORMAT
) -> DataFrame:
    """Apply `identify` and add `seen_at`, which is null if `scraped_at` cannot be parsed."""
    return identify(raw, ids).withColumn("seen_at", parse_timestamp("scraped_at"))


def first_sightings(
    postings: DataFrame, order: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Deduplicate by `job_id`, keeping the first row by `order` and the total row count in `copies`.

    Partial aggregation lets each task reduce a heavily duplicated job to one row before the shuffle.
    """
    payload = struct(*(name for name in postings.columns if name != "job_id"))
    return (
        postings.groupBy("job_id")
        .agg(min_by(payload, struct(*order)).alias("first"), count("*").alias("copies"))
        .select("job_id", "first.*", "copies")
    )


def with_salary(postings: DataFrame) -> DataFrame:
    """Parse `salary_raw` into the currency, the advertised pay period and annualized salary bounds."""
    salary_text = col("salary_raw")
    salary_min, salary_max = salary.annualize_bounds(
        col("_phrase"), col("salary_period")
    )
    return (
        postings.withColumns(
            {
                "salary_currency": salary.currency(salary_text),
                "salary_period": salary.parse_pay_period(salary_text),
                "_phrase": salary.extract_amount_phrase(salary_text),
            }
        )
        .withColumns(
            {
                "salary_min": salary_min,
                "salary_max": salary_max,
                "salary_raw": or_empty(salary_text),
            }
        )
        .drop("_phrase")
    )


def with_skills(
    postings: DataFrame, rules: RuleBook = DEFAULT_RULES, text: str = "description"
) -> DataFrame:
    """Add `skills`, the sorted skills matched anywhere in the `text` column, and `skills_count`."""
    tagged = postings.withColumn(
        "skills", matching.all_matching_labels(text, rules.skills)
    )
    return tagged.withColumn("skills_count", size("skills"))


def level_search_text() -> Column:
    """Concatenate title and description for matching against the experience level rules."""
    return concat("title", lit(" "), or_empty("description"))


def with_experience_level(
    postings: DataFrame, rules: RuleBook = DEFAULT_RULES
) -> DataFrame:
    """Add `experience_level` from the first rule that matches anywhere in the title or description."""
    level = coalesce(
        matching.first_matching_label("_text", rules.levels), lit(UNSPECIFIED_LEVEL)
    )
    return (
        postings.withColumn("_text", level_search_text())
        .withColumn("experience_level", level)
        .drop("_text")
    )


def with_city(postings: DataFrame, rules: RuleBook = DEFAULT_RULES) -> DataFrame:
    """Add `city` from the first rule matching the normalized location, else the text before its first comma."""
    fallback_city = trim(substring_index("location", ",", 1))
    return postings.withColumn(
        "city",
        coalesce(
            matching.first_matching_label("location", rules.cities), fallback_city
        ),
    )


def clean_postings(
    raw: DataFrame,
    rules: RuleBook = DEFAULT_RULES,
    order: Sequence[str] = INPUT_ORDER,
    ids: JobIdFormat = DEFAULT_ID_FORMAT,
) -> DataFrame:
    """Return one row per job, based on its first occurrence, with the `order` columns and the cleaned columns.

    Duplicates are dropped before the rules run, so each job's description is searched only once.
    Skills are extracted from the title only if the input has no description column at all.
    """
    skills_source_col = "description" if "description" in raw.columns else "title"
    return (
        add_missing_columns(raw)
        .select(*order, *RAW_FIELDS)
        .transform(identify, ids)
        .transform(first_sightings, order)
        .transform(with_role)
        .transform(with_salary)
        .transform(with_skills, rules, skills_source_col)
        .transform(with_experience_level, rules)
        .transform(with_city, rules)
        .select(*order, *CLEANED_TYPES)
    )


def cleaning_funnel(raw: DataFrame, rules: RuleBook = DEFAULT_RULES) -> DataFrame:
    """Report raw, dropped and kept row counts and field completeness per source and search query."""
    group_keys = ["source", "search_query"]
    has_salary = col("salary_min").isNotNull()
    completeness = {
        "with_salary": has_salary,
        "unparsed_salary": ~has_salary & (col("salary_raw") != ""),
        "with_skills": col("skills_count") > 0,
        "with_level": col("experience_level") != UNSPECIFIED_LEVEL,
    }
    raw_counts = raw.groupBy(group_keys).agg(
        count("*").alias("raw_rows"), count_if(~has_text("title")).alias("blank_titles")
    )
    cleaned_counts = (
        clean_postings(raw, rules)
        .groupBy(group_keys)
        .agg(
            count("*").alias("kept"),
            *(
                count_if(condition).alias(name)
                for name, condition in completeness.items()
            ),
        )
    )
    duplicate_count = col("raw_rows") - col("blank_titles") - col("kept")
    return (
        raw_counts.unionByName(cleaned_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy(group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_rows", "blank_titles", "kept", *completeness)
            )
        )
        .select(
            *group_keys,
            "raw_rows",
            "blank_titles",
            duplicate_count.alias("duplicates"),
            "kept",
            *completeness,
        )
    )
