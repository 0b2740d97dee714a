"""Data quality reports that help maintainers evaluate the cleaning rules against the postings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    inline,
    isnull,
    lag,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    struct,
    substring,
    when,
)

from jobloom.functions.dates import (
    parse_days_ago,
    parse_date,
    parse_timestamp,
    utc_date,
)
from jobloom.functions.matching import all_matching_labels
from jobloom.functions.text import has_text, normalize_whitespace
from jobloom.ids import IDENTITY_FIELDS, JobIdFormat
from jobloom.operators.cleaning import (
    first_sightings,
    identify,
    level_search_text,
    with_salary,
)
from jobloom.rules import DEFAULT_RULES, Rule, RuleBook
from jobloom.schemas import INPUT_ORDER
from jobloom.session import create_literal_df

ID_LENGTHS = (6, 8, 10, 12, 16, 20)


def rule_hits(jobs: DataFrame, rules: RuleBook = DEFAULT_RULES) -> DataFrame:
    """Count, for each rule, the stored jobs it `matched` and the jobs whose label it `decided`.

    Level and city rules are first-match-wins, so a large gap between the counts indicates a shadowed
    rule. A rule with no matches is unused. `position` is the 1-based index within the rule set.
    """
    rule_sets = {
        "skill": (rules.skills, col("description")),
        "level": (rules.levels, level_search_text()),
        "city": (rules.cities, col("location")),
    }
    matches = [
        _match_rules(jobs, *args).withColumn("rule_set", lit(name))
        for name, args in rule_sets.items()
    ]
    assigns_label = (col("rule_set") == "skill") | (col("earlier") == 0)
    hit_counts = (
        reduce(DataFrame.unionByName, matches)
        .groupBy("rule_set", col("position").cast("int").alias("position"))
        .agg(count("*").alias("matched"), count_if(assigns_label).alias("decided"))
    )
    rows = [
        (name, pos, *rule)
        for name, (rule_list, _) in rule_sets.items()
        for pos, rule in enumerate(rule_list, 1)
    ]
    all_rules = create_literal_df(
        jobs.sparkSession,
        rows,
        "rule_set string, position int, label string, regex string",
    )
    return all_rules.join(hit_counts, ["rule_set", "position"], "left").fillna(0)


def _match_rules(jobs: DataFrame, rules: Sequence[Rule], text: Column) -> DataFrame:
    """Return one row per job and matching rule, with the rule's `position` and the number of `earlier` matches."""
    indexed_rules = [
        Rule(f"{position:05d}", rule.regex) for position, rule in enumerate(rules, 1)
    ]
    matches = posexplode_outer(all_matching_labels("text", indexed_rules)).alias(
        "earlier", "position"
    )
    return jobs.select(text.alias("text")).select(matches)


def profile_salary_formats(raw_postings: DataFrame) -> DataFrame:
    """Summarize parse results for each salary text format, with numbers masked as '#'.

    The salary rules are misparsing a format if it is often `unparsed`, has no currency or yields
    implausible annual amounts, as '$#k - $#k' does. Each distinct text is parsed once.
    """
    parsed_salaries = with_salary(
        raw_postings.filter(has_text("salary_raw")).groupBy("salary_raw").count()
    )
    salary_format = regexp_replace(
        lower(normalize_whitespace("salary_raw")), "[0-9](?:[0-9.,]*[0-9])?", "#"
    )
    return parsed_salaries.groupBy(
        salary_format.alias("wording"), "salary_currency", "salary_period"
    ).agg(
        F.sum("count").alias("postings"),
        F.sum(when(isnull("salary_min"), col("count")).otherwise(0)).alias("unparsed"),
        F.min("salary_min").alias("lowest"),
        F.max("salary_min").alias("highest"),
        F.min("salary_raw").alias("example"),
    )


def infer_posting_dates(raw_postings: DataFrame) -> DataFrame:
    """Infer each job's posting date, including relative dates like '3 days ago' that the warehouse discards.

    `basis` is 'stated' for an absolute date, 'relative' for an offset from the first-seen date,
    'at_latest' for an upper bound like '30+ days ago', or 'unknown'. `days_unseen` is the number of days
    between posting and the first scrape.
    """
    first_seen = first_sightings(
        identify(raw_postings).select(
            "job_id", *INPUT_ORDER, "source", "date_posted", "scraped_at"
        )
    )
    seen_on = utc_date(parse_timestamp("scraped_at"))
    stated_date = parse_date("date_posted")
    basis = (
        when(isnull("posted_on"), "unknown")
        .when(stated_date.isNotNull(), "stated")
        .when(col("date_posted").contains("+"), "at_latest")
        .otherwise("relative")
    )
    return first_seen.withColumn(
        "posted_on",
        coalesce(stated_date, date_sub(seen_on, parse_days_ago("date_posted"))),
    ).select(
        "job_id",
        "source",
        "posted_on",
        basis.alias("basis"),
        date_diff(seen_on, "posted_on").alias("days_unseen"),
    )


def job_id_collisions(
    raw_postings: DataFrame, lengths: Sequence[int] = ID_LENGTHS
) -> DataFrame:
    """For each id length, count the distinct `jobs` and how many would be `lost` to id collisions.

    Colliding ids are adjacent when sorted, so one window partitioned by the shortest prefix covers all lengths.
    """
    with_ids = identify(raw_postings, JobIdFormat(max(lengths))).fillna("", "source")
    jobs = with_ids.select("job_id", *IDENTITY_FIELDS).distinct()
    prefix_window = Window.partitionBy(substring("job_id", 1, min(lengths))).orderBy(
        "job_id"
    )

    def count_collisions(length: int) -> Column:
        collisions = count_if(
            substring("job_id", 1, length) == substring("previous_id", 1, length)
        )
        return struct(
            lit(length).alias("digits"),
            count("*").alias("jobs"),
            collisions.alias("lost"),
        )

    with_previous_id = jobs.withColumn("previous_id", lag("job_id").over(prefix_window))
    return with_previous_id.select(inline(array(*map(count_collisions, lengths))))
