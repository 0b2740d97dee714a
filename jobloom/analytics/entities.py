"""Entity resolution for vacancies with multiple job ids and companies with multiple spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    md5,
    min_by,
    sequence,
    shiftright,
    struct,
    substr,
    when,
)

from jobloom.functions.text import has_text, tokenize_words
from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.operators.cleaning import identify
from jobloom.operators.components import connected_components
from jobloom.operators.skew import salted_join, get_shuffle_partitions
from jobloom.scratch import stage

# Legal-form tokens, which appear inconsistently across spellings of a company name.
LEGAL_FORMS = ("pvt", "ltd")

# Shorter keys that differ by one character are usually different companies.
MIN_FUZZY_KEY_LENGTH = 8

# Longer patterns are hashed for use as shuffle keys.
_MAX_PATTERN_LENGTH = 64


def group_related_postings(
    raw_postings: DataFrame, id_format: JobIdFormat = DEFAULT_ID_FORMAT
) -> DataFrame:
    """Cluster job ids connected by shared listing URLs, to track a vacancy across title changes and reposts.

    Returns one row per job with its cluster's smallest id (`family_id`) and size (`family_size`). Jobs are
    linked to their URL's smallest job id rather than pairwise, so the edge count is linear in jobs per URL.
    """
    listings = stage(
        identify(raw_postings, id_format)
        .select(col("job_id").alias("node"), "job_url")
        .distinct(),
        "listings",
    )
    with_url = listings.filter(has_text("job_url"))
    shared_urls = (
        with_url.groupBy("job_url")
        .agg(F.min("node").alias("first"), count("*").alias("jobs"))
        .filter("jobs > 1")
    )
    components = connected_components(
        salted_join(with_url, shared_urls, ["job_url"], ["node"]).select(
            "node", "first"
        )
    )
    sizes = components.groupBy("root").agg((count("*") + 1).alias("family_size"))
    members = salted_join(components, sizes, ["root"], ["node"]).unionByName(
        sizes.withColumn("node", col("root"))
    )
    return (
        listings.select("node")
        .distinct()
        .join(members, "node", "left")
        .select(
            col("node").alias("job_id"),
            coalesce("root", "node").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


def company_key(name: Column | str) -> Column:
    """Normalize a company name to a lowercase alphanumeric match key without legal-form tokens."""
    return array_join(
        F.filter(tokenize_words(name), lambda word: ~word.isin(*LEGAL_FORMS)), ""
    )


def _single_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges that connect all distinct keys at edit distance 1, and no others.

    Each key is expanded into patterns with a wildcard substituted or inserted at each position. Keys that
    differ by a substitution share a substitution pattern; for an inserted character, one key's insertion
    pattern equals the other's substitution pattern. A pattern matches at most 37 keys: one per letter or
    digit, and one with no character at the wildcard.
    """
    key, pattern_index = col("key"), col("place")
    prefix_length = shiftright(pattern_index, 1)
    pattern = concat(
        left(key, prefix_length),
        lit("?"),
        substr(key, prefix_length + 1 + pattern_index % 2),
    )
    blocking_key = when(
        length("pattern") > _MAX_PATTERN_LENGTH, md5("pattern")
    ).otherwise(col("pattern"))
    return (
        # Repartition explicitly: size-based partitioning would give each task too many keys to explode quickly.
        keys.repartition(get_shuffle_partitions(keys.sparkSession))
        .withColumn("place", explode(sequence(lit(0), 2 * length(key))))
        .select(key, pattern.alias("pattern"))
        .select(key, F.min(key).over(Window.partitionBy(blocking_key)).alias("first"))
    )


def canonicalize_company_names(jobs: DataFrame) -> DataFrame:
    """Map each spelling of a company name to the variant with the most jobs.

    Names are clustered transitively: two match if their keys are equal, or are at edit distance 1 and
    at least `MIN_FUZZY_KEY_LENGTH` characters long. No pairwise comparison is needed.
    """
    job_counts = (
        jobs.filter(col("company") != "")
        .groupBy("company")
        .agg(count("*").alias("open_roles"))
    )
    companies = stage(job_counts.withColumn("key", company_key("company")), "companies")
    fuzzy_keys = (
        companies.select("key").filter(length("key") >= MIN_FUZZY_KEY_LENGTH).distinct()
    )
    components = connected_components(_single_edit_edges(fuzzy_keys)).withColumnRenamed(
        "node", "key"
    )

    # A name with an empty key gets its own group; the prefix prevents collisions with real keys.
    singleton_key = when(col("key") == "", concat(lit("="), "company"))
    with_root = salted_join(companies, components, ["key"], ["company"], "left")
    with_group = stage(
        with_root.select(
            "company",
            "open_roles",
            coalesce(singleton_key, "root", "key").alias("group"),
        ),
        "groups",
    )
    group_stats = with_group.groupBy("group").agg(
        min_by("company", struct(-col("open_roles"), "company")).alias("group_name"),
        F.sum("open_roles").alias("group_roles"),
    )
    return salted_join(with_group, group_stats, ["group"], ["company"]).drop("group")
