"""Mine job descriptions for skills and spelling variants that the rules miss.

Skills appear in recurring contexts (the `frame` column), such as 'experience with ___ is a plus'. A context
that mostly contains known skills, and many distinct ones, is a skill context. Any other phrase that appears
in skill contexts and rarely elsewhere is probably a skill too.

The n-grams and their contexts are many times larger than the text, so they are never shuffled or materialized.
Instead, three passes over the distinct sentences recompute and filter them: first for the known skills,
then for all phrases in those skills' contexts, then for all other mentions of those phrases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    get,
    isnotnull,
    levenshtein,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from jobloom.operators.cleaning import with_skills
from jobloom.operators.skew import salted_join
from jobloom.rules import DEFAULT_RULES, RuleBook
from jobloom.scratch import lookup_side, stage
from jobloom.sources.tables import repartition_small_scan

CONTEXT_WIDTH = 2
MIN_SKILLS_PER_CONTEXT = 5
MIN_KNOWN_SHARE = 0.5

# Broadcast up to this many context or phrase hashes; larger lookups use a shuffle join.
_MAX_BROADCAST_HASHES = 2_000_000

_SENTENCE_END_REGEX = r"(?U)\n|[.!?](?:\s|\z)"
# Matches a word, including forms like 'c++', 'node.js' or 'power-bi', or a single punctuation mark.
_TOKEN_REGEX = r"(?U)\w++(?:[-./&]\w++)*+[+#]*+|\S"
_BOUNDARY_TOKEN = "¶"


def suggest_skill_rules(
    jobs: DataFrame,
    rules: RuleBook = DEFAULT_RULES,
    min_mentions: int = 3,
    min_confidence: float = 0.5,
    max_phrase_words: int = 3,
) -> DataFrame:
    """Return candidate rules, one row per phrase that is used like a skill but matches no rule.

    A phrase has up to `max_phrase_words` words. `kind` is 'spelling' if it resembles the known skill in
    `label`, else 'new_skill'. `regex` can be used as is in `match_rules`. `mentions` counts occurrences in skill
    contexts, `frames` counts the distinct contexts, and `confidence` is `mentions` divided by all occurrences.
    """
    job_sentences = jobs.select(
        explode(array_distinct(split("description", _SENTENCE_END_REGEX))).alias(
            "sentence"
        )
    )
    sentences = repartition_small_scan(
        stage(job_sentences.groupBy("sentence").count(), "sentences")
    )
    phrases = _extract_ngrams(sentences, max_phrase_words)

    skill_sentences = with_skills(sentences, rules, "sentence").filter(
        col("skills_count") > 0
    )
    context_skills = _with_known_skill(
        _extract_ngrams(skill_sentences, max_phrase_words), rules
    ).select("frame", explode(array("skill")).alias("skill"))
    skill_counts = (
        context_skills.dropna()
        .groupBy("frame")
        .agg(count_distinct("skill").alias("variety"))
    )
    context_phrases = (
        _semi_join_phrases(
            phrases,
            "frame",
            skill_counts.filter(col("variety") >= MIN_SKILLS_PER_CONTEXT),
        )
        .groupBy("frame", "phrase")
        .agg(
            F.sum("count").alias("mentions"),
            max_by("spelling", struct("count", "spelling")).alias("spelling"),
        )
    )
    candidates = _unmatched_in_skill_contexts(
        stage(_with_known_skill(context_phrases, rules), "frame_fillings")
    )
    candidates = stage(
        candidates.filter(col("mentions") >= min_mentions), "candidate_phrases"
    )

    total_mentions = (
        _semi_join_phrases(phrases, "phrase", candidates)
        .groupBy("phrase")
        .agg(F.sum("count").alias("anywhere"))
    )
    nearest_label = _nearest_label(col("phrase"), rules)
    suggestions = candidates.join(total_mentions, "phrase").select(
        "phrase",
        when(nearest_label.isNull(), "new_skill").otherwise("spelling").alias("kind"),
        coalesce(nearest_label, "spelling").alias("label"),
        _phrase_to_regex(col("phrase")).alias("regex"),
        "mentions",
        "frames",
        (col("mentions") / col("anywhere")).alias("confidence"),
    )
    return suggestions.filter(col("confidence") >= min_confidence)


def _extract_ngrams(sentences: DataFrame, max_words: int) -> DataFrame:
    """Return every word n-gram with its original `spelling`, its context (`frame`) and its sentence's `count`."""
    padding = array_repeat(lit(_BOUNDARY_TOKEN), CONTEXT_WIDTH)
    start, length = col("start"), col("length")

    def join_tokens(position: Column, count: Column | int) -> Column:
        return array_join(F.slice("tokens", position, count), " ")

    context = concat_ws(
        " ___ ",
        join_tokens(start - CONTEXT_WIDTH, CONTEXT_WIDTH),
        join_tokens(start + length, CONTEXT_WIDTH),
    )
    return (
        sentences.select(
            "count",
            concat(
                padding, regexp_extract_all("sentence", lit(_TOKEN_REGEX), 0), padding
            ).alias("tokens"),
        )
        .withColumn("start", explode(sequence(lit(CONTEXT_WIDTH + 1), size("tokens"))))
        .withColumn("length", explode(sequence(lit(1), lit(max_words))))
        .select(
            "count",
            join_tokens(start, length).alias("spelling"),
            lower(context).alias("frame"),
        )
        .filter(~col("spelling").rlike(r"(?U)(?:^| )\W"))
        .withColumn("phrase", lower("spelling"))
    )


def _semi_join_phrases(
    phrases: DataFrame, join_key: str, lookup_df: DataFrame
) -> DataFrame:
    """Keep the phrases whose `join_key` value occurs in `lookup_df`, comparing by hash."""
    hashes = lookup_side(
        lookup_df.select(xxhash64(join_key).alias("wanted")),
        f"wanted_{join_key}s",
        _MAX_BROADCAST_HASHES,
    )
    return phrases.join(hashes, xxhash64(join_key) == col("wanted"), "left_semi")


def _unmatched_in_skill_contexts(context_phrases: DataFrame) -> DataFrame:
    """Return phrases that match no rule, with their `mentions` in skill contexts and most frequent `spelling`."""
    known_share = F.sum(when(isnotnull("skill"), col("mentions"))) / F.sum("mentions")
    skill_contexts = (
        context_phrases.groupBy("frame")
        .agg(known_share.alias("share"))
        .filter(col("share") >= MIN_KNOWN_SHARE)
    )
    return (
        salted_join(
            context_phrases.filter(~col("matches")),
            skill_contexts,
            ["frame"],
            ["phrase"],
        )
        .groupBy("phrase")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("frames"),
            max_by("spelling", struct("mentions", "spelling")).alias("spelling"),
        )
    )


def _with_known_skill(phrases: DataFrame, rules: RuleBook) -> DataFrame:
    """Add `matches`, true if any rule matches the phrase, and `skill`, set only if the match needs every word.

    For example, 'power bi' is a skill, whereas 'with python' only contains one and is not evidence of a skill context.
    """
    phrase = col("phrase")
    subphrases = concat_ws(
        f" {_BOUNDARY_TOKEN} ",
        *(regexp_replace(phrase, pattern, "") for pattern in ("^[^ ]+", "[^ ]+$")),
    )
    return (
        with_skills(phrases, rules, "phrase")
        .withColumns(
            {
                "in_phrase": col("skills"),
                "shortened": when(col("skills_count") > 0, subphrases),
            }
        )
        .transform(with_skills, rules, "shortened")
        .select(
            *phrases.columns,
            (size("in_phrase") > 0).alias("matches"),
            get(array_except("in_phrase", "skills"), 0).alias("skill"),
        )
    )


def _nearest_label(phrase: Column, rules: RuleBook) -> Column:
    """Fuzzy-match the normalized phrase to a known skill label by equality, an edit distance of 1, or prefix."""
    normalized = regexp_replace(phrase, "[^a-z0-9+#]", "")
    labels_by_key = {
        re.sub("[^a-z0-9+#]", "", rule.label.lower()): rule.label
        for rule in rules.skills
    }
    keys = sorted(filter(None, labels_by_key), key=lambda key: (-len(key), key))
    known_skills = arrays_zip(
        lit(keys).cast("array<string>").alias("key"),
        lit([labels_by_key[key] for key in keys]).cast("array<string>").alias("label"),
    )

    def is_fuzzy_match(skill: Column) -> Column:
        is_typo = (F.length(skill.key) >= 6) & (levenshtein(normalized, skill.key) <= 1)
        return (
            (normalized == skill.key)
            | is_typo
            | ((F.length(skill.key) >= 5) & normalized.startswith(skill.key))
        )

    return get(F.filter(known_skills, is_fuzzy_match), 0)["label"]


def _phrase_to_regex(phrase: Column) -> Column:
    escaped = replace(regexp_replace(phrase, r"[.+]", r"\\$0"), lit(" "), lit(r"\s+"))
    return concat(
        lit(r"\b"), escaped, when(phrase.rlike(r"(?U)\w\z"), r"\b").otherwise("")
    )
