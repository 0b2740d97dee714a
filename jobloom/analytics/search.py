"""Fuzzy job title search using trigram similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    try_divide,
)

from jobloom.functions.text import tokenize_words


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text, with each word padded as '  word '."""
    padded = concat(lit("  "), array_join(tokenize_words(text), "  "), lit(" "))
    # Match overlapping trigrams, skipping those that end in two spaces because they cross a word boundary.
    return array_distinct(regexp_extract_all(padded, lit("(?=(.(?!  )..))."), 1))


def fuzzy_title_search(
    jobs: DataFrame, phrases: Sequence[str], threshold: float = 0.3
) -> DataFrame:
    """Return each (phrase, job) pair where the title's similarity to the phrase is at least `threshold`.

    Similarity is the Jaccard index of the two trigram sets. Runs in a single scan with no shuffle:
    the phrase trigrams are constants, and each title's trigrams are computed once.
    """
    phrase_trigrams = array(
        *(
            struct(lit(phrase), trigrams(lit(phrase)))
            for phrase in dict.fromkeys(phrases)
        )
    )
    overlap_size = size(array_intersect("title_pieces", "phrase_pieces"))
    similarity = try_divide(
        overlap_size, size("title_pieces") + size("phrase_pieces") - overlap_size
    )
    return (
        jobs.select("job_id", "title", trigrams("title").alias("title_pieces"))
        .select(
            "*",
            inline(
                phrase_trigrams.cast(
                    "array<struct<phrase string, phrase_pieces array<string>>>"
                )
            ),
        )
        .select("phrase", "job_id", "title", similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
