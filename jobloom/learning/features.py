"""Shared model utilities: a deterministic train/test split and bag-of-words features."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
)

# IDs are hashes, so these prefixes select the same 3/16 of jobs as the test set on every run.
HELD_OUT_ID_PREFIXES = ("0", "1", "2")


def is_held_out() -> Column:
    return substring("job_id", 1, 1).isin(*HELD_OUT_ID_PREFIXES)


def words(text_col: str) -> Column:
    """Split text into lowercase Unicode word tokens; null yields an empty array."""
    return coalesce(regexp_extract_all(lower(text_col), lit(r"(?U)\w+"), 0), array())


def prefix_with_field(field: str, tokens: Column | str) -> Column:
    """Prefix tokens with their field name, so the same word is a distinct feature in each field."""
    return transform(tokens, lambda token: concat_ws("=", lit(field), token))


def with_hashed_features(
    df: DataFrame, tokens_col: str, num_features: int
) -> DataFrame:
    """Add `features`, a fixed-size binary vector built by feature hashing, so no vocabulary is needed."""
    return HashingTF(
        inputCol=tokens_col, outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)
