"""Experience level prediction for jobs that the rules did not classify."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, concat, get, lit, when

from jobloom.learning.features import (
    prefix_with_field,
    with_hashed_features,
    is_held_out,
    words,
)
from jobloom.rules import LEVELS

NUM_FEATURES = 2**15

# Most hash buckets are empty, so heavy smoothing would bias predictions toward the majority class.
SMOOTHING = 0.05


def infer_levels(jobs: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Return a `predicted_level` for jobs without one of `levels` ('unlabelled') and test jobs ('held_out').

    The model is naive Bayes on title and description tokens, trained in one pass. It weights each
    token independently, so it also learns terms that merely co-occur with the rules' keywords,
    which are the only signal available for unlabeled jobs.
    """
    level = col("experience_level")
    is_labeled = coalesce(level.isin(*levels), lit(False))
    is_train = is_labeled & ~is_held_out()
    tokens = concat(prefix_with_field("title", words("title")), words("description"))
    examples = with_hashed_features(
        jobs.withColumn("tokens", tokens), "tokens", NUM_FEATURES
    )
    inference_df = examples.filter(~is_train)

    classes = sorted(
        row.experience_level
        for row in jobs.filter(is_train).select(level).distinct().collect()
    )
    if len(classes) > 1:
        train_df = examples.filter(is_train).select(
            "features", (array_position(lit(classes), level) - 1).alias("label")
        )
        inference_df = (
            NaiveBayes(smoothing=SMOOTHING).fit(train_df).transform(inference_df)
        )
        predicted_level = get(lit(classes), col("prediction").cast("int"))
    else:
        predicted_level = lit(classes[0] if classes else None).cast("string")
    kind = when(is_labeled, "held_out").otherwise("unlabelled")
    return inference_df.select(
        "job_id", kind.alias("kind"), level, predicted_level.alias("predicted_level")
    )
