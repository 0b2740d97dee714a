"""Salary estimation for jobs that do not list one."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from jobloom.learning.features import (
    prefix_with_field,
    with_hashed_features,
    is_held_out,
    words,
)
from jobloom.operators.links import with_linked_skills
from jobloom.scratch import stage

# Ridge penalty, expressed as the number of pseudo-observations shrinking each coefficient toward zero.
PRIOR_STRENGTH = 5.0


def estimate_salaries(
    jobs: DataFrame,
    job_skills: DataFrame,
    currency: str = "INR",
    num_features: int = 2**16,
    max_iter: int = 40,
) -> DataFrame:
    """Estimate annual salary in `currency` for jobs without one ('missing') and test jobs ('held_out').

    The model is a ridge regression of log salary on title tokens, level, city, company and skills, so each
    feature has a multiplicative effect. Salary columns are not features, and test jobs are excluded from training.
    Every token, however rare, is hashed into one of `num_features` buckets, and L-BFGS fits the coefficients
    on the full training set in at most `max_iter` iterations.
    """
    is_labeled = (col("salary_currency") == currency) & (col("salary_min") > 0)
    kind = (
        when(isnull("salary_min"), "missing")
        .when(is_labeled & is_held_out(), "held_out")
        .when(is_labeled, "train")
    )
    tokens = concat(
        prefix_with_field("title", array_distinct(words("title"))),
        prefix_with_field("skill", "skills"),
        *(
            prefix_with_field(name, array(name))
            for name in ("experience_level", "city", "company")
        ),
    )
    jobs_with_skills = with_linked_skills(
        jobs.withColumn("kind", kind).dropna(subset="kind"), job_skills
    )
    examples = stage(
        jobs_with_skills.select("job_id", "kind", "salary_min", tokens.alias("tokens")),
        "pay_examples",
    )
    train_df = examples.filter(col("kind") == "train").select(
        "tokens", log("salary_min").alias("label")
    )
    predictions = _fit_and_predict(
        train_df, examples.filter(col("kind") != "train"), num_features, max_iter
    )
    # Six decimals exceed the model's accuracy, and rounding masks floating-point noise from summation order.
    estimate = exp(F.round("prediction", 6))
    return predictions.select(
        "job_id", "kind", "salary_min", estimate.alias("estimate")
    )


def _fit_and_predict(
    train_df: DataFrame, inference_df: DataFrame, num_features: int, max_iter: int
) -> DataFrame:
    """Fit a ridge regression and add a `prediction` column, clipped to the range of the training labels."""
    label_stats = train_df.agg(
        count("*"), avg("label"), F.stddev("label"), F.min("label"), F.max("label")
    )
    num_rows, mean, stddev, min_label, max_label = label_stats.first()
    if min_label == max_label:
        return inference_df.withColumn("prediction", lit(mean).cast("double"))

    # Spark divides the penalty by the standard deviation of the labels.
    reg_param = PRIOR_STRENGTH / num_rows * stddev
    ridge = LinearRegression(
        solver="l-bfgs", maxIter=max_iter, regParam=reg_param, standardization=False
    )
    predictions = ridge.fit(
        with_hashed_features(train_df, "tokens", num_features)
    ).transform(with_hashed_features(inference_df, "tokens", num_features))
    return predictions.withColumn(
        "prediction", least(greatest("prediction", lit(min_label)), lit(max_label))
    )
