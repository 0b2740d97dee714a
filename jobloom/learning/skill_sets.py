"""Frequent itemset mining and k-means clustering on the skill sets of jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from jobloom.functions.text import join_with_commas
from jobloom.learning.features import with_hashed_features
from jobloom.operators.itemsets import find_frequent_itemsets
from jobloom.operators.links import collect_skills_per_job
from jobloom.operators.skew import salted_join
from jobloom.scratch import stage

_SETS_PER_TASK = 20_000

# Broadcast the centroids if they hold at most this many (cluster, skill) counts, a few megabytes.
MAX_BROADCAST_CELLS = 100_000


def _stage_skill_sets(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    return stage(
        collect_skills_per_job(job_skills).join(jobs, "job_id", "left_semi"),
        "skill_sets",
    )


def frequent_skill_sets(
    jobs: DataFrame, job_skills: DataFrame, min_support: float = 0.02, min_jobs: int = 5
) -> DataFrame:
    """Return all sets of two or more skills that meet both `min_support` (a fraction of all jobs) and `min_jobs`."""
    total_jobs = jobs.count()
    min_count = max(min_jobs, math.ceil(Fraction(str(min_support)) * total_jobs), 1)
    return find_frequent_itemsets(
        _stage_skill_sets(jobs, job_skills), min_count
    ).select(
        join_with_commas("skills").alias("skill_set"),
        size("skills").alias("set_size"),
        "job_count",
        try_divide("job_count", lit(total_jobs)).alias("support"),
    )


def cluster_jobs(
    jobs: DataFrame,
    job_skills: DataFrame,
    num_clusters: int = 8,
    seed: int = 7,
    num_features: int = 2**12,
    max_iter: int = 10,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Cluster the jobs that have linked skills by k-means on those skills, ignoring titles.

    `distance` is the squared distance from a job's binary skill vector to its cluster's centroid.
    The model is fitted to the distinct skill sets, weighted by job count. These are repartitioned and sorted
    by value, so the clusters do not depend on input partitioning. Fitting runs for at most `max_iter`
    iterations and hashes skills into `num_features` buckets, which should far exceed the number of skills.
    """
    skill_sets = _stage_skill_sets(jobs, job_skills)
    distinct_sets = stage(
        skill_sets.groupBy("skills").agg(count("*").alias("jobs")),
        "distinct_skill_sets",
    )
    assign_clusters = _fit_kmeans(
        distinct_sets, num_clusters, seed, num_features, max_iter
    )
    centroids = stage(_cluster_centroids(assign_clusters(distinct_sets)), "centres")
    assignments = assign_clusters(skill_sets)
    if centroids.select(explode("holders")).count() <= max_broadcast_cells:
        joined_df = assignments.join(broadcast(centroids), "cluster")
    else:
        joined_df = salted_join(assignments, centroids, ["cluster"], ["job_id"])

    dot_product = aggregate(
        "skills", lit(0.0), lambda acc, skill: acc + try_element_at("holders", skill)
    )
    distance = (
        size("skills")
        - 2 * dot_product / col("jobs")
        + col("squares") / col("jobs") ** 2
    )
    return joined_df.select(
        "job_id",
        size("skills").cast("bigint").alias("skills_count"),
        "cluster",
        greatest(distance, lit(0.0)).alias("distance"),
    )


def _fit_kmeans(
    distinct_sets: DataFrame,
    num_clusters: int,
    seed: int,
    num_features: int,
    max_iter: int,
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means to the weighted skill sets and return a transform that adds `cluster` based on `skills`."""
    num_sets = distinct_sets.count()
    if num_sets < 2 or num_clusters < 2:
        return lambda df: df.withColumn("cluster", lit(0))
    train_df = distinct_sets.repartition(
        math.ceil(num_sets / _SETS_PER_TASK), "skills"
    ).sortWithinPartitions("skills")
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iter,
        weightCol="jobs",
        predictionCol="cluster",
    )
    model = kmeans.fit(with_hashed_features(train_df, "skills", num_features))
    return lambda df: model.transform(
        with_hashed_features(df, "skills", num_features)
    ).drop("features")


def _cluster_centroids(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size (`jobs`) and job count per skill (`holders`), keyed by name rather than hash."""
    jobs_once_per_set = when(col("place") == 0, col("jobs"))
    return (
        assignments.select(
            "cluster", "jobs", posexplode("skills").alias("place", "skill_name")
        )
        .groupBy("cluster", "skill_name")
        .agg(
            F.sum("jobs").cast("double").alias("holders"),
            F.sum(jobs_once_per_set).alias("jobs"),
        )
        .groupBy("cluster")
        .agg(
            map_from_entries(collect_list(struct("skill_name", "holders"))).alias(
                "holders"
            ),
            F.sum(col("holders") ** 2).alias("squares"),
            F.sum("jobs").alias("jobs"),
        )
    )
