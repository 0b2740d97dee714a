"""PageRank centrality over the skill co-occurrence graph."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from jobloom.operators.links import count_cooccurrences, collect_skills_per_job
from jobloom.scratch import stage

DAMPING_FACTOR = 0.85

# Iteration stops when the L1 norm of the score change in one step falls below this.
TOLERANCE = 1e-12

# The scores are staged and tested for convergence after this many steps.
_STEPS_PER_ROUND = 6


def skill_centrality(job_skills: DataFrame) -> DataFrame:
    """Return each connected skill's degree (`neighbours`), weighted degree (`strength`) and PageRank `score`.

    An edge's weight is the number of jobs that require both skills. Scores are initialized to normalized
    strength, and each step is a join and an aggregation. After each round, iteration restarts from the combination
    of its iterates that minimizes the residual (reduced rank extrapolation), which saves most steps.
    """
    pairs = stage(
        count_cooccurrences(collect_skills_per_job(job_skills)), "skill_graph"
    )
    both_directions = create_map("skill_a", "skill_b", "skill_b", "skill_a")
    edges = pairs.select(
        explode(both_directions).alias("skill_name", "neighbour"),
        col("co_count").alias("weight"),
    )
    nodes = edges.groupBy("skill_name").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    num_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    scores = nodes.withColumn("step_0", col("strength") / total_strength)
    deltas = [f"(step_{step + 1} - step_{step})" for step in range(_STEPS_PER_ROUND)]
    product_exprs = [
        f"sum({left} * {right} / strength)"
        for left, right in combinations_with_replacement(deltas, 2)
    ]
    while True:
        for step in range(_STEPS_PER_ROUND):
            scores = _with_pagerank_step(scores, edges, num_nodes, step)
        scores = stage(scores, "skill_scores")
        residual, *inner_products = scores.selectExpr(
            f"sum(abs({deltas[-1]}))", *product_exprs
        ).first()
        if residual < TOLERANCE:
            return scores.select(
                *nodes.columns, col(f"step_{_STEPS_PER_ROUND}").alias("score")
            )
        extrapolated = sum(
            col(f"step_{step}") * weight
            for step, weight in enumerate(_min_residual_weights(inner_products), 1)
        )
        scores = scores.select(*nodes.columns, extrapolated.alias("step_0"))


def _with_pagerank_step(
    scores: DataFrame, edges: DataFrame, num_nodes: int, step: int
) -> DataFrame:
    """Add the next PageRank iterate. Zero-weight self-loops carry the other columns through the aggregation."""
    self_loop = struct(
        col("skill_name").alias("neighbour"), lit(0).cast("bigint").alias("weight")
    )
    state_cols = [name for name in scores.columns if name != "skill_name"]
    messages = edges.join(scores, "skill_name").select(
        *state_cols, inline(array(struct("neighbour", "weight"), self_loop))
    )
    next_score = (1 - DAMPING_FACTOR) / num_nodes + DAMPING_FACTOR * expr(
        f"sum(step_{step} * weight / strength)"
    )
    state_aggs = [
        expr(f"max(if(weight = 0, {name}, NULL)) AS {name}") for name in state_cols
    ]
    return messages.groupBy(col("neighbour").alias("skill_name")).agg(
        *state_aggs, next_score.alias(f"step_{step + 1}")
    )


def _min_residual_weights(inner_products: list[float]) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the combined deltas, given their inner products."""
    gram_upper = np.zeros((_STEPS_PER_ROUND, _STEPS_PER_ROUND))
    gram_upper[np.triu_indices(_STEPS_PER_ROUND)] = inner_products
    norms = np.sqrt(np.diag(gram_upper))
    cosines = (gram_upper + np.triu(gram_upper, 1).T) / np.outer(norms, norms)
    # Later deltas are nearly collinear; a small ridge term keeps the system nonsingular.
    weights = (
        np.linalg.solve(cosines + 1e-14 * np.eye(_STEPS_PER_ROUND), 1 / norms) / norms
    )
    return (weights / weights.sum()).tolist()
