"""Test the skew-safe operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from jobloom import scratch
from jobloom.functions.numbers import mean, percent, round_to_integer
from jobloom.operators.components import connected_components
from jobloom.operators.itemsets import find_frequent_itemsets
from jobloom.operators.links import count_cooccurrences
from jobloom.operators.quantiles import exact_quantiles
from jobloom.operators.skew import salted_join
from jobloom.schemas import JOBS
from jobloom.session import create_literal_df
from jobloom.sources import folders
from tests.helpers import make_df, settings, values


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    salaries_by_city = {
        None: [rng.randrange(-(10**9), 10**12) / 100 for _ in range(2001)],
        "": [rng.choice([0, 0.01, -0.01, 5, 5, 7]) for _ in range(500)],
        **{
            f"size {size}": [rng.randrange(300) / 100 for _ in range(size)]
            for size in range(1, 7)
        },
    }
    rows = [
        {"city": city, "salary_min": salary}
        for city, salaries in salaries_by_city.items()
        for salary in [*salaries, None]
    ]
    probabilities = {"lowest": 0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "highest": 1}

    actual = values(
        exact_quantiles(
            make_df(spark, JOBS, rows), ["city"], "salary_min", probabilities
        ),
        "city",
        "total",
        *probabilities,
    )

    assert len(actual) == len(salaries_by_city)
    for city, total, *quantiles in actual:
        assert total == len(salaries_by_city[city])
        expected = np.quantile(salaries_by_city[city], list(probabilities.values()))
        assert list(map(float, quantiles)) == pytest.approx(expected, rel=1e-12)


def test_rounding_is_exact_at_and_just_below_midpoint(spark):
    amount = when(col("id") == 0, 0.49).otherwise(0.5).cast("decimal(15,2)")
    assert spark.range(100_000).agg(
        round_to_integer(mean(amount)), percent(lit(201), lit(20_000))
    ).first() == (0, 1.01)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(9_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(-1)
    )
    lookup_df = spark.range(-1, 4_500).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], ["id"], "left"
        ).withColumn("task", spark_partition_id())
        actual = values(joined_df, "id", "twice", "task")
    assert sorted(row[:2] for row in actual) == sorted(
        values(skewed_df.join(lookup_df, "key", "left"), "id", "twice")
    )
    assert (
        max(
            Counter(
                partition_id
                for _, doubled_key, partition_id in actual
                if doubled_key == -2
            ).values()
        )
        < 1_500
    )


@pytest.mark.parametrize("chunk_edges", [3, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(1)
    path_nodes = rng.sample(range(100), 100)
    edges = [(f"c{src}", f"c{dst}") for src, dst in zip(path_nodes, path_nodes[1:])]
    edges += [(f"hé{node}", "hé7") for node in range(300)]
    edges += [
        (f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(80)
    ] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_literal_df(spark, edges, "one string, other string"), chunk_edges
    )

    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert sorted(values(components_df, "node", "root")) == sorted(expected)


def test_cooccurrence_with_a_large_vocabulary(spark):
    rng = random.Random(2)
    jobs = [
        (
            rng.choice(["a", "", None]),
            sorted(
                {f"s{int(3000 * rng.random() ** 3)}" for _ in range(rng.randrange(9))}
            ),
        )
        for _ in range(1500)
    ]
    expected = defaultdict(int)
    for role, skills in jobs:
        for pair in combinations(skills, 2):
            expected[role, *pair] += 1

    pairs_df = count_cooccurrences(
        create_literal_df(spark, jobs, "role string, skills array<string>").coalesce(1),
        by=["role"],
    )

    assert {
        row[:3]: row[3]
        for row in values(pairs_df, "role", "skill_a", "skill_b", "co_count")
    } == expected


@pytest.mark.parametrize(
    "jobs_per_block, sets_per_chunk", [(70, 3), (100_000, 100_000)]
)
def test_frequent_itemsets_match_brute_force_with_single_or_multiple_tasks(
    spark, jobs_per_block, sets_per_chunk
):
    rng = random.Random(3)
    skill_names = ["b", "", "Ω", "A, B", *(f"rare {i}" for i in range(30))]
    jobs = [
        sorted(
            {skill_names[int(34 * rng.random() ** 4)] for _ in range(rng.randrange(9))}
        )
        for _ in range(333)
    ]
    jobs += [sorted(skill_names[:5])] * 25
    support_counts = Counter(
        itemset
        for skills in jobs
        for size in range(2, 9)
        for itemset in combinations(skills, size)
    )
    skill_sets_df = create_literal_df(
        spark, list(enumerate(jobs)), "job_id long, skills array<string>"
    ).coalesce(2)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = values(
            find_frequent_itemsets(skill_sets_df, 25, jobs_per_block, sets_per_chunk),
            "skills",
            "job_count",
        )

    assert sorted(actual) == sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 25
    )


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.staged(spark.range(3), "numbers") as staged_df:
        part_file = staged_df.inputFiles()[0]
        assert (
            spark.conf.get("spark.checkpoint.dir") in part_file
            and staged_df.count() == 3
        )
    assert not folders.exists(spark, part_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_spark)
