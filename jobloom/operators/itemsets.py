"""Level-wise frequent itemset mining over skills, based on Apriori (Agrawal and Srikant, 1994).

Spark's FP-growth collects all the skill lists that share a skill in one task. Here jobs are
hash-partitioned into blocks of bounded size, and each level's frequent itemsets into chunks. A task
counts the support of one chunk's candidates using bitmaps of one block, and the partial counts are
summed. There is one pass per itemset size, and itemsets are never collected to the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
)

from jobloom.scratch import stage
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

JOBS_PER_BLOCK = 200_000
ITEMSETS_PER_CHUNK = 50_000

_COUNTS_SCHEMA = "prefix array<string>, one string, last string, job_count bigint"


def find_frequent_itemsets(
    skill_sets: DataFrame,
    min_jobs: int,
    jobs_per_block: int = JOBS_PER_BLOCK,
    itemsets_per_chunk: int = ITEMSETS_PER_CHUNK,
) -> DataFrame:
    """Return each sorted itemset of two or more `skills` found in at least `min_jobs` rows, with its `job_count`.

    `skill_sets` has a `job_id` and its distinct `skills`. It is read once per pass and should be staged.
    """
    num_blocks = max(math.ceil(skill_sets.count() / jobs_per_block), 1)
    jobs = skill_sets.select(
        pmod(F.hash("job_id"), lit(num_blocks)).alias("block"), "skills"
    )
    partial_counts = skill_sets.select(
        array().cast("array<string>").alias("prefix"),
        explode("skills").alias("last"),
        lit(1).alias("job_count"),
    )
    levels = []
    while True:
        support_counts = partial_counts.groupBy("prefix", "last").agg(
            F.sum("job_count").alias("job_count")
        )
        levels.append(
            stage(support_counts.filter(col("job_count") >= min_jobs), "frequent_sets")
        )
        itemset_size = len(levels)
        num_frequent = levels[-1].count()
        # Apriori property: a frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if num_frequent <= itemset_size:
            break
        num_chunks = math.ceil(num_frequent / itemsets_per_chunk)
        families = (
            levels[-1]
            .groupBy("prefix")
            .agg(sort_array(collect_list("last")).alias("endings"))
        )
        replicated_families = families.filter(size("endings") > 1).select(
            _explode_range(num_blocks).alias("block"),
            pmod(F.hash("prefix"), lit(num_chunks)).alias("chunk"),
            "*",
        )
        replicated_jobs = jobs.filter(size("skills") > itemset_size).withColumn(
            "chunk", _explode_range(num_chunks)
        )
        cogrouped = replicated_jobs.groupBy("block", "chunk").cogroup(
            replicated_families.groupBy("block", "chunk")
        )
        candidate_counts = cogrouped.applyInArrow(_count_extensions, _COUNTS_SCHEMA)
        partial_counts = candidate_counts.withColumn(
            "prefix", array_append("prefix", col("one"))
        )
    itemsets = reduce(DataFrame.unionByName, levels).filter(size("prefix") > 0)
    return itemsets.select(
        array_append("prefix", col("last")).alias("skills"), "job_count"
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _count_extensions(jobs: pa.Table, families: pa.Table) -> pa.Table:
    """Count the jobs that contain each candidate itemset: a `prefix` plus a pair of its sorted `endings`.

    Each row of `families` represents the frequent itemsets that share a prefix.
    """
    prefixes = families["prefix"].to_pylist()
    suffix_lists = families["endings"].to_pylist()
    skill_to_id = {
        name: idx
        for idx, name in enumerate(sorted(set().union(*prefixes, *suffix_lists)))
    }
    vocabulary = pa.array(list(skill_to_id), pa.string())
    bitmaps = _build_skill_bitmaps(jobs["skills"], vocabulary)
    results = [np.zeros((4, 0), np.int64)]
    for family_idx, (prefix, suffixes) in enumerate(zip(prefixes, suffix_lists)):
        suffix_ids = np.array([skill_to_id[name] for name in suffixes])
        itemset_bitmaps = bitmaps[suffix_ids] & np.bitwise_and.reduce(
            bitmaps[[skill_to_id[name] for name in prefix]]
        )
        for i, suffix_id in enumerate(suffix_ids[:-1]):
            support = np.bitwise_count(
                itemset_bitmaps[i] & itemset_bitmaps[i + 1 :]
            ).sum(1, np.int64)
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        family_idx, suffix_id, suffix_ids[i + 1 :], support
                    )
                )[:, support > 0]
            )
    family_idx, first_ids, last_ids, job_count = np.hstack(results)
    return pa.table(
        {
            "prefix": families["prefix"].take(family_idx),
            "one": vocabulary.take(first_ids),
            "last": vocabulary.take(last_ids),
            "job_count": job_count,
        }
    )


def _build_skill_bitmaps(
    skill_lists: pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Build one bitmap per skill in `vocabulary`, with a bit set for each list that contains the skill.

    Out-of-vocabulary skills are written to an extra row, which is dropped.
    """
    skill_ids = (
        pc.index_in(pc.list_flatten(skill_lists), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    word_idx, bit_idx = np.divmod(
        np.repeat(
            np.arange(len(skill_lists), dtype=np.uint64),
            pc.list_value_length(skill_lists).to_numpy(),
        ),
        64,
    )
    bitmaps = np.zeros((len(vocabulary) + 1, len(skill_lists) // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (skill_ids, word_idx), np.uint64(1) << bit_idx)
    return bitmaps[:-1]
