"""Aggregations and joins on the job-skill link table.

File storage does not enforce the link table's primary key, so links are deduplicated here. This bounds
a job's skill list by the size of the skill vocabulary, regardless of the number of jobs and links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    greatest,
    least,
    sort_array,
)

from jobloom.schemas import ddl, texts
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of distinct skills in a block of jobs before it is split for matrix multiplication.
_SKILLS_PER_BLOCK = 512


def collect_skills_per_job(job_skills: DataFrame) -> DataFrame:
    """Return one row per linked `job_id` with its sorted, distinct `skills`."""
    return job_skills.groupBy("job_id").agg(
        sort_array(collect_set("skill_name")).alias("skills")
    )


def with_linked_skills(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add each job's sorted `skills`; the list is empty for a job without links."""
    joined_df = jobs.join(collect_skills_per_job(job_skills), "job_id", "left")
    return joined_df.withColumn("skills", coalesce("skills", array()))


def count_cooccurrences(jobs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows whose `skills` contain each co-occurring skill pair, overall or grouped by `by`.

    To avoid exploding to one row per job and pair, each task computes the Gram matrix of its
    jobs-by-skills indicator matrix, and only the non-zero entries are shuffled and summed.
    `skill_a` sorts before `skill_b`.
    """
    by = list(by)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _split_by_group(batch, by):
                for entries in _gram_matrix_entries(group["skills"]):
                    first_row_indices = np.zeros(len(entries["jobs"]), np.int32)
                    yield pa.record_batch(
                        {
                            **{
                                name: group[name].take(first_row_indices) for name in by
                            },
                            **entries,
                        }
                    )

    schema = ddl(
        {**dict(jobs.select(by).dtypes), **texts("one", "other"), "jobs": "bigint"}
    )
    return (
        jobs.select(*by, "skills")
        .mapInArrow(compute_partial_counts, schema)
        .groupBy(
            *by,
            least("one", "other").alias("skill_a"),
            greatest("one", "other").alias("skill_b"),
        )
        .agg(F.sum("jobs").alias("co_count"))
    )


def _split_by_group(batch: pa.RecordBatch, by: list[str]) -> list[pa.RecordBatch]:
    if not by:
        return [batch]
    keys = pa.table(batch.select(by)).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    group_indices = keys.group_by(by, use_threads=False).aggregate([("row", "list")])[
        "row_list"
    ]
    return [batch.take(indices.values) for indices in group_indices]


def _gram_matrix_entries(skill_lists: pa.ListArray) -> Iterator[dict[str, pa.Array]]:
    encoded_skills = skill_lists.flatten().dictionary_encode()
    if len(encoded_skills.dictionary) > _SKILLS_PER_BLOCK and len(skill_lists) > 1:
        yield from _gram_matrix_entries(skill_lists[: len(skill_lists) // 2])
        yield from _gram_matrix_entries(skill_lists[len(skill_lists) // 2 :])
        return
    indicator_matrix = np.zeros((len(skill_lists), len(encoded_skills.dictionary)))
    indicator_matrix[
        np.repeat(np.arange(len(skill_lists)), skill_lists.value_lengths()),
        encoded_skills.indices,
    ] = 1
    pair_counts = np.triu(indicator_matrix.T @ indicator_matrix, 1)
    row_idx, col_idx = np.nonzero(pair_counts)
    yield {
        "one": encoded_skills.dictionary.take(row_idx),
        "other": encoded_skills.dictionary.take(col_idx),
        "jobs": pa.array(pair_counts[row_idx, col_idx].astype(np.int64)),
    }
