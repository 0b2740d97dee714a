"""Checkpointed corpus pipelines that resume after the last completed stage.

Each stage attempt writes to its own directory and adds a marker file on completion. Nothing is
renamed, overwritten or deleted, which suits object stores. Assumes a single writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm.queries import read_table
from jobloom.session import create_literal_df
from jobloom.sources import folders

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED_MARKER = "_FINISHED"
_INPUT_MARKER_PREFIX = "_INPUT-"


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    other_tables: Sequence[str] = (),
) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result in `output_dir` and reusing completed checkpoints.

    Returns one row per stage with `position, stage, rows_in, rows_out, reused, path`.
    Raises ValueError if `output_dir` was initialized with different stage names, or if the path, size or
    modification time of `documents` or of the `other_tables` that the stages read has changed since.
    Changes to a stage's code are not detected.
    """
    input_versions = [
        _version(spark, f"{data_dir}/{name}.parquet")
        for name in ("documents", *other_tables)
    ]
    _claim_output_dir(
        spark, output_dir, repr([input_versions, [name for name, _ in stages]])
    )
    docs = read_table(spark, data_dir, "documents")
    rows_in = docs.count()
    stage_stats = []
    reused = True
    for position, (name, transform) in enumerate(stages, 1):
        stage_dir = f"{output_dir}/{position}-{name}"
        attempts = [
            int(child)
            for child in folders.children(spark, stage_dir)
            if child.isdecimal()
        ]
        latest_attempt = max(attempts, default=0)
        # Rerunning a stage invalidates all downstream checkpoints.
        reused = reused and folders.exists(
            spark, f"{stage_dir}/{latest_attempt}/{_FINISHED_MARKER}"
        )
        path = f"{stage_dir}/{latest_attempt if reused else latest_attempt + 1}"
        if not reused:
            transform(spark, docs, data_dir).write.parquet(path)
            folders.touch(spark, f"{path}/{_FINISHED_MARKER}")
        docs = spark.read.parquet(folders.escape_glob(path))
        rows_out = docs.count()
        stage_stats.append((position, name, rows_in, rows_out, reused, path))
        rows_in = rows_out
    schema = "position int, stage string, rows_in long, rows_out long, reused boolean, path string"
    return create_literal_df(spark, stage_stats, schema)


def _version(spark: SparkSession, table_path: str) -> tuple[str, int, int]:
    fs, hadoop_path = folders.get_fs_and_path(spark, table_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return folders.absolute_path(spark, table_path), size, mtime


def _claim_output_dir(spark: SparkSession, output_dir: str, run_signature: str) -> None:
    """Write a marker for `run_signature` to `output_dir`, or raise ValueError if it has another run's marker."""
    marker = _INPUT_MARKER_PREFIX + hashlib.sha256(run_signature.encode()).hexdigest()
    if any(
        child.startswith(_INPUT_MARKER_PREFIX) and child != marker
        for child in folders.children(spark, output_dir)
    ):
        raise ValueError(
            f"{output_dir} was begun with other input or other stages; choose a new folder"
        )
    folders.touch(spark, f"{output_dir}/{marker}")
