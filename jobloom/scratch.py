"""Staging tables for intermediate results, written to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from jobloom.sources import folders

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Row count threshold for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

# A function like `stage`: takes a DataFrame and a purpose label, and returns the same rows.
Stager = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='jobloom-')}"
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def save(
    rows: DataFrame, path: str, mode: str = "error", by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet, optionally partitioned by the column `by`, and read it back."""
    rows.write.parquet(path, mode=mode, partitionBy=by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The files are deleted when the application exits."""
    path = new_scratch_path(rows.sparkSession, purpose)
    staged_df = save(rows, path)
    _delete_on_exit(rows.sparkSession, path)
    return staged_df


def lookup_side(
    df: DataFrame, purpose: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Stage a narrow lookup table for a join, adding a broadcast hint if it is small enough."""
    staged_df = stage(df, purpose)
    return (
        broadcast(staged_df) if staged_df.count() <= max_broadcast_rows else staged_df
    )


def stage_lazily(
    build_df: Callable[[], DataFrame], purpose: str
) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that stages the DataFrame on first use, for sharing between parallel jobs."""
    lock = Lock()
    cached_stage = cache(lambda: stage(build_df(), purpose))

    def get_staged_df() -> DataFrame:
        with lock:
            return cached_stage()

    return get_staged_df


@contextmanager
def staged(rows: DataFrame, purpose: str, by: str | None = None) -> Iterator[DataFrame]:
    """Like `stage`, but delete the files when the `with` block exits."""
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield save(rows, path, by=by)
    finally:
        fs, hadoop_path = folders.get_fs_and_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def staging() -> Iterator[Stager]:
    """Yield a `stage` function whose tables are deleted when the `with` block exits.

    DataFrames with the same logical plan are materialized once, so their inputs must not change inside the block.
    """
    staged_tables: list[tuple[DataFrame, DataFrame]] = []
    with ExitStack() as stack:

        def stage_once(rows: DataFrame, purpose: str) -> DataFrame:
            for source_df, staged_df in staged_tables:
                if source_df.sameSemantics(rows):
                    return staged_df
            staged_df = stack.enter_context(staged(rows, purpose))
            staged_tables.append((rows, staged_df))
            return staged_df

        yield stage_once


def _delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = folders.get_fs_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
