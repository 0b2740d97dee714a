"""Streaming ingestion of raw files into the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, struct
from pyspark.sql.streaming import StreamingQuery

from jobloom.functions.dates import epoch_period_index
from jobloom.functions.numbers import zero_if_null
from jobloom.operators.skew import with_offsets
from jobloom.plans.etl import UNREADABLE_FILES, Etl
from jobloom.scratch import staged
from jobloom.sources import folders
from jobloom.sources.files import find_empty_files, stream_files
from jobloom.sources.tables import BYTES_PER_BATCH
from jobloom.streaming.runner import BatchId, start_stream
from jobloom.warehouse.loading import Run

utc_now = partial(datetime.now, timezone.utc)


def start_ingest(
    files_df: DataFrame,
    etl: Etl,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Clean and load a stream of `file_name, body, arrived_at` rows, with one audited run per batch.

    Each trigger of `files_df` should read all new files, because Spark's rate limits split files with equal
    timestamps nondeterministically. Instead, the backlog is ordered by arrival time and file name and split
    into batches of about `bytes_per_batch`, so deduplication keeps the same postings at any batch size.

    Jobs are deduplicated across all history, so the `jobs` table is the only state and late files need no
    special handling. A restart reads only new files. Replays are idempotent: a replayed batch reuses its
    run ID, completes the load if it was interrupted, and otherwise inserts nothing.
    """
    load_batch = partial(_load_backlog, etl, clock, bytes_per_batch)
    return start_stream(
        files_df, load_batch, etl.workspace.ingest_progress, every=every
    )


def start_folder_ingest(
    etl: Etl,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Like `start_ingest`, for the workspace's raw folder. Empty files, which Spark skips, are also reported once."""
    spark = etl.warehouse.spark
    workspace = etl.workspace
    folders.make_folder(spark, workspace.reports(UNREADABLE_FILES))

    def load_batch(arrivals: DataFrame, trigger: BatchId) -> None:
        batch_spark = arrivals.sparkSession
        reported_df = batch_spark.read.schema(
            "file_name string, run_id string"
        ).parquet(workspace.reports(UNREADABLE_FILES))
        previously_reported_df = reported_df.filter(
            ~col("run_id").startswith(_run_prefix(trigger))
        )
        unreported_df = find_empty_files(batch_spark, workspace.raw).join(
            previously_reported_df, "file_name", "left_anti"
        )
        _load_backlog(
            etl, clock, bytes_per_batch, arrivals.unionByName(unreported_df), trigger
        )

    return start_stream(
        stream_files(spark, workspace.raw),
        load_batch,
        workspace.ingest_progress,
        every=every,
    )


def _run_prefix(trigger: BatchId) -> str:
    return f"ingest_{trigger}_"


def _load_backlog(
    etl: Etl,
    clock: Callable[[], datetime],
    bytes_per_batch: int,
    arrivals: DataFrame,
    trigger: BatchId,
) -> None:
    keyed_df = arrivals.withColumn("arrival", struct("arrived_at", "file_name"))
    size_bytes = F.sum(zero_if_null(octet_length("body")))
    sizes_df = keyed_df.groupBy("arrival", lit(0).alias("backlog")).agg(
        size_bytes.alias("size")
    )
    offsets_df = with_offsets(
        sizes_df,
        ["backlog"],
        epoch_period_index("arrival.arrived_at", 3_600),
        ["arrival"],
        "size",
    )
    batch_col = floor(col("offset") / bytes_per_batch)
    with staged(
        offsets_df.select("arrival", batch_col.alias("batch")), "batches"
    ) as batches_df:
        batch_numbers = sorted(
            row.batch for row in batches_df.select("batch").distinct().collect()
        )
        with staged(
            keyed_df.join(batches_df, "arrival").drop("arrival"), "backlog", by="batch"
        ) as backlog_df:
            for run_index, batch_number in enumerate(batch_numbers):
                files_df = backlog_df.filter(col("batch") == batch_number).drop("batch")
                etl.load_arrivals(
                    files_df, Run(f"{_run_prefix(trigger)}{run_index}", clock())
                )
