"""Helpers for starting streaming queries with a `foreachBatch` handler."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# State has one key per job and never expires, because late postings are never dropped. It therefore
# needs a disk-backed store. These defaults apply only to settings the session has not configured.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class BatchId(NamedTuple):
    """Identifies a micro-batch. A batch replayed after a restart has the same ID and rows."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream[:8]}_{self.number}"


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` on each micro-batch. `checkpoint_path` must be on shared storage.

    The query stops after processing all available data, unless `every` sets a trigger interval such as '5 minutes'.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(
            batch_df,
            BatchId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            ),
        )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handle_batch)
    )
    with _use_state_store_defaults(spark):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config at start, so it retains them."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
