"""Parquet result tables updated by a stream, with exactly-once semantics across restarts and failures."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobloom.schemas import ddl
from jobloom.session import create_literal_df
from jobloom.sources import folders
from jobloom.streaming.runner import BatchId, start_stream

# Partition column for large results, so that a batch rewrites only recent periods.
PERIOD_COLUMN = "period"

_BATCH_MARKER_PREFIX = "_BATCH_"


class LiveTable(ABC):
    """A streaming result table stored in `folder`/result, alongside its checkpoint and state."""

    types: dict[str, str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.result = f"{folder}/result"

    @abstractmethod
    def changes(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `update`."""

    @abstractmethod
    def update(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the table. Must be idempotent when the last batch is replayed."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return start_stream(
            self.changes(*sources),
            self.update,
            f"{self.folder}/progress",
            self.output_mode,
            every,
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(*sources).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self._scan(self.result).drop(PERIOD_COLUMN)

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], ddl(self.types))

    def _scan(self, path: str) -> DataFrame:
        if not folders.exists(self.spark, path):
            return self._no_rows()
        return self.spark.read.schema(ddl(self.types)).parquet(path)

    def _merge_once(
        self,
        merge: Callable[[DataFrame], DataFrame],
        changes: DataFrame,
        batch_id: BatchId,
    ) -> DataFrame:
        """Apply `merge` to the table as it was before this batch. The result can safely overwrite the table.

        The merged rows are first written to a staging folder. A replayed batch reuses them, so nothing is
        double-counted, and a failure while overwriting the table loses no data.
        """
        if batch_id.number == 0:
            return merge(self._no_rows())
        pending_path = f"{self.folder}/pending"
        marker_path = f"{pending_path}/{_BATCH_MARKER_PREFIX}{batch_id}"
        if folders.exists(self.spark, marker_path):
            _drain_batch(changes)
        else:
            merge(self._scan(self.result)).write.parquet(pending_path, mode="overwrite")
            folders.touch(self.spark, marker_path)
        return self._scan(pending_path)


class VersionedTable(LiveTable):
    """A small live table that is fully rewritten on each batch. Readers never see a missing or partial table.

    Batches rotate through a fixed set of version folders, and a marker file commits each new version.
    """

    versions = 3

    @abstractmethod
    def successor(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the next version of the table after applying a batch's changes."""

    def read(self) -> DataFrame:
        latest_batch = self._latest_batch()
        return (
            self._no_rows()
            if latest_batch is None
            else self._scan(self._version(latest_batch))
        )

    def update(self, changes: DataFrame, batch_id: BatchId) -> None:
        if self._latest_batch() == batch_id.number:
            _drain_batch(changes)
            return
        self.successor(self.read(), changes).write.parquet(
            self._version(batch_id.number), mode="overwrite"
        )
        folders.touch(
            self.spark,
            f"{self._version(batch_id.number)}/{_BATCH_MARKER_PREFIX}{batch_id.number}",
        )

    def _version(self, batch_number: int) -> str:
        return f"{self.result}/version-{batch_number % self.versions}"

    def _latest_batch(self) -> int | None:
        names = (
            name
            for version in range(self.versions)
            for name in folders.children(self.spark, self._version(version))
        )
        return max(
            (
                int(name.removeprefix(_BATCH_MARKER_PREFIX))
                for name in names
                if name.startswith(_BATCH_MARKER_PREFIX)
            ),
            default=None,
        )


def _drain_batch(changes: DataFrame) -> None:
    """Write a replayed batch to the noop sink, because Spark commits state only when the rows are consumed."""
    changes.write.format("noop").mode("overwrite").save()


def overwrite_period_partitions(
    df: DataFrame, path: str, *subpartition_columns: str
) -> None:
    """Overwrite only the partitions present in `df`, partitioning by period and then `subpartition_columns`.

    The rebalance hint avoids small files while still splitting skewed periods.
    """
    writer = df.hint("rebalance", PERIOD_COLUMN).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=[PERIOD_COLUMN, *subpartition_columns]
    )


def list_period_partitions(spark: SparkSession, path: str) -> list[int]:
    names = folders.children(spark, path)
    return [
        int(name.removeprefix(f"{PERIOD_COLUMN}="))
        for name in names
        if name.startswith(f"{PERIOD_COLUMN}=")
    ]
