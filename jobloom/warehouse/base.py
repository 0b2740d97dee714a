"""Storage-independent warehouse interface used by the jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.schemas import JOB_SKILLS, WAREHOUSE_TABLES, TableSpec
from jobloom.session import run_in_parallel, create_literal_df
from jobloom.sources import folders
from jobloom.sources.tables import DataFolder


class Warehouse(ABC):
    """Base class for storing `jobs`, `job_skills`, `skills` and `scrape_runs`. Supports one writer at a time.

    `journal` is a shared directory that serves as the write-ahead log for loads and table replacements.
    """

    def __init__(self, spark: SparkSession, journal: str):
        self.spark = spark
        self.journal = journal
        self._successors = DataFolder(spark, f"{journal}/next")
        self._id_formats = f"{journal}/id_formats"
        self._migrating = f"{journal}/_MIGRATING_IDS"
        self._exposed: set[TableSpec] = set()

    @abstractmethod
    def exists(self, table: TableSpec) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: TableSpec) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def create(self, table: TableSpec, df: DataFrame) -> None:
        """Create the table from `df`. Fails if the table already exists."""

    @abstractmethod
    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""

    @abstractmethod
    def _overwrite(self, table: TableSpec, staged: DataFolder) -> None:
        """Overwrite the table with its data in `staged`. Safe to retry after a partial failure."""

    def sql_source(self, table: TableSpec) -> str:
        """Return a SQL table reference that any session can use to query the table's current rows."""
        raise NotImplementedError(
            f"other sessions cannot read a {type(self).__name__} by name"
        )

    def id_format(self) -> JobIdFormat | None:
        """Return the format of the stored job ids, or None if no load or migration has recorded one."""
        markers = folders.children(self.spark, self._id_formats)
        if not markers:
            return None
        _, digits, separator = markers[-1].split("-")
        return JobIdFormat(int(digits), bytes.fromhex(separator).decode())

    def ids_for_load(self, requested: JobIdFormat | None = None) -> JobIdFormat:
        """Return the id format a load must use. The first load sets it; other formats are then rejected."""
        if folders.exists(self.spark, self._migrating):
            raise RuntimeError(
                "a migration of the job ids was interrupted; run it again before loading"
            )
        stored = self.id_format()
        if stored is None:
            folders.touch(self.spark, self._id_marker(requested or DEFAULT_ID_FORMAT))
        elif requested not in (None, stored):
            raise ValueError(
                f"this warehouse has {stored}; with {requested} every repost would be stored again"
            )
        return stored or requested or DEFAULT_ID_FORMAT

    @contextmanager
    def changing_ids(self, id_format: JobIdFormat) -> Iterator[None]:
        """Reject loads until the enclosed id migration succeeds, then record the new id format."""
        folders.touch(self.spark, self._migrating)
        yield
        folders.rename(self.spark, self._migrating, self._id_marker(id_format))

    def replace(self, table: TableSpec, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself.

        The data is staged in the journal first, so an interrupted replacement can resume without data loss.
        """
        staging_path = self._aside(table)
        df.select(table.columns).write.parquet(staging_path)
        self.finish_replacements([table])
        folders.rename(self.spark, staging_path, self._successors.location(table))
        self.finish_replacements([table])

    def finish_replacements(
        self, tables: Sequence[TableSpec] = WAREHOUSE_TABLES
    ) -> None:
        """Apply any table replacements that are pending in the journal."""
        for table in tables:
            pending_path = self._successors.location(table)
            if folders.exists(self.spark, pending_path):
                self._overwrite(table, self._successors)
                self._retire(table, pending_path)
                self._refresh(table)

    def insert_missing(self, table: TableSpec, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table. Idempotent."""
        self.append(table, df.join(self.read(table), list(table.key), "left_anti"))

    def take_in(self, table: TableSpec, staged: DataFolder, resuming: bool) -> None:
        """Append the rows that a load staged in the journal. When resuming, skip those already written."""
        write = self.insert_missing if resuming else self.append
        write(table, staged.read(table))

    def set_up(self, tables: Sequence[TableSpec] = WAREHOUSE_TABLES) -> None:
        """Create any missing tables as empty tables. Existing tables keep their data."""
        self.finish_replacements()
        missing = {
            table: create_literal_df(self.spark, [], table.ddl)
            for table in tables
            if not self.exists(table)
        }
        run_in_parallel(
            self.spark,
            *(partial(self.create, table, df) for table, df in missing.items()),
        )

    def copy_from(
        self, source: Warehouse, tables: Sequence[TableSpec] = WAREHOUSE_TABLES
    ) -> None:
        """Create the tables by copying them from another warehouse, deduplicating job-skill links."""

        def copy_table(table: TableSpec) -> None:
            df = source.read(table)
            self.create(table, df.distinct() if table is JOB_SKILLS else df)

        run_in_parallel(self.spark, *(partial(copy_table, table) for table in tables))
        if id_format := source.id_format():
            self.ids_for_load(id_format)

    def expose(self, table: TableSpec) -> DataFrame:
        """Register the table as a temp view that also reflects later writes made through this instance."""
        df = self.read(table)
        df.createOrReplaceTempView(table.name)
        self._exposed.add(table)
        return df

    def _id_marker(self, id_format: JobIdFormat) -> str:
        """Return the path of an empty marker file whose name encodes the format and sorts after earlier markers."""
        version = len(folders.children(self.spark, self._id_formats))
        return f"{self._id_formats}/{version:04d}-{id_format.digits}-{id_format.separator.encode().hex()}"

    def _refresh(self, table: TableSpec) -> None:
        """Refresh the cached file listing shared by the table's temp view and all views that depend on it."""
        if table in self._exposed:
            self.spark.catalog.refreshTable(table.name)

    def _retire(self, table: TableSpec, path: str) -> None:
        """Archive an obsolete directory, if it exists, as a version of the table."""
        if folders.exists(self.spark, path):
            folders.rename(self.spark, path, self._aside(table))

    def _aside(self, table: TableSpec) -> str:
        """Return a unique path in the journal for a version of the table."""
        return f"{self.journal}/versions/{table.name}-{uuid.uuid4().hex}"
