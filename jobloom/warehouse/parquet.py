"""The default warehouse: a directory of Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.ids import JobIdFormat
from jobloom.schemas import WAREHOUSE_TABLES, TableSpec
from jobloom.session import run_in_parallel
from jobloom.sources import folders
from jobloom.sources.tables import DataFolder
from jobloom.warehouse.base import Warehouse


class ParquetWarehouse(Warehouse):
    """Stores each table in `path`/NAME.parquet. A DataFrame from `read` does not reflect later appends."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, journal=f"{path}/journal")
        self.tables = DataFolder(spark, path)

    def exists(self, table: TableSpec) -> bool:
        return folders.exists(self.spark, self.tables.location(table))

    def read(self, table: TableSpec) -> DataFrame:
        return self.tables.read(table)

    def sql_source(self, table: TableSpec) -> str:
        path = folders.escape_glob(
            folders.absolute_path(self.spark, self.tables.location(table))
        )
        return "parquet.`" + path.replace("`", "``") + "`"

    def create(self, table: TableSpec, df: DataFrame) -> None:
        df.select(table.columns).write.parquet(self.tables.location(table))

    def append(self, table: TableSpec, df: DataFrame) -> None:
        df.select(table.columns).write.parquet(
            self.tables.location(table), mode="append"
        )
        self._refresh(table)

    def take_in(self, table: TableSpec, staged: DataFolder, resuming: bool) -> None:
        """Move the staged files into the table, so rows are written once and a retry cannot duplicate them."""
        source = staged.location(table)
        target = self.tables.location(table)
        part_files = [
            name
            for name in folders.children(self.spark, source)
            if name.endswith(".parquet")
        ]
        moves = (
            partial(folders.rename, self.spark, f"{source}/{name}", f"{target}/{name}")
            for name in part_files
        )
        run_in_parallel(self.spark, *moves)
        self._refresh(table)

    def _overwrite(self, table: TableSpec, staged: DataFolder) -> None:
        """Swap in the staged directory and archive the previous data in the journal."""
        self._retire(table, self.tables.location(table))
        folders.rename(self.spark, staged.location(table), self.tables.location(table))


class ParquetClone(ParquetWarehouse):
    """A shallow (zero-copy) clone of a warehouse, for testing a load or new rules.

    Each table is the union of the source's rows, which are never modified, and the rows written
    under `path`. The source must not change while the clone is in use.
    """

    def __init__(self, source: Warehouse, path: str):
        super().__init__(source.spark, path)
        self.source = source
        self.finish_replacements()
        for table in WAREHOUSE_TABLES:
            if not self.exists(table):
                folders.touch(self.spark, self._shares_marker(table))

    def read(self, table: TableSpec) -> DataFrame:
        return (
            self.source.read(table).unionByName(self.written(table))
            if self._shares(table)
            else self.written(table)
        )

    def sql_source(self, table: TableSpec) -> str:
        return (
            Warehouse.sql_source(self, table)
            if self._shares(table)
            else super().sql_source(table)
        )

    def id_format(self) -> JobIdFormat | None:
        return super().id_format() or self.source.id_format()

    def written(self, table: TableSpec) -> DataFrame:
        """Return only the rows written to the clone itself."""
        return super().read(table)

    def _shares(self, table: TableSpec) -> bool:
        return folders.exists(self.spark, self._shares_marker(table))

    def _shares_marker(self, table: TableSpec) -> str:
        """Return the marker path, inside the table directory so that replacing the table also detaches the source."""
        return f"{self.tables.location(table)}/_SHARES_SOURCE"
