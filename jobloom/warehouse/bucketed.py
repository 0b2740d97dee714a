"""Catalog-backed warehouse in which jobs and job-skill links are both bucketed by `job_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import TableSpec
from jobloom.sources import folders
from jobloom.sources.tables import DataFolder
from jobloom.warehouse.base import Warehouse


class BucketedWarehouse(Warehouse):
    """Stores the tables under `path` and registers them in the catalog's `database`.

    With bucketing, reports that join jobs to links or count distinct jobs per skill shuffle only their
    aggregates, and a load shuffles only the incoming batch. Use this layout for large warehouses; it
    requires a persistent catalog. Choose `buckets` so that each holds a few gigabytes of jobs.
    """

    def __init__(self, spark: SparkSession, database: str, path: str, buckets: int):
        super().__init__(spark, journal=f"{path}/journal")
        self.database = database
        self.path = path
        self.buckets = buckets

    def exists(self, table: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self.sql_source(table))

    def read(self, table: TableSpec) -> DataFrame:
        return self.spark.table(self.sql_source(table))

    def create(self, table: TableSpec, df: DataFrame) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        self._write(table, df, "error")

    def append(self, table: TableSpec, df: DataFrame) -> None:
        self._write(table, df, "append")

    def _overwrite(self, table: TableSpec, staged: DataFolder) -> None:
        self._write(table, staged.read(table), "overwrite")

    def sql_source(self, table: TableSpec) -> str:
        return f"{self.database}.{table.name}"

    def _write(self, table: TableSpec, df: DataFrame, mode: str) -> None:
        df = df.select(table.columns)
        if "job_id" in table.key:
            # Repartition to one task per bucket; otherwise every task writes a file to every bucket.
            writer = (
                df.repartition(self.buckets, "job_id")
                .write.bucketBy(self.buckets, "job_id")
                .sortBy("job_id")
            )
        else:
            writer = df.write
        location = folders.absolute_path(
            self.spark, f"{self.path}/{table.name}.parquet"
        )
        writer.saveAsTable(self.sql_source(table), "parquet", mode, path=location)
        self.spark.catalog.refreshTable(self.sql_source(table))
        self._refresh(table)
