"""Readers for a folder of Parquet tables, each stored as a file or folder named NAME.parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from jobloom import schemas
from jobloom.rules import RuleBook
from jobloom.schemas import TableSpec
from jobloom.sources.folders import escape_glob

# Maximum input size per micro-batch. A larger backlog is split across multiple batches.
BYTES_PER_BATCH = 64 * 2**30

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader. Without `bytes_per_batch`, each micro-batch reads all new files."""
    # By default Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def repartition_small_scan(
    df: DataFrame, sized_as: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that is too small to split, so that CPU-heavy text processing uses every core.

    Large tables are returned unchanged. A stream has no size estimate, so that of `sized_as` is used instead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = (
        (df if sized_as is None else sized_as)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    return (
        df
        if size_bytes >= parallelism * _MIN_SPLIT_BYTES
        else df.repartition(parallelism)
    )


@dataclass(frozen=True)
class DataFolder:
    """Reads the library's tables with their declared schemas."""

    spark: SparkSession
    path: str

    def location(self, table: TableSpec) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: TableSpec) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            escape_glob(self.location(table))
        )

    def stream(
        self, table: TableSpec, bytes_per_batch: int | None = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = file_stream_reader(self.spark, bytes_per_batch).schema(table.ddl)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{escape_glob(self.path)}/{{{table.name}.parquet}}")

    @property
    def rules(self) -> RuleBook:
        return RuleBook.from_table(self.read(schemas.MATCH_RULES))

    @property
    def raw_postings(self) -> DataFrame:
        return repartition_small_scan(self.read(schemas.RAW_POSTINGS))

    @property
    def raw_files(self) -> DataFrame:
        return repartition_small_scan(self.read(schemas.RAW_FILES))

    @property
    def snapshot_files(self) -> DataFrame:
        return repartition_small_scan(self.read(schemas.SNAPSHOT_FILES))

    @property
    def result_pages(self) -> DataFrame:
        return repartition_small_scan(self.read(schemas.RESULT_PAGES))

    @property
    def detail_pages(self) -> DataFrame:
        return repartition_small_scan(self.read(schemas.DETAIL_PAGES))

    @property
    def jobs(self) -> DataFrame:
        return self.read(schemas.JOBS)

    @property
    def job_skills(self) -> DataFrame:
        return self.read(schemas.JOB_SKILLS)

    @property
    def skills(self) -> DataFrame:
        return self.read(schemas.SKILLS)

    @property
    def scrape_runs(self) -> DataFrame:
        return self.read(schemas.SCRAPE_RUNS)
