"""Read and write folders of small text files as `file_name, body, arrived_at` rows.

Jobs accept these rows rather than a path, so they work on both a real folder and a table into
which millions of small files have been compacted.

Spark's writers cannot set output file names and its scans skip empty files. For those two steps, tasks
use PyArrow file systems: local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, substring_index

from jobloom.session import register_pickle_by_value, create_literal_df
from jobloom.sources import folders
from jobloom.sources.tables import file_stream_reader

register_pickle_by_value(__name__)

# Number of chunks of one file that a task writes. Affects parallelism only, not the output.
CHUNKS_PER_TASK = 50_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _decode_binary_files(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("body"),
        col("modificationTime").alias("arrived_at"),
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(
        "^s3[an]:", "s3:", quote(folders.absolute_path(spark, path), safe="/:@")
    )


def read_files(spark: SparkSession, *paths: str, with_empty: bool = True) -> DataFrame:
    """Read the given files and folders (non-recursively), returning one row per file.

    A file larger than 2 GB exceeds the row size limit and fails the job.
    """
    files_df = _decode_binary_files(spark.read.format("binaryFile").load(list(paths)))
    return (
        files_df.unionByName(find_empty_files(spark, *paths))
        if with_empty
        else files_df
    )


def find_empty_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return `read_files` rows for zero-byte files. Paths are listed and filtered on the executors."""
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "body": pa.string(),
            "arrived_at": pa.timestamp("us", "UTC"),
        }
    )

    def list_empty_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri,) in _iter_rows(batches):
            fs, path = FileSystem.from_uri(uri)
            path_info = fs.get_file_info(path)
            entries = (
                fs.get_file_info(FileSelector(path))
                if path_info.type == FileType.Directory
                else [path_info]
            )
            empty_files = [
                entry
                for entry in entries
                if entry.size == 0 and not entry.base_name.startswith((".", "_"))
            ]
            records = [
                {"file_name": entry.base_name, "body": "", "arrived_at": entry.mtime}
                for entry in empty_files
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    uris_df = create_literal_df(
        spark, [[_to_arrow_uri(spark, path)] for path in paths], "uri string"
    )
    return uris_df.mapInArrow(
        list_empty_files, "file_name string, body string, arrived_at timestamp"
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the non-empty files in a folder. Each trigger reads all new files."""
    folders.make_folder(spark, folder)
    return _decode_binary_files(
        file_stream_reader(spark, None)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
    )


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each `body` to `folder`/`file_name` from the executors and return the number of files."""
    return write_file_chunks(
        files_df.withColumns({"position": lit(0), "is_last": lit(True)}), folder
    )


def write_file_chunks(
    chunks_df: DataFrame, folder: str, chunks_per_task: int = CHUNKS_PER_TASK
) -> int:
    """Write files of any size from `file_name, position, body, is_last` chunks, with zero-based positions.

    Tasks write ranges of chunks to part files in parallel, and the parts of a large file are then
    concatenated as streams, so no file is ever held in memory. Each file is committed by a rename: a task
    retry or a rerun overwrites it, and readers never see a partial file. Returns the number of files.
    """
    spark = chunks_df.sparkSession
    temp_dir = f".writing-{uuid.uuid4().hex}"
    uri = _to_arrow_uri(spark, folder)

    def write_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        written_parts = []
        for (file_name, part_index), chunks in groupby(
            _iter_rows(batches), itemgetter(0, 1)
        ):
            if "/" in file_name or not file_name.strip("."):
                raise ValueError(f"not a plain file name: {file_name!r}")
            temp_path = f"{root}/{temp_dir}/{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as output_stream:
                for *_, body, is_last in chunks:
                    output_stream.write(body)
            is_single_part = part_index == 0 and is_last
            if is_single_part:
                fs.move(temp_path, f"{root}/{file_name}")
            written_parts.append(
                {
                    "file_name": file_name,
                    "stretch": part_index,
                    "path": "" if is_single_part else temp_path,
                }
            )
        if written_parts:
            yield pa.RecordBatch.from_pylist(written_parts)

    def concat_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        file_count = 0
        for file_name, parts in groupby(_iter_rows(batches), itemgetter(0)):
            file_count += 1
            if part_paths := [path for *_, path in parts if path]:
                temp_path = f"{root}/{temp_dir}/{uuid.uuid4().hex}"
                with fs.open_output_stream(
                    temp_path, compression=None
                ) as output_stream:
                    for path in part_paths:
                        with fs.open_input_stream(
                            path, compression=None
                        ) as input_stream:
                            shutil.copyfileobj(input_stream, output_stream, 1 << 22)
                fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"files": [file_count]})

    file_counts_df = (
        chunks_df.withColumn("stretch", floor(col("position") / chunks_per_task))
        .repartition("file_name", "stretch")
        .sortWithinPartitions("file_name", "position")
        .select("file_name", "stretch", col("body").cast("binary"), "is_last")
        .mapInArrow(write_parts, "file_name string, stretch bigint, path string")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "stretch")
        .mapInArrow(concat_parts, "files bigint")
    )
    folders.make_folder(spark, f"{folder}/{temp_dir}")
    try:
        return file_counts_df.agg(F.sum("files")).first()[0] or 0
    finally:
        fs, hadoop_temp_dir = folders.get_fs_and_path(spark, f"{folder}/{temp_dir}")
        fs.delete(hadoop_temp_dir, True)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
