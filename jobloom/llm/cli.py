"""The corpus operators on the command line: `python -m jobloom.llm COMMAND INPUT OUTPUT ...`.

Each command reads a Parquet table and writes the operator's whole result to a new Parquet folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when, xxhash64

from jobloom.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language_id,
    licenses,
    line_dedup,
    pii,
    secret_scan,
    sharding,
    simhash,
)
from jobloom.llm.crf import train_tagger
from jobloom.llm.findings import redact_spans
from jobloom.llm.frames import unique_column_name
from jobloom.llm.queries import prepare_for_python_udfs
from jobloom.session import start_session
from jobloom.sources.tables import repartition_small_scan


def shard(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Deal documents into shards of nearly equal bytes, a folder for each."""
    key = unique_column_name(docs, "key")
    size = unique_column_name(docs, "size")
    keyed = docs.withColumns(
        {key: xxhash64("text"), size: octet_length("text").cast("long") + 1}
    )
    return sharding.assign_shards(keyed, options.shards, key, size).drop(key, size)


def label_languages(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's main language, its score and the spans of all its languages."""
    labelled = (
        docs.sparkSession.read.parquet(options.labelled) if options.labelled else docs
    )
    return language_id.identify_languages(
        prepare_for_python_udfs(docs), language_id.train_language_model(labelled)
    )


def dedup_lines(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Remove from the texts the lines that many documents repeat."""
    kept = line_dedup.dedup_lines(
        prepare_for_python_udfs(docs), options.min_docs, options.min_chars
    )
    return kept.withColumn(
        "text", when(col("text").isNotNull(), col("kept_text"))
    ).drop("kept_text")


def dedup_texts(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(
        prepare_for_python_udfs(docs), options.shingle_words, options.radius
    )


def group_vectors(vectors: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Give every vector its number of near copies and its group."""
    return embedding_dedup.group_similar_embeddings(
        vectors, options.min_cosine, label=options.within
    )


def decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return decontamination.drop_contaminated(
        repartition_small_scan(docs), docs.sparkSession.read.parquet(options.benchmark)
    )


def redact_pii(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace personal data by placeholders, and add the spans that it had in the original text."""
    tagger = (
        train_tagger(docs.sparkSession.read.parquet(options.labelled))
        if options.labelled
        else None
    )
    return _redact(pii.find_personal_data(prepare_for_python_udfs(docs), tagger))


def redact_secrets(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace credentials by placeholders, and add the spans that they had in the original text."""
    read = docs.sparkSession.read
    tagger = (
        secret_scan.train_secret_tagger(read.parquet(options.labelled))
        if options.labelled
        else None
    )
    return _redact(
        secret_scan.find_secrets(
            prepare_for_python_udfs(docs), tagger, file_name=options.file_name
        )
    )


def scan_licenses(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add the licence notices of each document."""
    return licenses.scan_licenses(prepare_for_python_udfs(docs))


def encode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace each text by its token ids."""
    return (
        prepare_for_python_udfs(docs)
        .withColumn("ids", bpe.encode("text", bpe.load_vocabulary(options.tokenizer)))
        .drop("text")
    )


def decode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace token ids by the text that they spell."""
    return (
        prepare_for_python_udfs(docs)
        .withColumn("text", bpe.decode("ids", bpe.load_vocabulary(options.tokenizer)))
        .drop("ids")
    )


def _redact(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn(
        "text", when(col("text").isNotNull(), redact_spans("text"))
    )


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobloom.llm", description="Prepare a text corpus on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, write: Callable = _write_table
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        added.add_argument("input", help="Parquet file or folder to read")
        added.add_argument("output", help="Parquet folder to write; it must not exist")
        added.set_defaults(action=action, write=write)
        return added

    command(shard, sharding.write_shards).add_argument("--shards", type=int, default=8)
    command(label_languages).add_argument(
        "--labelled", help="table of text, lang to learn from instead of the input"
    )
    lines = command(dedup_lines)
    lines.add_argument(
        "--min-docs", type=int, default=5, help="documents that must share a line"
    )
    lines.add_argument(
        "--min-chars", type=int, default=40, help="shorter lines always stay"
    )
    texts = command(dedup_texts)
    texts.add_argument("--shingle-words", type=int, default=4)
    texts.add_argument(
        "--radius", type=int, default=4, help="most bits in which near copies differ"
    )
    vectors = command(group_vectors)
    vectors.add_argument("--min-cosine", type=float, default=0.93)
    vectors.add_argument(
        "--within", metavar="COLUMN", help="compare only rows that agree in this column"
    )
    command(decontaminate).add_argument(
        "--benchmark", required=True, help="table of item_id, text"
    )
    command(redact_pii).add_argument(
        "--labelled", help="table of text, spans to train the tagger on"
    )
    secrets = command(redact_secrets)
    secrets.add_argument(
        "--labelled", help="table of file_name, text, spans to train the tagger on"
    )
    secrets.add_argument(
        "--file-name", metavar="COLUMN", help="the input's column of file names"
    )
    command(scan_licenses)
    for action in (encode, decode):
        command(action).add_argument(
            "--tokenizer", required=True, help="byte-level BPE tokenizer.json"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or start_session()
    options.write(
        options.action(spark.read.parquet(options.input), options), options.output
    )
