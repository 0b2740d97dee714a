"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema, including extra columns of any name.
Every stage processes texts of any length without truncation and returns empty output for empty input.

`python corpus_pipeline.py DATA_DIR OUTPUT` saves each stage's output table and resumes interrupted runs.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from jobloom.llm import bpe, decontamination, language_id, line_dedup, simhash
from jobloom.llm.queries import default_vocabulary, prepare_for_python_udfs, read_table
from jobloom.llm.resumable import run_stages
from jobloom.scratch import stage
from jobloom.session import start_session
from jobloom.sources.tables import repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the `lang` labels and keep documents with a dominant known language.

    One language must be confidently detected for at least half the letters. Null texts and texts without
    letters are therefore dropped, as are all rows if none is labelled. A row with a null `lang` is
    classified by its text like any other. Duplicate rows are kept or dropped together.
    """
    return language_id.filter_by_language(
        prepare_for_python_udfs(docs), language_id.train_language_model(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters shared by five or more documents, and update `n_chars`.

    The document with the largest id keeps the line. No rows are dropped, even if all their lines are
    removed. Null texts stay null, null ids sort first, and duplicate rows count as separate documents.
    """
    deduped = line_dedup.dedup_lines(
        prepare_for_python_udfs(docs).select(struct("*").alias("row"), "doc_id", "text")
    )
    text = when(col("text").isNotNull(), col("kept_text"))
    updated_row = (
        col("row")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    return deduped.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster.

    Uses four-word shingles and a maximum Hamming distance of four. Null and blank texts form a single
    cluster, and duplicate rows are kept only once.
    """
    return simhash.drop_near_duplicates(
        prepare_for_python_udfs(docs), shingle_words=4, radius=4
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a question from the `benchmark` table.

    Null and empty texts are kept. Rows with the same id are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with BPE token `ids`, and add `n_tokens` and a `lossless` round-trip flag.

    Null text is encoded as an empty string, with no ids. Returns one row per input row. Input columns
    with the same names as the added ones are overwritten, and any `decoded` column is dropped.
    """
    encoded = bpe.encode_and_decode(prepare_for_python_udfs(docs), default_vocabulary())
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "lossless": lossless}
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    for name, stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return final_stage_fn(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="shared folder for the stages' tables; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    run_stages(
        spark, STAGES, args.data_dir, args.output, other_tables=["benchmark"]
    ).show(truncate=False)


if __name__ == "__main__":
    main()
