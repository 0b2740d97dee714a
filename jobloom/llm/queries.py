"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query processes a full table and returns one row per document or vector. Large outputs, such as texts and
token IDs, are reported as digests; call the operators directly to get the full values.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
    xxhash64,
)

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
from jobloom.llm.findings import SpanPattern, pattern_spans, format_spans
from jobloom.scratch import stage
from jobloom.sources.folders import escape_glob
from jobloom.sources.tables import repartition_small_scan

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `benchmark` table from `{data_dir}/{name}.parquet`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def prepare_for_python_udfs(docs: DataFrame) -> DataFrame:
    """Prepare documents for Python UDFs: repartition small inputs across all cores and cap the Arrow batch size.

    Several copies of each batch are held off-heap, so this sets a session-wide size limit unless one is
    already configured. The setting does not affect results.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return repartition_small_scan(docs)


def read_reference_sql(name: str) -> str:
    """Read `{name}.sql`, the DuckDB SQL that defines the expected result of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    The sort key is a hash of the text, so each shard is a random sample in which duplicates are adjacent.
    """
    text_bytes = col("text").cast("binary")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(length(text_bytes), lit(0)).cast("long") + 1).alias("size"),
        coalesce(crc32(text_bytes), lit(0)).alias("text_crc32"),
        xxhash64(text_bytes).alias("key"),
    )
    return sharding.assign_shards(
        stage(sizes_df, "document-sizes"), num_shards, "key", "size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped_df = line_dedup.dedup_lines(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark question, as it stands or with other parameters."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(repartition_small_scan(docs), benchmark_df)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all detected spans."""
    return _span_report(
        pii.find_personal_data(_read_documents(spark, data_dir)), pii.PATTERNS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = language_id.train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    return language_id.identify_languages(
        _read_documents(spark, data_dir), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group at Hamming distance 4."""
    groups_df = simhash.simhash_groups(
        _read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the regex matches, plus all detected spans."""
    return _span_report(
        secret_scan.find_secrets(_read_documents(spark, data_dir)),
        secret_scan.SECRET_PATTERNS,
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licenses per document, from key phrases alone and with templates. `score` is the maximum completeness."""
    phrase_notices = F.filter("notices", lambda notice: notice["key_phrase"])
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrase_notices).cast("long").alias("n_base"),
        array_min(phrase_notices["first_word"]).alias("first_word"),
        array_max(phrase_notices["first_word"]).alias("last_word"),
        _format_labels(phrase_notices).alias("base_labels"),
        _format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.completeness"), lit(0.0)).alias("score"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a minimum cosine similarity of 0.93."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), default_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_report(scanned_df: DataFrame, patterns: Sequence[SpanPattern]) -> DataFrame:
    return scanned_df.select(
        "doc_id",
        *(
            size(pattern_spans("spans", pattern.kind))
            .cast("long")
            .alias(f"n_{pattern.kind}")
            for pattern in patterns
        ),
        sha2(format_spans(pattern_spans("spans")), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _format_labels(notices: Column) -> Column:
    return array_join(sort_array(array_distinct(notices["label"])), ",")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_python_udfs(read_table(spark, data_dir, "documents"))
