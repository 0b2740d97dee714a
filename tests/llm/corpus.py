"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobloom.llm.queries import read_reference_sql
from jobloom.session import create_literal_df
from tests.helpers import collect_dicts

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00",
    "?!",
    "é 😀 漢字 ÉTÉ x",
    "same text",
    "same text",
]


def random_text(
    seed, num_words: int, syllables="ba de ki lo mu ra se ti vo zu an er".split()
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, texts):
    """Build a `doc_id, text` DataFrame from (id, text) pairs or from plain texts, which get ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string")


def write_corpus(folder, texts, langs=None, questions=()) -> str:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": None,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, (text, lang) in enumerate(zip(texts, langs or ["en"] * len(texts)))
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(questions)), pa.int64()),
        "text": pa.array(questions, pa.string()),
    }
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def read_sample_texts(folder) -> list[str]:
    return pq.read_table(f"{folder}/documents.parquet")["text"].to_pylist()


def collect_by_id(df, column: str | None = None) -> dict:
    """Collect the rows, or the values of `column`, into a dict keyed by the first column."""
    rows = collect_dicts(df)
    rows_by_id = {row[df.columns[0]]: row[column] if column else row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_reference_sql(name: str, folder, table: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(
            table
        )
        result = connection.sql(read_reference_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    components = {node: {node} for node in range(num_nodes)}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in range(num_nodes)]
