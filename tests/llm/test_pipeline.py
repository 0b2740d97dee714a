import pytest

import corpus_pipeline
from jobloom.llm.queries import read_table
from jobloom.scratch import stage
from tests.helpers import collect_dicts, values
from tests.llm.corpus import collect_by_id, make_documents_df, random_text, write_corpus

FOOTER = random_text("footer", 12)
QUESTION = random_text("question", 20)
TEXTS = {
    "missing": None,
    "empty": "",
    "no letters": "12 + 30",
    **{f"footed {n}": f"{random_text(n, 60)}\n{FOOTER}" for n in range(5)},
    "original": random_text("original", 900),
    "near copy": random_text("original", 900) + " bade",
    "leak": f"{random_text('before', 30)} {QUESTION} {random_text('after', 30)}",
    "very long": random_text("long", 150_000),
}
DOC_IDS = {name: doc_id for doc_id, name in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    langs = [None if name == "original" else "xx" for name in TEXTS]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), list(TEXTS.values()), langs, [QUESTION, None]
    )


def test_each_stage_drops_only_expected_documents_with_edge_case_rows_and_columns(
    spark, folder
):
    docs = read_table(spark, folder, "documents")
    docs = docs.union(docs.filter(f"doc_id = {DOC_IDS['original']}"))
    docs = docs.unionByName(
        make_documents_df(spark, [(None, random_text("anonymous", 40))]),
        allowMissingColumns=True,
    )
    docs = docs.selectExpr("*", "1 AS row", "2 AS kept_text", "3 AS ids")
    expected_dtypes = docs.dtypes
    dropped_per_stage = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        input_rows, docs = collect_dicts(docs), stage(
            transform(spark, docs, folder), name
        )
        dropped_ids = {row["doc_id"] for row in input_rows} - set(
            values(docs, "doc_id")
        )
        dropped_per_stage.append(
            [case for case in TEXTS if DOC_IDS[case] in dropped_ids]
        )
    assert dropped_per_stage == [
        ["missing", "empty", "no letters"],
        [],
        ["near copy"],
        ["leak"],
        [],
    ]

    assert None in collect_by_id(docs)
    assert [row["doc_id"] for row in input_rows if FOOTER in row["text"]] == [
        DOC_IDS["footed 4"]
    ]
    assert all(
        (row["n_chars"], row["row"], row["kept_text"]) == (len(row["text"]), 1, 2)
        for row in input_rows
    )
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["ids"]) > 0
        for row in collect_by_id(docs).values()
    )


def test_downstream_stages_accept_null_and_empty_texts(spark, folder):
    blank_docs = read_table(spark, folder, "documents").filter("doc_id < 2")
    assert collect_by_id(
        corpus_pipeline.drop_repeated_lines(spark, blank_docs, folder), "text"
    ) == {0: None, 1: ""}
    assert collect_by_id(
        corpus_pipeline.drop_near_duplicates(spark, blank_docs, folder), "text"
    ) == {0: None}
    assert collect_by_id(
        corpus_pipeline.drop_benchmark_leaks(spark, blank_docs, folder), "text"
    ) == {0: None, 1: ""}
    assert collect_by_id(
        corpus_pipeline.encode_tokens(spark, blank_docs, folder), "ids"
    ) == {0: [], 1: []}


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result.columns
        == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens", "lossless"]
        and result.isEmpty()
    )
