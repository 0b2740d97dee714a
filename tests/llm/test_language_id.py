import zlib

import pyarrow.parquet as pq
import pytest

from jobloom.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from jobloom.llm.queries import document_languages
from jobloom.session import create_literal_df
from tests.helpers import collect_dicts, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ba de ki lo mu".split(),
    "bb": "sch ung ät zw ich".split(),
    "cc": "да же ли мо ну".split(),
}


def random_text_in_language(language, num_words, seed=0):
    return random_text(f"{language}{seed}", num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text_in_language(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(1, 30)
    ]
    training_df = create_literal_df(
        spark,
        [*rows, (None, "aa"), ("words", None), ("", "bb")],
        "text string, lang string",
    )
    return train_language_model(training_df, docs_per_language=15)


def test_held_out_accuracy(spark, data_root):
    true_labels = pq.read_table(f"{data_root}/sf0.01/documents.parquet")[
        "lang"
    ].to_pylist()
    rows = collect_dicts(document_languages(spark, f"{data_root}/sf0.01"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) / len(is_correct) >= 0.98


def test_splits_mixed_text_into_spans_but_ignores_loanwords(spark, model):
    segments = [
        random_text_in_language("aa", 40),
        random_text_in_language("bb", 12),
        random_text_in_language("cc", 1),
        "ქართული",
        random_text_in_language("aa", 9, 5),
    ]
    mixed_text = "😀 " + ", ".join(segments)
    loanword_text = f"{segments[0]} schungät {segments[4]}"
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, [mixed_text, loanword_text.upper()]), model
        )
    )
    spans = [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in predictions[0]["spans"]
    ]
    assert spans == list(zip(["aa", "bb", "cc", "und", "aa"], segments))
    letter_counts = [len(segment.replace(" ", "")) for segment in segments]
    assert (predictions[0]["lang_pred"], predictions[0]["score"]) == (
        "aa",
        pytest.approx((letter_counts[0] + letter_counts[4]) / sum(letter_counts)),
    )
    assert predictions[1]["spans"] == [
        {"lang": "aa", "start": 0, "end": len(loanword_text)}
    ]


def test_handles_edge_cases_long_texts_and_column_name_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301 12",
        "ქართული",
        random_text_in_language("aa", 100_000)
        + " "
        + random_text_in_language("bb", 150_000),
    ]
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, texts).selectExpr(
                "*", "'x' AS score", "1 AS _result"
            ),
            model,
        )
    )
    for doc_id, text in enumerate(texts):
        assert (predictions[doc_id]["lang_pred"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
    *_, unknown_script_row, long_text_row = (
        predictions[doc_id] for doc_id in range(len(texts))
    )
    assert (
        unknown_script_row["lang_pred"],
        unknown_script_row["score"],
        predictions[0]["score"],
    ) == ("aa", 0, 0)
    assert long_text_row["lang_pred"] == "bb" and len(long_text_row["spans"]) == 2


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    multilingual_text = " ".join(
        [
            random_text_in_language("aa", 40),
            random_text_in_language("bb", 30),
            random_text_in_language("cc", 40),
        ]
    )
    docs = make_documents_df(
        spark,
        [
            random_text_in_language("aa", 9),
            random_text_in_language("bb", 9),
            multilingual_text,
            None,
            "123",
        ],
    ).selectExpr("*", "7 AS score", "8 AS row")
    assert sorted(
        values(filter_by_language(docs, model), "doc_id", "score", "row")
    ) == [(0, 7, 8), (1, 7, 8)]
    assert values(filter_by_language(docs, model, languages=["bb"]), "doc_id") == [1]


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(
        create_literal_df(spark, [], "text string, lang string")
    )
    assert values(
        identify_languages(make_documents_df(spark, ["words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_dicts(identify_languages(make_documents_df(spark, []), model)) == []
