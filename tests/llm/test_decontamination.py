import pyarrow.parquet as pq
import pytest

from jobloom.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from jobloom.llm.queries import contaminated_documents
from jobloom.session import create_literal_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_dicts, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} with {}, and then {} walks {} {} while {} rests. How far did {} walk in all?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ann", "Tom", 3, "miles", "Ann", "Tom"
)
SERIES_QUESTION = "Continue 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377"
CONTAMINATED_TEXTS = {
    "verbatim": f"{random_text(1, 30)} {QUESTION} {random_text(2, 30)}",
    "other parameters": QUESTION_TEMPLATE.format(
        "Éva", "1,200.5", "km", "Raj", "Éva", "seven", "km", "Raj", "Éva"
    ),
    "upper case": QUESTION.upper().replace(" ", "!! "),
    "stray signs": QUESTION.replace("s ", "s$$$ "),
    "unit signs": QUESTION_TEMPLATE.format(
        "Al", 5, "€", "Bo", "Al", 6, "€", "Bo", "Al"
    ),
    "lower case": QUESTION.lower(),
    "most of it": QUESTION[:-20],
    "a word inserted": QUESTION.replace("3 miles", "3 more miles"),
    "figures": SERIES_QUESTION,
    "at the end of a very long text": f"{random_text(3, 150_000)} {'1.' * 50_000} {QUESTION}",
}
CLEAN_TEXTS = {
    "inconsistent slots": QUESTION_TEMPLATE.format(
        "Al", 1, "km", "Bo", "Cy", 2, "hours", "Di", "Ed"
    ),
    "one person for two": QUESTION_TEMPLATE.format(
        "Al", 1, "km", "Al", "Al", 2, "days", "Al", "Al"
    ),
    "a short phrase": QUESTION[:45],
    "other figures": "Row " + ", ".join(map(str, range(400, 440))),
    "other wording": QUESTION.replace("walks", "drives").replace("rests", "sleeps"),
}


def benchmark(spark, *questions):
    return create_literal_df(
        spark,
        [(item_id, text, "x") for item_id, text in questions],
        "item_id long, text string, doc_id string",
    )


@pytest.fixture(scope="module")
def flags(spark):
    texts = CONTAMINATED_TEXTS | CLEAN_TEXTS | dict(enumerate(EDGE_CASE_TEXTS))
    benchmark_df = benchmark(
        spark,
        (1, QUESTION),
        (1, QUESTION),
        (None, SERIES_QUESTION),
        (3, None),
        (4, ""),
        (5, "same text"),
    )
    rows_by_id = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, texts.values()).selectExpr(
                "*", "1 AS item_id", "2 AS words"
            ),
            benchmark_df,
        )
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(texts)}


def test_flags_exactly_the_contaminated_documents(flags):
    assert {name for name, row in flags.items() if row["contaminated"]} == set(
        CONTAMINATED_TEXTS
    )
    assert {name for name, row in flags.items() if row["reparameterised"]} == {
        "other parameters",
        "unit signs",
    }
    assert (
        flags["verbatim"]["n_items"],
        flags["verbatim"]["coverage"],
        flags[0]["coverage"],
    ) == (1, 1.0, 0.0)


def test_leak_position_and_metrics_match_with_and_without_broadcast(spark):
    docs_df = make_documents_df(
        spark, ["so we ask " + CONTAMINATED_TEXTS["other parameters"]]
    )
    benchmark_df = benchmark(spark, (9, QUESTION))
    expected = {
        "doc_id": 0,
        "item_id": 9,
        "first_token": 3,
        "n_tokens": 22,
        "coverage": 1.0,
    }
    for broadcast_threshold in (0, 1000):
        leaks_df = find_leaks(
            docs_df, benchmark_df, broadcast_windows=broadcast_threshold
        )
        assert_same_rows(
            leaks_df, [expected | {"n_slots": 9, "n_changed": 9, "consistency": 1.0}]
        )


def test_query_matches_substring_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    questions = [
        text.casefold()
        for text in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        any(question in text.casefold() for question in questions)
        for text in read_sample_texts(folder)
    ]
    result_df = contaminated_documents(spark, folder)
    assert any(expected) and collect_by_id(result_df, "contaminated") == dict(
        enumerate(expected)
    )
    assert (
        get_physical_plan(contaminated_documents(spark, folder)).count(
            "regexp_extract_all"
        )
        == 1
    )
    assert "Python" not in get_physical_plan(result_df)


def test_drops_all_rows_with_a_contaminated_doc_id(spark):
    docs_df = make_documents_df(
        spark,
        [
            (None, QUESTION),
            (1, QUESTION),
            (1, "other"),
            (2, None),
            (3, "clean"),
            (3, "clean"),
        ],
    )
    assert sorted(
        values(drop_contaminated(docs_df, benchmark(spark, (1, QUESTION))), "doc_id")
    ) == [2, 3, 3]


def test_empty_tables(spark):
    assert (
        collect_dicts(
            flag_contaminated(
                make_documents_df(spark, []), benchmark(spark, (1, QUESTION))
            )
        )
        == []
    )
    assert values(
        flag_contaminated(make_documents_df(spark, [QUESTION]), benchmark(spark)),
        "contaminated",
    ) == [False]
