import os

import pytest
from pyspark.errors import AnalysisException

from jobloom.llm.cli import main
from jobloom.session import create_literal_df
from tests.llm.corpus import collect_by_id, random_text, write_corpus

FOOTER = random_text("footer", 12)
QUESTION = random_text("question", 20)
# The email address and password are fake test data.
TEXTS = [
    None,
    f"{random_text(1, 40)}\n{FOOTER}",
    f"{random_text(1, 40)}\n{FOOTER}",
    f"{random_text(3, 20)} {QUESTION}",
    "write to ada@example.org today",
    "password = correct-horse-9",
    "Released under the MIT License.",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS, questions=[QUESTION])


@pytest.fixture
def run(spark, folder, tmp_path):
    def run_command(command, *options, source=f"{folder}/documents.parquet"):
        main([command, source, f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


def test_shard_partitions_output_and_preserves_all_texts(run, tmp_path):
    output_df = run("shard", "--shards", "2")
    assert collect_by_id(output_df, "text") == dict(enumerate(TEXTS))
    assert output_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "slot",
        "shard",
    ]
    assert sorted(path.name for path in tmp_path.glob("shard/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_removes_duplicate_texts_contaminated_texts_and_duplicate_lines(run, folder):
    assert set(collect_by_id(run("dedup-texts"))) == {0, 1, 3, 4, 5, 6}
    assert set(
        collect_by_id(
            run("decontaminate", "--benchmark", f"{folder}/benchmark.parquet")
        )
    ) == {0, 1, 2, 4, 5, 6}
    assert collect_by_id(run("dedup-lines", "--min-docs", "2"), "text") == dict(
        enumerate(TEXTS)
    ) | {1: ""}


def test_redacts_pii_and_secrets_and_preserves_nulls(run):
    pii_redacted, secrets_redacted = (
        collect_by_id(run(command), "text")
        for command in ("redact-pii", "redact-secrets")
    )
    assert (pii_redacted[0], pii_redacted[1], pii_redacted[4]) == (
        None,
        TEXTS[1],
        "write to [EMAIL] today",
    )
    assert (secrets_redacted[0], secrets_redacted[1], secrets_redacted[5]) == (
        None,
        TEXTS[1],
        "[ASSIGN]",
    )


def test_adds_labels_and_fails_if_output_exists(run):
    assert collect_by_id(run("label-languages"), "lang_pred") == {
        0: "und"
    } | dict.fromkeys(range(1, 7), "en")
    assert collect_by_id(
        run("scan-licenses").selectExpr("doc_id", "array_distinct(notices.label) AS l"),
        "l",
    )[6] == ["mit"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan-licenses")


def test_encode_decode_round_trip(run, tmp_path):
    tokenizer_args = (
        "--tokenizer",
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
    assert "text" not in run("encode", *tokenizer_args).columns
    assert collect_by_id(
        run("decode", *tokenizer_args, source=f"{tmp_path}/encode"), "text"
    ) == dict(enumerate(TEXTS)) | {0: ""}


def test_groups_vectors_within_each_column_value(spark, run, tmp_path):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.1], "a"), (3, [1.0, 0.0], "b")]
    create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, topic string"
    ).write.parquet(f"{tmp_path}/vectors")
    groups_df = run("group-vectors", "--within", "topic", source=f"{tmp_path}/vectors")
    assert collect_by_id(groups_df, "component_id") == {1: 1, 2: 1, 3: 3}
