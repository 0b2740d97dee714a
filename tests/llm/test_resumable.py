import pytest
from pyspark.sql.functions import col, raise_error, upper, when

import corpus_pipeline
from jobloom.llm.resumable import run_stages
from tests.helpers import values
from tests.llm.corpus import collect_by_id, random_text, write_corpus


def with_text(spark, docs, data_dir):
    return docs.filter("text IS NOT NULL")


def upper_case(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing_while_writing(spark, docs, data_dir):
    return docs.withColumn(
        "text", when(col("doc_id") < 2, col("text")).otherwise(raise_error("cut short"))
    )


def test_restart_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [None, "a", "b"])
    output_dir = f"{tmp_path}/out [1]"
    with pytest.raises(Exception, match="cut short"):
        run_stages(
            spark,
            [("filter", with_text), ("case", failing_while_writing)],
            data_dir,
            output_dir,
        )

    summary = run_stages(
        spark,
        [("filter", failing_while_writing), ("case", upper_case)],
        data_dir,
        output_dir,
    )
    assert values(summary, "stage", "rows_in", "rows_out", "reused") == [
        ("filter", 3, 2, True),
        ("case", 2, 2, False),
    ]
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/out*/2-case/2"), "text") == {
        1: "A",
        2: "B",
    }

    rerun_summary = run_stages(
        spark,
        [("filter", failing_while_writing), ("case", failing_while_writing)],
        data_dir,
        output_dir,
    )
    assert values(rerun_summary, "path") == values(summary, "path")


def test_rejects_existing_output_when_stages_or_input_change(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    output_dir = f"{tmp_path}/out"
    assert values(
        run_stages(spark, [("filter", with_text)], data_dir, output_dir), "rows_out"
    ) == [0]
    with pytest.raises(ValueError, match="new folder"):
        run_stages(spark, [("case", upper_case)], data_dir, output_dir)
    with pytest.raises(ValueError, match="new folder"):
        run_stages(
            spark, [("filter", with_text)], write_corpus(tmp_path, ["a"]), output_dir
        )


def test_pipeline_script_writes_tokens_and_prints_stage_summary(
    spark, tmp_path, capsys
):
    data_dir = write_corpus(
        tmp_path,
        [None, random_text(1, 50), random_text(1, 50), random_text(2, 50)],
        questions=[random_text(2, 50)],
    )
    corpus_pipeline.main([data_dir, f"{tmp_path}/out"])
    assert collect_by_id(
        spark.read.parquet(f"{tmp_path}/out/5-bpe_encoding/1"), "lossless"
    ) == {1: True}
    stdout = capsys.readouterr().out
    assert all(name in stdout for name, _ in corpus_pipeline.STAGES)
