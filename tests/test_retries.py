"""Test that retried loads are idempotent and skip expensive steps. All postings are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from jobloom import scratch
from jobloom.queries.trial import TRIAL_RUN
from jobloom.schemas import JOB_SKILLS, JOBS, RAW_POSTINGS, SKILLS
from jobloom.sources import folders
from jobloom.warehouse.loading import load_batch
from tests.helpers import append_rows, settings, values
from tests.test_warehouse import LOAD_COUNT_FIELDS, batch, create_empty_warehouse


def test_staged_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(InterruptedError), scratch.staging() as materialize:
        files = materialize(spark.range(3), "numbers").inputFiles()
        assert files and all(folders.exists(spark, file) for file in files)
        raise InterruptedError
    assert not any(folders.exists(spark, file) for file in files)


def test_large_batch_without_new_jobs_skips_job_skills_scan(spark, tmp_path):
    warehouse = create_empty_warehouse(spark, tmp_path)
    cleaned_df = batch(spark, **{f"analyst {i}": "SQL" for i in range(2000)})
    load_batch(warehouse, cleaned_df, TRIAL_RUN)
    # Add a corrupt Parquet file so that any scan of job_skills fails.
    (tmp_path / "job_skills.parquet" / "broken.parquet").write_text("not Parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert values(
            load_batch(warehouse, cleaned_df, TRIAL_RUN), *LOAD_COUNT_FIELDS
        ) == [(2000, 0, 2000, 0)]


def test_load_handles_null_ids_duplicate_ids_and_orphaned_job_skills(spark, tmp_path):
    warehouse = create_empty_warehouse(spark, tmp_path)
    job_skills = [("Stray", "SQL"), ("Stray", "SQL"), ("Stray", None), (None, "Git")]
    append_rows(
        tmp_path, JOB_SKILLS, [dict(zip(JOB_SKILLS.columns, row)) for row in job_skills]
    )
    append_rows(tmp_path, JOBS, [{"job_id": "Stored"}, {"job_id": "Stored"}, {}])
    cleaned_df = batch(
        spark,
        stored="Scala",
        stray="SQL, Python",
        nameless="Git",
        twice="Kafka",
        bare="",
    ).withColumns(
        {
            "job_id": nullif("title", lit("Nameless")),
            "skills": when(col("title") != "Bare", col("skills")),
        }
    )

    load_stats = load_batch(
        warehouse, cleaned_df.union(cleaned_df.filter("job_id = 'Twice'")), TRIAL_RUN
    )

    assert values(load_stats, *LOAD_COUNT_FIELDS) == [(6, 5, 1, 4)]
    job_skills += [
        ("Stray", "Python"),
        (None, "Git"),
        ("Twice", "Kafka"),
        ("Twice", "Kafka"),
    ]
    assert Counter(values(warehouse.read(JOB_SKILLS), *JOB_SKILLS.columns)) == Counter(
        job_skills
    )
    assert Counter(values(warehouse.read(JOBS), "job_id")) == {
        "Stored": 2,
        None: 1,
        "Stray": 1,
        "Twice": 2,
        "Bare": 1,
    }
    assert sorted(values(warehouse.read(SKILLS), "skill_name")) == [
        "Git",
        "Kafka",
        "Python",
        "SQL",
    ]
