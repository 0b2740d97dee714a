"""End-to-end tests of the pipeline stages through the Python API and the CLI."""

import csv
import json
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from jobloom.cli import main
from jobloom.plans.analyze import ReportBuilder, export
from jobloom.queries import stages
from jobloom.schemas import JOBS, RAW_POSTINGS, SCRAPE_RUNS
from jobloom.sources.tables import DataFolder
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    read_stored_rows,
    write_file_rows,
    values,
)


def read_extract_rows(output_dir, name: str) -> list[dict]:
    rows = []
    for part_file in sorted(output_dir.glob(f"{name}.csv/*.csv")):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbf")
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_each_raw_file_is_loaded_as_separate_run(spark, odd_dir):
    runs = collect_dicts(stages.etl_each_raw_file(spark, odd_dir))
    assert len({run.pop("run_id") for run in runs}) == len(runs)
    assert_same_rows(runs, run_reference_sql("statistics_per_file", odd_dir))


def test_extracts_preserve_text_and_sort_order(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    manifest = collect_dicts(
        export(
            spark, ReportBuilder(data.jobs, data.job_skills).extracts(), str(tmp_path)
        )
    )

    rows_by_extract = {
        entry["name"]: read_extract_rows(tmp_path, entry["name"]) for entry in manifest
    }
    assert len(rows_by_extract) == 8
    assert manifest == [
        {
            "name": name,
            "row_count": len(rows),
            "header": ",".join(rows[0]),
            "error": None,
        }
        for name, rows in rows_by_extract.items()
    ]
    jobs_by_id = {job["job_id"]: job for job in odd_tables.jobs()}
    assert {
        row["job_id"]: (row["title"], row["company"])
        for row in rows_by_extract["jobs_clean"]
    } == {
        job_id: (job["title"], job["company"] or "")
        for job_id, job in jobs_by_id.items()
    }
    timestamps = [
        jobs_by_id[row["job_id"]]["scraped_at"]
        for row in rows_by_extract["jobs_clean"]
        if row["scraped_date"]
    ]
    assert timestamps == sorted(timestamps, reverse=True)
    weeks = [row["week"] for row in rows_by_extract["jobs_over_time"] if row["week"]]
    assert weeks == sorted(weeks)
    sort_columns = {
        "salary_bands": "median_salary",
        "skill_cooccurrence": "co_count",
        "top_companies": "open_roles",
    }
    for name, sort_column in (
        sort_columns
        | {"skills_frequency": "job_count", "location_heatmap": "job_count"}
    ).items():
        sort_values = [int(row[sort_column]) for row in rows_by_extract[name]]
        assert sort_values == sorted(sort_values, reverse=True)


def test_export_isolates_failures_and_overwrites_on_rerun(spark, tmp_path):
    export(spark, {"fine": lambda: spark.range(5)}, str(tmp_path))
    extracts = {
        "broken": lambda: spark.range(1).select(
            raise_error("no data").cast("string").alias("x")
        ),
        "fine": lambda: spark.range(0),
    }
    failed_entry, successful_entry = collect_dicts(
        export(spark, extracts, str(tmp_path))
    )
    assert (failed_entry["row_count"], failed_entry["header"]) == (
        None,
        None,
    ) and "no data" in failed_entry["error"]
    assert successful_entry == {
        "name": "fine",
        "row_count": 0,
        "header": "id",
        "error": None,
    }


def test_unreadable_job_skills_fail_only_dependent_extracts(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    unreadable_df = data.job_skills.withColumn(
        "skill_name", raise_error("unreadable").cast("string")
    )
    manifest = collect_dicts(
        export(spark, ReportBuilder(data.jobs, unreadable_df).extracts(), str(tmp_path))
    )
    failed_extracts = [entry["name"] for entry in manifest if entry["error"]]
    assert failed_extracts == ["jobs_clean", "skills_frequency", "skill_cooccurrence"]


def test_analyze_reports_every_plotted_value(spark, odd_dir):
    charts = {
        "top_skills": ("top_skills", ["skill_name"], "job_count"),
        "skill_cooccurrence": ("skill_pairs", ["skill_a", "skill_b"], "co_count"),
        "salary_by_role": ("role_salary_bands", ["role_label"], "median_salary"),
        "salary_by_experience": (
            "salary_box_stats",
            ["experience_level"],
            "median_salary",
        ),
        "salary_by_city": ("top_paying_cities", ["city"], "avg_salary"),
    }
    extracts = {
        "jobs_clean": "jobs_flat",
        "skills_frequency": "top_skills",
        "skill_cooccurrence": "skill_pairs",
        "location_heatmap": "city_summary",
        "jobs_over_time": "weekly_postings",
        "top_companies": "top_companies",
        "overview_kpis": "overview",
    }
    expected = [
        (report, " & ".join(row[name] for name in label_cols), float(row[value_col]))
        for report, (query, label_cols, value_col) in charts.items()
        for row in run_reference_sql(query, odd_dir)
    ]
    expected += [
        ("exports", name, float(len(run_reference_sql(query, odd_dir))))
        for name, query in extracts.items()
    ]
    band_count = sum(
        row["job_count"] >= 3 for row in run_reference_sql("salary_cells", odd_dir)
    )
    expected += [("exports", "salary_bands", float(band_count))]
    result = stages.analyze_warehouse(spark, odd_dir)
    assert_same_rows(
        result, [dict(zip(("report", "label", "value"), row)) for row in expected]
    )


def test_cli_runs_pipeline_stage_by_stage(spark, odd_dir, tmp_path, capsys):
    workspace = tmp_path / "here"
    reload_workspace = tmp_path / "elsewhere"
    with pytest.raises(FileNotFoundError):
        main(["run", "--stage", "etl", "--workspace", str(workspace)])
    # Simulate a truncated JSON file.
    write_file_rows(
        [{"file_name": "cut.json", "body": '{"jobs": [{"title": "Lost"}'}],
        workspace / "raw",
    )
    for stage in ("scrape", "etl", "analyze"):
        main(
            [
                "run",
                "--stage",
                stage,
                "--workspace",
                str(workspace),
                "--pages",
                odd_dir,
                "--run-id",
                "a/b",
            ]
        )

    jobs = read_stored_rows(workspace / "warehouse", JOBS)
    assert len(read_extract_rows(workspace / "extracts", "jobs_clean")) == len(jobs) > 0
    assert len(list((workspace / "charts").iterdir())) == 5
    quarantined_df = spark.read.parquet(f"{workspace}/reports/unreadable_files")
    assert values(quarantined_df, "run_id", "file_name") == [("a/b", "cut.json")]
    assert [
        run["inserted"]
        for run in read_stored_rows(workspace / "warehouse", SCRAPE_RUNS)
    ] == [len(jobs)]

    main(
        ["load-csv", str(workspace / "snapshots"), "--workspace", str(reload_workspace)]
    )
    reloaded_jobs = read_stored_rows(reload_workspace / "warehouse", JOBS)
    # CSV does not distinguish nulls from empty strings.
    null_overrides = [
        {name: job[name] or "" for name in ("search_query", "search_location")}
        for job in jobs
    ]
    created_at_override = {"created_at": reloaded_jobs[0]["created_at"]}
    assert_same_rows(
        reloaded_jobs,
        [
            job | null_override | created_at_override
            for job, null_override in zip(jobs, null_overrides)
        ],
    )

    for command in ("compact", "publish"):
        main([command, "--workspace", str(workspace)])
    assert sum(
        values(
            spark.read.parquet(f"{workspace}/warehouse/v_jobs_over_time.parquet"),
            "jobs_posted",
        )
    ) == len(jobs)

    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT concat(:word, count(*)) FROM jobs",
            "--param",
            "word",
            "jobs=",
            "--workspace",
            str(workspace),
        ]
    )
    assert f"jobs={len(jobs)}|" in capsys.readouterr().out


def test_cli_scrapes_single_search_and_loads_single_raw_file(spark, odd_dir, tmp_path):
    search_args = [
        "--source",
        "indeed",
        "--query",
        "ANALYST",
        "--location",
        "india",
        "--max-pages",
        "1",
    ]
    main(
        [
            "run",
            "--stage",
            "scrape",
            "--workspace",
            str(tmp_path),
            "--pages",
            odd_dir,
            *search_args,
        ]
    )

    expected = Counter()
    for page in odd_tables.result_pages():
        if [page[name] for name in ("source", "search_query", "search_location")] == [
            "indeed",
            "Analyst",
            "India",
        ]:
            titled_card_count = sum(bool(card["title"]) for card in page["cards"] or [])
            expected.update(
                {f"indeed_{page['run_id']}.json": titled_card_count}
                if page["page_no"] == 1
                else {}
            )
    postings_by_file = {
        path.name: json.loads(path.read_text("utf-8"))["jobs"]
        for path in (tmp_path / "raw").iterdir()
    }
    assert (
        {name: len(postings) for name, postings in postings_by_file.items()}
        == dict(expected)
        != {}
    )

    write_file_rows(
        [
            {
                "file_name": "one.json",
                "body": odd_tables.build_envelope_json([{"title": "Dev"}]),
            }
        ],
        tmp_path,
    )
    main(
        [
            "run",
            "--stage",
            "etl",
            "--workspace",
            str(tmp_path),
            "--raw-file",
            f"{tmp_path}/one.json",
        ]
    )
    assert [job["title"] for job in read_stored_rows(tmp_path / "warehouse", JOBS)] == [
        "Dev"
    ]


def test_check_fails_when_workspace_has_no_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["check", "--workspace", str(tmp_path)])
    assert not any(tmp_path.iterdir())


def test_load_reports_constraint_violations(spark, tmp_path):
    files = [
        {
            "file_name": "one.json",
            "body": odd_tables.build_envelope_json(
                [{"title": "Dev", "date_posted": "today"}]
            ),
        }
    ]
    main(
        [
            "load-json",
            f"{write_file_rows(files, tmp_path / 'in')}/one.json",
            "--workspace",
            str(tmp_path),
        ]
    )
    violations_df = spark.read.parquet(f"{tmp_path}/reports/violations")
    assert dict(values(violations_df, "column_name", "violation")) == {
        "source": "not_null",
        "date_posted": "bad_date",
    }
    assert [job["title"] for job in read_stored_rows(tmp_path / "warehouse", JOBS)] == [
        "Dev"
    ]
