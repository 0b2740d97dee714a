"""Evaluate models on held-out jobs and check data mining results against brute-force computations."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from jobloom.learning.centrality import skill_centrality
from jobloom.learning.features import HELD_OUT_ID_PREFIXES, is_held_out
from jobloom.learning.levels import infer_levels
from jobloom.learning.pay import estimate_salaries
from jobloom.learning.rule_mining import suggest_skill_rules
from jobloom.learning.skill_sets import cluster_jobs
from jobloom.queries import mining
from jobloom.rules import LEVELS
from jobloom.schemas import JOB_SKILLS, JOBS
from jobloom.sources.tables import DataFolder
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_stored_rows,
    values,
)


@pytest.fixture(scope="module")
def data(spark, data_root) -> DataFolder:
    return DataFolder(spark, f"{data_root}/sf0.01")


def load_training_jobs(data: DataFolder) -> list[dict]:
    return [
        job
        for job in read_stored_rows(data.path, JOBS)
        if not job["job_id"].startswith(HELD_OUT_ID_PREFIXES)
    ]


def build_skill_vectors(
    job_skills: list[dict],
) -> tuple[list[str], dict[str, np.ndarray]]:
    skill_names = sorted({row["skill_name"] for row in job_skills})
    vectors = defaultdict(lambda: np.zeros(len(skill_names)))
    for row in job_skills:
        vectors[row["job_id"]][skill_names.index(row["skill_name"])] = 1
    return skill_names, vectors


def test_salary_model_beats_median_baseline_without_label_leakage(spark, data):
    rows = collect_dicts(mining.estimate_missing_salary(spark, data.path))
    median_salary = median(
        float(job["salary_min"])
        for job in load_training_jobs(data)
        if job["salary_currency"] == "INR" and job["salary_min"]
    )
    held_out = [
        (float(row["salary_min"]), row["estimate"])
        for row in rows
        if row["kind"] == "held_out"
    ]
    model_error = median(
        abs(math.log(estimate / salary)) for salary, estimate in held_out
    )
    assert model_error <= 0.75 * median(
        abs(math.log(median_salary / salary)) for salary, _ in held_out
    )

    perturbed_df = data.jobs.withColumn(
        "salary_min", col("salary_min") * when(is_held_out(), 3).otherwise(1)
    )
    rerun_estimates = values(
        estimate_salaries(perturbed_df, data.job_skills), "job_id", "estimate"
    )
    assert dict(rerun_estimates) == {row["job_id"]: row["estimate"] for row in rows}


def test_salary_model_learns_rare_employer_in_large_vocabulary(spark):
    salaries = [(f"Firm {n % 1_500}", 100_000 + n % 7) for n in range(15_000)] + [
        ("Rare Ltd", 400_000)
    ] * 8
    jobs = [
        {
            "job_id": f"a{n}",
            "company": company,
            "salary_min": salary,
            "salary_currency": "INR",
        }
        for n, (company, salary) in enumerate(salaries)
    ]
    jobs += [
        {"job_id": company, "company": company} for company in ("Firm 3", "Rare Ltd")
    ]
    estimates = dict(
        values(
            estimate_salaries(
                make_df(spark, JOBS, jobs), make_df(spark, JOB_SKILLS, [])
            ),
            "job_id",
            "estimate",
        )
    )
    assert (
        estimates["Firm 3"] == pytest.approx(100_000, rel=0.01)
        and estimates["Rare Ltd"] > 200_000
    )


def test_level_model_beats_majority_baseline_without_label_leakage(spark, data):
    rows = collect_dicts(mining.infer_experience_level(spark, data.path))
    level_counts = Counter(job["experience_level"] for job in load_training_jobs(data))
    majority_level = max(LEVELS, key=level_counts.get)
    held_out = [row for row in rows if row["kind"] == "held_out"]
    correct_count = sum(
        row["experience_level"] == row["predicted_level"] for row in held_out
    )
    gain = correct_count - sum(
        row["experience_level"] == majority_level for row in held_out
    )
    assert gain >= 0.2 * len(held_out)

    level_col = col("experience_level")
    perturbed_col = when(is_held_out() & level_col.isin(*LEVELS), LEVELS[0]).otherwise(
        level_col
    )
    rerun_predictions = values(
        infer_levels(data.jobs.withColumn("experience_level", perturbed_col)),
        "job_id",
        "predicted_level",
    )
    assert dict(rerun_predictions) == {
        row["job_id"]: row["predicted_level"] for row in rows
    }


def test_models_predict_for_all_unlabelled_edge_case_jobs(spark, odd_dir):
    jobs = read_stored_rows(odd_dir, JOBS)
    salary_rows = collect_dicts(mining.estimate_missing_salary(spark, odd_dir))
    assert all(0 < row["estimate"] < math.inf for row in salary_rows)
    assert sum(row["kind"] == "missing" for row in salary_rows) == sum(
        job["salary_min"] is None for job in jobs
    )
    level_rows = collect_dicts(mining.infer_experience_level(spark, odd_dir))
    assert all(row["predicted_level"] in LEVELS for row in level_rows)
    unlabelled_count = sum(job["experience_level"] not in LEVELS for job in jobs)
    assert sum(row["kind"] == "unlabelled" for row in level_rows) == unlabelled_count


@pytest.mark.parametrize(
    "known_id, pay, level", [("a", 500, LEVELS[1]), ("0", None, None)]
)
def test_models_handle_one_or_zero_training_jobs(spark, known_id, pay, level):
    labelled_job = {
        "job_id": known_id,
        "salary_min": 500,
        "salary_currency": "INR",
        "experience_level": LEVELS[1],
    }
    jobs_df = make_df(spark, JOBS, [labelled_job, {"job_id": "b"}])
    estimates_df = estimate_salaries(jobs_df, make_df(spark, JOB_SKILLS, [])).filter(
        "job_id = 'b'"
    )
    assert values(estimates_df, "estimate") == [pytest.approx(pay)]
    assert values(infer_levels(jobs_df).filter("job_id = 'b'"), "predicted_level") == [
        level
    ]


def test_clusters_are_compact_and_deterministic_with_exact_distances(spark, data):
    rows = collect_dicts(mining.cluster_jobs_by_skills(spark, data.path))
    _, vectors = build_skill_vectors(read_stored_rows(data.path, JOB_SKILLS))
    points = np.array([vectors[row["job_id"]] for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    distances = [
        ((point - centroids[label]) ** 2).sum() for point, label in zip(points, labels)
    ]

    assert {row["job_id"] for row in rows} == set(vectors) & {
        job["job_id"] for job in read_stored_rows(data.path, JOBS)
    }
    assert set(labels) <= set(range(8))
    assert [row["skills_count"] for row in rows] == list(points.sum(axis=1))
    assert [row["distance"] for row in rows] == pytest.approx(distances, abs=1e-9)
    assert sum(distances) <= 0.82 * ((points - points.mean(axis=0)) ** 2).sum()
    assert len({(*point, label) for point, label in zip(points, labels)}) == len(
        set(map(tuple, points))
    )
    assert_same_rows(
        cluster_jobs(data.jobs.repartition(3), data.job_skills.repartition(5)), rows
    )
    assert_same_rows(
        cluster_jobs(data.jobs, data.job_skills, max_broadcast_cells=0), rows
    )


def assert_page_rank(rows: list[dict], job_skills: list[dict]) -> None:
    skill_names, vectors = build_skill_vectors(job_skills)
    job_skill_matrix = np.array(list(vectors.values()))
    weights = job_skill_matrix.T @ job_skill_matrix * (1 - np.eye(len(skill_names)))
    has_edges = weights.any(axis=0)
    weights, num_nodes = weights[has_edges][:, has_edges], has_edges.sum()
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    expected = [
        {
            "skill_name": str(name),
            "neighbours": int((row > 0).sum()),
            "strength": int(row.sum()),
            "score": float(score),
        }
        for name, row, score in zip(np.array(skill_names)[has_edges], weights, scores)
    ]
    assert_same_rows(rows, expected)


def test_centrality_matches_exact_page_rank(spark, odd_dir):
    assert_page_rank(
        collect_dicts(mining.skill_centrality(spark, odd_dir)),
        read_stored_rows(odd_dir, JOB_SKILLS),
    )


def test_centrality_of_star_graph_with_isolated_node(spark):
    job_skills = [
        {"job_id": job, "skill_name": skill}
        for job in ("ab", "ac", "ad", "z")
        for skill in job
    ]
    assert_page_rank(
        collect_dicts(skill_centrality(make_df(spark, JOB_SKILLS, job_skills))),
        job_skills,
    )


def test_centrality_of_clique_with_one_heavy_edge(spark):
    job_skills = [
        {"job_id": job, "skill_name": skill}
        for job in ("abcdefghijklmnopqrstuvwxyz", "ab")
        for skill in job
    ]
    assert_page_rank(
        collect_dicts(skill_centrality(make_df(spark, JOB_SKILLS, job_skills))),
        job_skills,
    )


def test_rule_mining_finds_new_skills_and_spelling_variants(spark):
    # Synthetic descriptions.
    skill_names = [
        "Python",
        "SQL",
        "Kafka",
        "Docker",
        "Excel",
        "Scala",
        "Terraform",
        "F#",
        "Power-BI",
        "Kubernets",
    ]
    templates = [
        "We are a calm team. Experience with {} is a plus.",
        "Lunch is free\nTools: {}",
        "You know {}, we hope.",
    ]
    texts = [
        template.format(name) for name in skill_names for template in templates
    ] + ["Tools: patience", "", None]

    rows = collect_dicts(
        suggest_skill_rules(
            make_df(spark, JOBS, [{"description": text} for text in texts])
        )
    )

    assert {
        row["phrase"]: (row["kind"], row["label"], row["mentions"]) for row in rows
    } == {
        "terraform": ("new_skill", "Terraform", 3),
        "f#": ("new_skill", "F#", 3),
        "power-bi": ("spelling", "Power BI", 3),
        "kubernets": ("spelling", "Kubernetes", 3),
    }
    assert all(
        sum(bool(re.search(row["regex"], (text or "").lower())) for text in texts) == 3
        for row in rows
    )


def test_rule_mining_recovers_held_out_rules(data):
    held_out_labels = {"Kafka", "Tableau", "Deep Learning", "C++"}
    rules = data.rules
    reduced_rules = type(rules)(
        skills=tuple(rule for rule in rules.skills if rule.label not in held_out_labels)
    )
    phrases = values(suggest_skill_rules(data.jobs, reduced_rules), "phrase")
    assert {label.lower() for label in held_out_labels} <= set(phrases) and len(
        phrases
    ) < 40


def test_rule_mining_checkpoint_size_is_bounded_by_input_size(spark):
    # Synthetic descriptions with no duplicate sentences.
    rng = np.random.default_rng(0)
    texts = [
        " ".join([*(rng.bytes(3).hex() for _ in range(40)), "with", "SQL"])
        for _ in range(2_000)
    ]

    def get_checkpoint_bytes():
        return sum(
            file.stat().st_size
            for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        )

    bytes_before = get_checkpoint_bytes()
    assert (
        collect_dicts(
            suggest_skill_rules(
                make_df(spark, JOBS, [{"description": text} for text in texts])
            )
        )
        == []
    )
    assert get_checkpoint_bytes() - bytes_before <= 1.2 * sum(map(len, texts))
