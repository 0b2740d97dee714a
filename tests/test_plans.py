"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from jobloom.operators.cleaning import clean_postings, with_skills
from jobloom.queries import (
    cleaning,
    dashboard,
    inputs,
    market,
    quality,
    salaries,
    skills,
)
from jobloom.queries.catalog import get_all_queries
from jobloom.schemas import RAW_POSTINGS
from jobloom.sources.tables import DataFolder
from tests.helpers import get_physical_plan, settings

LAZY_MODULES = {
    module.__name__
    for module in (inputs, cleaning, quality, skills, salaries, market, dashboard)
}


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, conf | {"spark.sql.debug.maxToStringFields": "500"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_all_queries().items()
        if query.__module__ in LAZY_MODULES
    ],
)
def test_no_cross_joins_or_row_at_a_time_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(get_all_queries()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_cleaning_avoids_udfs_shuffles_once_and_deduplicates_first(spark, sample_dir):
    plan = get_physical_plan(
        clean_postings(DataFolder(spark, sample_dir).read(RAW_POSTINGS))
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "EvalPython" not in plan and "partial_min_by" in before_shuffle
    assert "kubernetes" in after_shuffle and "kubernetes" not in before_shuffle


def test_skills_filter_does_not_retokenize_text_per_rule(spark, sample_dir):
    skills_df = with_skills(DataFolder(spark, sample_dir).read(RAW_POSTINGS))
    above_scan, _, _ = get_physical_plan(
        skills_df.filter("skills_count > 0").select("file_name")
    ).partition("FileScan")
    assert above_scan.count("regexp_extract_all") == 1


def test_slicer_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(dashboard.slice_jobs(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(scraped_at" in plan
        and "In(city" in plan
        and "description" not in plan
    )


@pytest.mark.parametrize("query", [inputs.linkedin_cards, inputs.page_details])
def test_pages_are_parsed_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("ArrowEvalPython") == 1
