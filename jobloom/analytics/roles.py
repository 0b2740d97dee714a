"""Filter and tag jobs by role keyword."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, when

from jobloom.functions.text import contains_keyword

# Default roles compared in reports.
STANDARD_ROLES = (
    "data analyst",
    "data engineer",
    "machine learning",
    "data scientist",
    "business analyst",
)


def filter_by_role(jobs: DataFrame, keyword: str) -> DataFrame:
    """Return jobs whose normalized title contains the keyword, or all jobs if the keyword is empty."""
    return (
        jobs.filter(contains_keyword("title_normalized", keyword)) if keyword else jobs
    )


def explode_by_role(jobs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one row per job and keyword found in its normalized title, with the keyword as `role`."""
    matches = (
        when(contains_keyword("title_normalized", keyword), keyword)
        for keyword in dict.fromkeys(keywords)
    )
    return jobs.withColumn(
        "role", explode(array(*matches).cast("array<string>"))
    ).dropna(subset="role")
