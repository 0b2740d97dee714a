"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobloom.queries import (
    cleaning,
    dashboard,
    inputs,
    live,
    loading,
    market,
    mining,
    quality,
    salaries,
    skills,
    stages,
)

AREAS = (
    inputs,
    cleaning,
    quality,
    loading,
    stages,
    skills,
    salaries,
    market,
    dashboard,
    live,
    mining,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each query module, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
