"""Means, percentages and rounding. Division uses decimals, so rounding and ties avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_multiply, when


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def round_to_integer(value: Column | str) -> Column:
    """Round to the nearest integer, with halves rounded away from zero."""
    return F.round(value).cast("bigint")


def mean(value: Column | str) -> Column:
    """Return the mean of a decimal column's non-null values to 15 decimal places (`avg` keeps only 6)."""
    return try_divide(F.sum(value), count(value))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return the count `part` as a percentage of `total`, rounded half up to 2 decimals; null if `total` is 0."""
    numerator = try_multiply(part, lit(100)).cast("decimal(20,0)")
    return F.round(try_divide(numerator, total), 2).cast("double")


def rank_tier(rank: Column, tier1_max_rank: int, tier2_max_rank: int) -> Column:
    """Bucket ranks into the three colour tiers of a bar chart."""
    return when(rank <= tier1_max_rank, 1).when(rank <= tier2_max_rank, 2).otherwise(3)
