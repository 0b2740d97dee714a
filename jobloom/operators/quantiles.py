"""Exact quantiles of monetary amounts for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. Here values are
counted first and then ranked within buckets keyed by integer square root. Amounts up to a million give
1,000 buckets of at most 200,000 distinct values, so the sort size per task depends on the value range
rather than the row count. Only buckets containing a requested rank are sorted. Arithmetic is decimal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    signum,
    sqrt,
    when,
)

from jobloom.operators.skew import with_offsets

_POSITIONS_PER_BLOCK = 4096


def build_cumulative_counts(
    df: DataFrame,
    group_columns: Sequence[str],
    amount_column: str,
    predicate: Column | None = None,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Run-length encode each group's sorted non-null amounts.

    Returns one row per group and distinct `value`, with any extra `aggregations` of its rows. The value
    occupies `copies` positions starting at `offset`, out of the group's `total`.
    """
    value = col("value")
    by_value = df.filter(isnotnull(amount_column)).groupBy(
        *group_columns, col(amount_column).alias("value")
    )
    value_counts = by_value.agg(count("*").alias("copies"), *aggregations)
    bucket = floor(signum(value) * sqrt(F.abs(value)))
    return with_offsets(
        value_counts, group_columns, bucket, ["value"], "copies", predicate
    )


def _contains_position(position: Column) -> Column:
    """Return whether a cumulative count row covers the given zero-based position."""
    return (col("offset") <= position) & (position < col("offset") + col("copies"))


def lookup_values_at_positions(
    requests: DataFrame, cumulative_counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Add the `value` at each request's `position` in its group's cumulative counts. Group keys must be non-null.

    The range join is binned by position, so a request is compared with one block's rows, not the whole group's.
    """

    def block_index(position: Column) -> Column:
        return floor(position / _POSITIONS_PER_BLOCK)

    first_position = col("offset")
    last_position = col("offset") + col("copies") - 1
    binned_counts = cumulative_counts.withColumn(
        "block",
        explode(sequence(block_index(first_position), block_index(last_position))),
    )
    joined_df = requests.withColumn("block", block_index(col("position"))).join(
        binned_counts, [*group_columns, "block"]
    )
    return joined_df.filter(_contains_position(col("position"))).select(
        *requests.columns, "value"
    )


def interpolated_quantile(probability: float) -> Column:
    """Aggregate a group's cumulative counts to a quantile, linearly interpolated at position p * (n - 1)."""
    lower, upper = (
        F.max(when(_contains_position(bound), col("value")))
        for bound in _bounding_positions(probability)
    )
    position = (F.max("total") - 1) * lit(Decimal(str(probability)))
    return lower + (upper - lower) * (position % 1)


def exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    amount_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the named exact quantiles and the `total` count of non-null amounts for each group that has any."""
    predicate = reduce(
        or_,
        (
            _contains_position(bound)
            for probability in probabilities.values()
            for bound in _bounding_positions(probability)
        ),
    )
    aggregations = [
        interpolated_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        build_cumulative_counts(df, group_columns, amount_column, predicate)
        .groupBy(*group_columns)
        .agg(F.max("total").alias("total"), *aggregations)
    )


def _bounding_positions(probability: float) -> tuple[Column, Column]:
    """Return the floor and ceiling of p * (n - 1). Dividing last keeps integer positions exact."""
    numerator, denominator = Decimal(str(probability)).as_integer_ratio()
    position = (col("total") - 1) * numerator / denominator
    return floor(position), ceil(position)
