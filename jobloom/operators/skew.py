"""Joins and running totals that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def salt_column(spark: SparkSession, *salt_by: str) -> Column:
    """Return a salt that spreads a key's rows across all partitions. It is a hash, so retries are deterministic."""
    return pmod(
        xxhash64(*salt_by), lit(_SALTS_PER_TASK * get_shuffle_partitions(spark))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup_df` that has one row per key, salting each key across all partitions.

    The salt is a hash of the `salt_by` columns. A lookup row is replicated only for the salts that occur
    with its key, so rare keys are not replicated. `df` is read twice and should be cheap to read.
    """
    salted_df = df.withColumn("_salt", salt_column(df.sparkSession, *salt_by))
    replicated_df = (
        salted_df.select(*join_key, "_salt").distinct().join(lookup_df, list(join_key))
    )
    return salted_df.join(replicated_df, [*join_key, "_salt"], how).drop("_salt")


def with_offsets(
    df: DataFrame,
    group_columns: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    size_column: str,
    predicate: Column | None = None,
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `size_column` within each group, and `total`, the group's sum.

    A plain window would sort a whole group in one task. Here `bucket`, which must be non-decreasing in
    `order_by` order, splits the group: one window runs over the bucket totals and another within
    each bucket. Nulls in `group_columns` form their own groups.

    `predicate` is an optional filter on `offset`, `size_column` and `total`. It must be true for a bucket
    whenever it is true for any of its rows. Buckets that fail it are pruned before their rows are sorted.
    """
    condition = lit(True) if predicate is None else predicate
    bucketed_df = df.withColumn(
        "_band", struct(struct(*group_columns).alias("group"), bucket.alias("number"))
    )
    group_window = Window.partitionBy("_band.group")
    bucket_offsets = (
        bucketed_df.groupBy("_band")
        .agg(F.sum(size_column).alias(size_column))
        .withColumns(
            {
                "offset": _exclusive_running_sum(
                    size_column, group_window.orderBy("_band.number")
                ),
                "total": F.sum(size_column).over(group_window),
            }
        )
        .filter(condition)
        .drop(size_column)
    )
    offset_in_bucket = _exclusive_running_sum(
        size_column, Window.partitionBy("_band").orderBy(*order_by)
    )
    return (
        bucketed_df.join(bucket_offsets, "_band")
        .withColumn("offset", col("offset") + offset_in_bucket)
        .filter(condition)
        .drop("_band")
    )


def _exclusive_running_sum(size_column: str, window: WindowSpec) -> Column:
    return F.sum(size_column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(size_column)
