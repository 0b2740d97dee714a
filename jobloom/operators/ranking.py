"""Sorting, ranking and top-k helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from jobloom.operators.skew import with_offsets
from jobloom.scratch import stage


def sort_descending(rows: DataFrame, measure: str) -> DataFrame:
    """Sort by `measure` descending. The other columns break ties, which also spreads tied rows across partitions."""
    return rows.orderBy(desc(measure), *rows.drop(measure).columns)


def with_positions(rows: DataFrame, group: str) -> DataFrame:
    """Add `position`, a 1-based row number per `group` in the current order, without moving a group to one task."""
    indexed_df = stage(
        rows.withColumns({"_mark": monotonically_increasing_id(), "_one": lit(1)}),
        "ordered_rows",
    )
    offsets_df = with_offsets(
        indexed_df, [group], shiftright("_mark", 20), ["_mark"], "_one"
    )
    return offsets_df.select(*rows.columns, (col("offset") + 1).alias("position"))


def top(rows: DataFrame, limit: int, measure: str, name: str) -> DataFrame:
    """Return the top `limit` rows by `measure`, breaking ties by ascending `name`. Each task keeps `limit` rows."""
    return rows.orderBy(desc(measure), name).limit(limit)


def ranked(rows: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Return the first `limit` rows ordered by `keys`, with a 1-based `rank`. Only those rows move to one task."""
    sorted_entries = sort_array(
        collect_list(struct(*keys, struct(*rows.columns).alias("row")))
    )
    return (
        rows.orderBy(*keys)
        .limit(limit)
        .select(posexplode(sorted_entries).alias("place", "entry"))
        .select("entry.row.*", (col("place") + 1).alias("rank"))
    )


def top_with_rank(rows: DataFrame, limit: int, measure: str, name: str) -> DataFrame:
    """Return the same rows as `top`, with a leading `rank` column."""
    return ranked(rows, limit, -col(measure), name).select("rank", *rows.columns)


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for computing shares of a total."""
    return rows.agg(count("*")).scalar()
