"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from jobloom.scratch import lookup_side

# Approximate maximum number of rows per key that `skew_aware_left_join` sends to one task.
_ROWS_PER_SALT = 10_000


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing columns with the same names."""
    temp_column = unique_column_name(df, "result")
    # Predicate pushdown would duplicate a projected expression in a later filter, but cannot inline a generator.
    computed = df.withColumn(temp_column, explode(array(struct_expr)))
    fields = {
        field: col(temp_column)[field]
        for field in computed.schema[temp_column].dataType.names
    }
    return computed.withColumns(fields).drop(temp_column)


def filter_by_ids(df: DataFrame, id_column: str, ids: DataFrame, how: str) -> DataFrame:
    """Keep the rows whose id is (`semi`) or is not (`anti`) in the first column of `ids`, using a null-safe join."""
    temp_column = unique_column_name(df, "listed")
    return df.join(
        ids.select(ids[0].alias(temp_column)),
        col(id_column).eqNullSafe(col(temp_column)),
        how,
    )


def with_tiles(
    df: DataFrame, group_columns: Sequence[str], hash_column: str, tile_rows: int
) -> DataFrame:
    """Split each group into `tiles` buckets of up to about `tile_rows` rows, and assign each row its `tile`.

    Rows are assigned by a hash of `hash_column`, so task retries are deterministic. Its values must be
    distinct within a group. Group sizes only affect load balancing, so they are estimated from a sample
    of about 100 rows per tile.
    """
    sample_modulus = max(1, tile_rows // 100)
    sampled = df.filter(pmod(F.hash(hash_column), lit(sample_modulus)) == 0)
    tile_counts = sampled.groupBy(*group_columns).agg(
        ceil(count("*") * sample_modulus / tile_rows).cast("int").alias("tiles")
    )
    return _assign_tiles(df, tile_counts, group_columns, hash_column)


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hash_column: str,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Left-join `df` to a staged table with one row per `join_key` and that key's row count in `copies`.

    Only the hot keys, identified from those counts, are salted. The salt is a hash of `hash_column`.
    """
    with_tile_counts = lookup_df.withColumn(
        "tiles", ceil(col("copies") / rows_per_salt).cast("int")
    )
    replicated = with_tile_counts.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted = _assign_tiles(
        df, with_tile_counts.select(join_key, "tiles"), [join_key], hash_column
    )
    return salted.join(replicated, [join_key, "tile"], "left").drop("tiles", "tile")


def _assign_tiles(
    df: DataFrame,
    tile_counts: DataFrame,
    group_columns: Sequence[str],
    hash_column: str,
) -> DataFrame:
    large_groups = lookup_side(tile_counts.filter(col("tiles") > 1), "crowded-groups")
    with_tile_counts = df.join(large_groups, list(group_columns), "left").fillna(
        {"tiles": 1}
    )
    return with_tile_counts.withColumn(
        "tile", pmod(xxhash64(hash_column, *group_columns), col("tiles")).cast("int")
    )
