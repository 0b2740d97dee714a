from collections import Counter

from jobloom.llm.frames import skew_aware_left_join, with_tiles
from jobloom.session import create_literal_df
from tests.helpers import values


def test_with_tiles_splits_only_hot_keys(spark):
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    tile_sizes = Counter(values(with_tiles(df, ["key"], "id", 100), "key", "tile"))
    assert tile_sizes.total() == 3_000 and max(tile_sizes.values()) < 150
    assert {key for key, tile in tile_sizes if tile} == {-1}


def test_skew_aware_left_join_returns_each_row_once(spark):
    left_df = create_literal_df(
        spark,
        [(n, "hot") for n in range(50)] + [(50, "rare"), (51, "unknown")],
        "id long, key string",
    )
    key_counts_df = create_literal_df(
        spark, [("hot", 50), ("rare", 1)], "key string, copies long"
    )
    joined_df = skew_aware_left_join(
        left_df, key_counts_df, "key", "id", rows_per_salt=7
    )
    assert sorted(values(joined_df, "id", "copies")) == [
        *((n, 50) for n in range(50)),
        (50, 1),
        (51, None),
    ]
