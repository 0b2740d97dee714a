"""Range-partition records into shards of nearly equal size, each covering a contiguous key range.

The algorithm is based on sample sort. Keys are sampled with probability proportional to record size,
and the sample's quantiles become splitters that divide the key space into many small ranges. Each
range is then measured exactly, and oversized ranges are resampled and split again; a range that
holds a single hot key is split by record id. Consecutive ranges form a shard.

Only DataFrame functions are used. Slots are numbered per range, so no task sorts a whole shard.
The sample, the splitters and the range statistics scale with the number of ranges rather than the
number of records: a few thousand rows by default, and about 300,000 ranges for 100 TB.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from jobloom.llm.frames import unique_column_name
from jobloom.scratch import lookup_side, stage

# Target a quarter of the limit per range, with eight samples each, so sampling error rarely exceeds the limit.
_RANGES_PER_LIMIT = 4
_SAMPLES_PER_RANGE = 8
_SAMPLING_RESOLUTION = 1 << 40
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: str,
    size: str,
    id_column: str = "doc_id",
    tolerance: float = 0.02,
    max_range_size: int = 4 << 30,
) -> DataFrame:
    """Add `shard` (0 to `num_shards - 1`) and `slot`, the gapless index within the shard ordered by key and id.

    Range size is limited to the smaller of `tolerance` times the mean shard size and `max_range_size`, but
    the limit is never below the largest record. No shard differs from the mean by more than that limit.
    Records with equal keys share a shard unless their combined weight exceeds the limit. Each record
    weighs at least the mean record size, which also prevents many tiny records from landing in one task.

    Null keys and ids sort first, and a size that is null or below 1 counts as 1. Rows with the same key
    and id get consecutive slots in one shard. Small inputs may leave shards empty, and empty input returns
    no rows. A record is never split, however large. Input columns named `shard` or `slot` are replaced, and
    all others pass through. The result does not depend on how the input is partitioned.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    # Cast strings to binary: the sort order is the same, and malformed UTF-8 is preserved in splitters.
    string_columns = {name for name, dtype in records.dtypes if dtype == "string"}
    sort_key = _point(
        *(
            col(name).cast("binary") if name in string_columns else col(name)
            for name in (key, id_column)
        )
    )
    points = stage(
        records.select(sort_key.alias("point"), greatest(size, lit(1)).alias("size")),
        "shard-keys",
    )
    row_count, total_size, max_record_size = points.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    if not row_count:
        return records.withColumns({"shard": lit(0), "slot": lit(0).cast("long")})

    limit = max(
        max_record_size, min(tolerance * total_size / num_shards, max_range_size)
    )
    weighted = points.withColumn(
        "weight", greatest("size", lit(math.ceil(total_size / row_count)))
    )
    splitters, ranges = _compute_ranges(weighted, limit)

    point_col, range_col, assignment_col = (
        unique_column_name(records, prefix) for prefix in ("point", "range", "place")
    )
    layout = lookup_side(
        _assign_ranges_to_shards(ranges, num_shards, total_size).toDF(
            range_col, assignment_col
        ),
        "shard-layout",
    )
    bucketed = records.withColumn(point_col, sort_key).withColumn(
        range_col, _range_index(col(point_col), splitters)
    )
    bucketed = bucketed.join(layout, range_col)
    slot = (
        col(assignment_col)["first_slot"]
        + row_number().over(Window.partitionBy(range_col).orderBy(point_col))
        - 1
    )
    return bucketed.withColumns(
        {"shard": col(assignment_col)["shard"], "slot": slot}
    ).drop(point_col, range_col, assignment_col)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard, with each file sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _point(
    key: Column, record_id: Column, beside_key: int = 0, beside_id: int = 0
) -> Column:
    """Build a record's sort key, or a boundary just before (-1) or after (1) its key or the record itself."""
    return struct(
        key.alias("key"),
        lit(beside_key).alias("beside_key"),
        record_id.alias("id"),
        lit(beside_id).alias("beside_id"),
    )


def _compute_ranges(points: DataFrame, limit: float) -> tuple[DataFrame, DataFrame]:
    """Return splitters that keep every splittable range's weight within `limit`, and per-range statistics."""
    splitters = points.select("point").limit(0)
    to_split = points.withColumns({"range": lit(0), "one_key": lit(False)})
    for attempt in itertools.count():
        splitters = stage(
            splitters.union(_sample_splitters(to_split, limit, attempt)).distinct(),
            "splitters",
        )
        bucketed = points.withColumn("range", _range_index(col("point"), splitters))
        range_stats = bucketed.groupBy("range").agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.sum("weight").alias("weight"),
            _all_equal("point.key").alias("one_key"),
            _all_equal("point").alias("one_point"),
        )
        ranges = stage(range_stats, "ranges")
        oversized = ranges.filter((col("weight") > limit) & ~col("one_point")).select(
            "range", "one_key"
        )
        if oversized.isEmpty():
            return splitters, ranges
        to_split = (
            bucketed.join(lookup_side(oversized, "overfull-ranges"), "range")
            .groupBy("range", "one_key", "point")
            .agg(F.sum("weight").alias("weight"))
        )


def _all_equal(column: str) -> Column:
    return F.min(xxhash64(column)) == F.max(xxhash64(column))


def _sample_splitters(points: DataFrame, limit: float, seed: int) -> DataFrame:
    """Return splitters at the quantiles of a size-weighted sample of each range.

    Each quantile produces a splitter on both sides of its key, which isolates a hot key in its own range.
    In a single-key range, the splitters are placed on both sides of the record instead.
    """
    target_weight = limit / _RANGES_PER_LIMIT
    sample_interval = target_weight / _SAMPLES_PER_RANGE
    uniform_hash = (
        pmod(xxhash64(lit(seed), "point"), lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    sample = (
        points.filter(uniform_hash * sample_interval < col("weight"))
        .groupBy("range", "one_key", "point")
        .agg(F.sum(greatest("weight", lit(sample_interval))).alias("weight"))
        .withColumn(
            "reached",
            F.sum("weight").over(Window.partitionBy("range").orderBy("point")),
        )
    )
    weight_before = col("reached") - col("weight")
    weight_after = col("reached")
    quantiles = sample.filter(
        floor(weight_after / target_weight) > floor(weight_before / target_weight)
    )
    key = col("point.key")
    record_id = col("point.id")
    boundaries = [
        when(col("one_key"), _point(key, record_id, beside_id=side)).otherwise(
            _point(key, lit(None), side)
        )
        for side in (-1, 1)
    ]
    return quantiles.select(explode(array(*boundaries)).alias("point"))


def _range_index(point: Column, splitters: DataFrame) -> Column:
    """Count the splitters less than `point`, using binary search over a constant array."""
    collected = splitters.agg(sort_array(collect_list("point")).alias("all"))
    count, splitters_json = collected.select(
        F.size("all"), to_json("all", _MICROSECOND_TIMESTAMP_FORMATS)
    ).first()
    sorted_splitters = from_json(
        lit(splitters_json),
        collected.schema["all"].dataType,
        _MICROSECOND_TIMESTAMP_FORMATS,
    )

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(sorted_splitters, index + stride) < point, index + stride
        ).otherwise(index)

    strides = lit([1 << bit for bit in range(count.bit_length(), -1, -1)])
    # Wrapping in explode() stops later joins from re-evaluating the search in a pushed-down filter.
    return explode(array(aggregate(strides, lit(0), search_step)))


def _assign_ranges_to_shards(
    ranges: DataFrame, num_shards: int, total_size: int
) -> DataFrame:
    """Assign each range to the shard containing its midpoint, and compute the slot of its first record."""
    midpoint = F.sum("size").over(Window.orderBy("range")) - col("size") / 2
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - col(
        "rows"
    )
    assigned = ranges.withColumn(
        "shard", floor(midpoint / total_size * num_shards).cast("int")
    )
    return assigned.select("range", struct("shard", first_slot.alias("first_slot")))
