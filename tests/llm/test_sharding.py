import random
import zlib
from collections import Counter, defaultdict

import pytest

from jobloom.llm.queries import document_shards
from jobloom.llm.sharding import assign_shards, write_shards
from jobloom.session import create_literal_df
from tests.helpers import get_physical_plan, collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_texts, write_corpus

SCHEMA = "doc_id long, url string, bytes long"


def shard_sizes(rows, size_col):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += max(row[size_col] or 1, 1)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_balances_shards_and_colocates_duplicates(spark, sample_dir, tmp_path):
    texts = read_sample_texts(sample_dir) + EDGE_CASE_TEXTS
    result = document_shards(spark, write_corpus(tmp_path, texts))
    rows = sorted(collect_dicts(result), key=lambda row: row["doc_id"])
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    sizes = shard_sizes(rows, "size")
    assert set(sizes) == set(range(8))
    assert all(
        abs(size - sizes.total() / 8) <= max(map(len, encoded_texts))
        for size in sizes.values()
    )
    assert len({(text, row["shard"]) for text, row in zip(texts, rows)}) == len(
        set(texts)
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_splits_hot_keys_and_shards_by_range_regardless_of_input_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            ["hot", None, f"{rng.random()}"][n % 3],
            1 if n % 3 == 1 else rng.randint(1, 200),
        )
        for n in range(9_000)
    ]
    df = create_literal_df(spark, rows, SCHEMA)
    sharded_rows, repartitioned_rows = (
        sorted(
            collect_dicts(assign_shards(input_df, 5, "url", "bytes")),
            key=lambda row: (row["shard"], row["slot"]),
        )
        for input_df in (df, df.repartition(3))
    )
    assert sharded_rows == repartitioned_rows
    assert [row["doc_id"] for row in sharded_rows] == [
        n for n, _, _ in sorted(rows, key=lambda row: (row[1] or "", row[0]))
    ]
    sizes = shard_sizes(sharded_rows, "bytes")
    assert list(sizes.values()) == pytest.approx([sizes.total() / 5] * 5, rel=0.02)


def test_writes_shards_with_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [(None, None, None), (1, "giant", 10**9), (2, "", -4)] + [
        (3, "repeated", 10**8)
    ] * 30
    df = create_literal_df(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS shard", "7 AS _range", "8 AS _point", "9 AS size"
    )
    write_shards(assign_shards(df, 4, "url", "bytes"), str(tmp_path / "shards"))
    written_rows = collect_dicts(spark.read.parquet(str(tmp_path / "shards")))
    assert len(written_rows) == 33 and set(shard_sizes(written_rows, "bytes")) <= set(
        range(4)
    )
    assert {(row["_range"], row["_point"], row["size"]) for row in written_rows} == {
        (7, 8, 9)
    }
    assert len({row["shard"] for row in written_rows if row["url"] == "repeated"}) == 1


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert (
        assign_shards(create_literal_df(spark, [], SCHEMA), 8, "url", "bytes")
        .select("shard", "slot")
        .count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(create_literal_df(spark, [], SCHEMA), 0, "url", "bytes")
