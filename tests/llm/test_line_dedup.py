import numpy as np
import pytest

from jobloom.llm.line_dedup import build_line_index, dedup_lines, drop_indexed_lines
from jobloom.llm.perfect_hash import PerfectHash
from jobloom.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows, get_physical_plan, collect_dicts, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    random_text,
    read_sample_texts,
    write_corpus,
)

FOOTER = "Subscribe to our newsletter for more stories"


@pytest.mark.parametrize("count", [0, 1, 2, 63, 20_000])
def test_perfect_hash_is_a_compact_bijection(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes * 8 <= 3.6 * count + 512
    assert (perfect_hash.slots(keys + np.uint64(1)) < count).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    boundary_texts = (
        ["é" * 40 + "\n" + "😀" * 39] * 5 + ["x" * 40] * 4 + ["É" * 40, " " + FOOTER]
    )
    footer_variants = [
        FOOTER,
        f"a\n\t{FOOTER.upper()} \r\n{FOOTER}\n",
        f"{FOOTER}\x0b",
        f"\n{FOOTER}",
        f"{FOOTER}\n{FOOTER}",
    ]
    long_text = "\n".join(
        FOOTER if i % 7 == 0 else random_text(i, 12) for i in range(20_000)
    )
    data_dir = write_corpus(
        tmp_path,
        [
            *read_sample_texts(sample_dir),
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            long_text,
            *footer_variants,
        ],
    )
    assert_same_rows(
        deduplicated_lines(spark, data_dir),
        run_reference_sql("deduplicated_lines", data_dir, "documents"),
    )


def test_sharded_lookup_matches_broadcast_lookup(spark):
    texts = [
        "\n".join(
            [
                FOOTER,
                random_text(n % 20, 12),
                random_text(100 + n % 60, 12),
                random_text(1000 + n, 12),
            ]
        )
        for n in range(200)
    ]
    docs = make_documents_df(
        spark,
        [*texts, *EDGE_CASE_TEXTS, (None, texts[0]), (3, texts[3]), (3, texts[4])],
    )
    docs = docs.selectExpr("*", "1 AS _document", "2 AS _losses")
    index = build_line_index(docs, min_docs=2, lines_per_shard=3)
    assert (index.lines, index.shards) == (1 + 20 + 60 + 3, 28)
    broadcast_result = drop_indexed_lines(docs, index)
    assert "Join" not in get_physical_plan(
        broadcast_result
    ) and "Exchange" not in get_physical_plan(broadcast_result)
    assert sum(values(broadcast_result, "n_dropped")) == (203 - 1) + (203 - 20) + 3 * 4
    assert_same_rows(
        drop_indexed_lines(docs, index, broadcast_lines=0, probes_per_group=50),
        broadcast_result,
    )
    with pytest.raises(ValueError):
        drop_indexed_lines(docs, index, min_docs=1)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = make_documents_df(
        spark,
        [(None, FOOTER), (1, FOOTER), (1, FOOTER), (2, FOOTER), (2, FOOTER), (3, None)],
    )
    result = dedup_lines(docs.selectExpr("*", "'old' AS n_lines", "5 AS _result"))
    actual = values(
        result.orderBy("doc_id"),
        "doc_id",
        "kept_text",
        "n_lines",
        "n_dropped",
        "_result",
    )
    assert actual == [
        (None, "", 1, 1, 5),
        *[(1, "", 1, 1, 5)] * 2,
        *[(2, FOOTER, 1, 0, 5)] * 2,
        (3, "", 1, 0, 5),
    ]


def test_handles_empty_input(spark):
    assert collect_dicts(dedup_lines(make_documents_df(spark, []))) == []
