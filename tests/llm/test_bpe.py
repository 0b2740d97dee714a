import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from jobloom.llm import bpe
from jobloom.llm.queries import default_vocabulary, token_digests
from jobloom.session import create_literal_df
from tests.helpers import collect_dicts, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"' ' 's t re ve m ll d S the aa ing 1 23 ½ . ! - é ß 漢 😀 \u0301 <| |> endoftext <|endoftext|>".split(),
    *"    \n\t\r\x1c\x85\xa0\u3000",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encode_matches_reference_tokenizer_on_edge_cases(spark, library, vocabulary):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(6_000)
    ]
    texts += [
        "".join(
            chr(
                rng.choice(
                    [32, 97, rng.randrange(0xD800), rng.randrange(0xE000, 0x33000)]
                )
            )
            for _ in range(60)
        )
        for _ in range(300)
    ]
    texts += [
        fragment * repeats
        for fragment in ("a", "-", "ab", " ", "\n", "0", "é", "the")
        for repeats in (2, 3, 13, 39, 40, 41, 257)
    ]
    texts += ["<|endof", "text|>"]
    actual = collect_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", bpe.encode("text", vocabulary).alias("ids")
        ),
        "ids",
    )
    for doc_id, expected in enumerate(
        library.encode_batch(texts, add_special_tokens=False)
    ):
        assert actual[doc_id] == expected.ids, repr(texts[doc_id])


def test_token_digests_match_reference_tokenizer_and_round_trip(
    spark, sample_dir, tmp_path, library
):
    texts = [
        *read_sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        random_text(0, 150_000),
        "a" * 50_000,
    ]
    actual = collect_by_id(token_digests(spark, write_corpus(tmp_path, texts)))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
        ]


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(
    spark, library, vocabulary
):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 256, 50_300])) for _ in range(n % 9)]
        for n in range(500)
    ]
    id_lists.append([50_256])
    df = create_literal_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "id long, ids array<int>",
    )
    actual = collect_by_id(
        df.select("id", bpe.decode("ids", vocabulary).alias("text")), "text"
    )
    assert actual == dict(
        enumerate([*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"])
    )


def test_splits_are_forced_only_at_byte_pairs_absent_from_vocabulary(vocabulary):
    byte_pairs = {
        token[i : i + 2]
        for token in vocabulary.spellings.to_pylist()
        for i in range(len(token) - 1)
    }
    assert {
        pair.to_bytes(2, "big")
        for pair in range(1 << 16)
        if not vocabulary.forces_cut[pair]
    } == byte_pairs
    assert b"th" in byte_pairs and b"qZ" not in byte_pairs


def test_column_name_collisions_empty_input_and_unsupported_tokenizer(
    spark, vocabulary
):
    docs_df = make_documents_df(spark, ["Hello world"]).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    assert values(bpe.encode_and_decode(docs_df, vocabulary), "ids", "decoded") == [
        ([15496, 995], "Hello world")
    ]
    assert (
        collect_dicts(bpe.encode_and_decode(make_documents_df(spark, []), vocabulary))
        == []
    )
    with pytest.raises(ValueError):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
