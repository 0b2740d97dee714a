"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library.

Two neighbouring bytes that never stand side by side inside any token of the vocabulary can never be
merged, so a token boundary between them is certain. Texts are cut at these forced boundaries, and where
the tokenizer's own split pattern cuts. The fragments are independent: each distinct one in a batch is
encoded once, all in step, and the results are concatenated.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from jobloom.llm import characters
from jobloom.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    apply_text_udf,
    utf8_bytes,
)
from jobloom.llm.frames import with_struct_fields
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The split pattern cuts between these classes of characters, and after an apostrophe with these endings.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Longer fragments are rare, and are merged one at a time with a heap.
_MAX_VECTORIZED_BYTES = 40
_CHUNK_BYTES = 2 << 20
_ID_MASK = 0xFFFFFFFF
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer as arrays that travel with the tasks.

    `spellings` has each id's bytes, and then an empty one for unknown ids. `forces_cut` is indexed by two
    neighbouring bytes, and `classes` by code point.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: _MergeTable
    added: dict[bytes, int]
    forces_cut: np.ndarray
    classes: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE `tokenizer.json`. Only the submitting machine needs the file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    ids = spec["model"]["vocab"]
    added = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
    # The file writes each byte as a printable character: itself if it is one, else the next from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    as_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100)) | dict(
        zip(printable, printable)
    )
    byte_ids = np.array(
        [ids[chr(written)] for written in sorted(as_byte, key=as_byte.get)], np.int32
    )
    spelt = {
        number: token.translate(as_byte).encode("latin-1", "replace")
        for token, number in ids.items()
    }
    spelt |= {number: content for content, number in added.items()}
    spellings = pa.array(
        [spelt.get(number, b"") for number in range(max(spelt) + 2)], pa.large_binary()
    )

    data, offsets = utf8_bytes(spellings)
    forces_cut = np.ones(1 << 16, bool)
    forces_cut[_byte_pairs(data)[~np.isin(np.arange(1, len(data)), offsets)]] = False

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = _MergeTable(
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(
            -1, 3
        )
    )
    classes = np.select(
        [characters.letters(), characters.numbers()], [_LETTER, _NUMBER], _OTHER
    ).astype(np.uint8)
    classes[characters.WHITE_SPACE] = _SPACE
    return Vocabulary(spellings, byte_ids, merges, added, forces_cut, classes)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """A text's token ids. Nothing is added, but an added token that the text spells out gets its own id.

    A null or empty text has no ids. Texts of any length are encoded whole. Of equal pairs, the leftmost
    is merged first.
    """
    return apply_text_udf(
        lambda texts: (_encode(texts, vocabulary),),
        "ids array<int>",
        text,
        piece_bytes=_CHUNK_BYTES,
    )["ids"]


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text that token ids spell. Null and unknown ids spell nothing; broken UTF-8 becomes U+FFFD."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in bounded_slices(batch.value_lengths().to_numpy(), _CHUNK_BYTES):
                yield _decode(batch[part], vocabulary)

    return arrow_udf(run, "string")(coalesce(ids, array()))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `ids` from `encode` and `decoded` from `decode` of those, in one pass.

    Each row is treated on its own, so repeated rows get equal results. No rows give no rows. Input
    columns with the added names are replaced.
    """

    def both(texts: pa.Array) -> Sequence:
        ids = _encode(texts, vocabulary)
        return ids, _decode(ids, vocabulary)

    return with_struct_fields(
        docs,
        apply_text_udf(
            both, "ids array<int>, decoded string", text, piece_bytes=_CHUNK_BYTES
        ),
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    extras = [
        spec["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    extras += [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    extras += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if "merges" not in model or splitter.get("type") != "ByteLevel" or any(extras):
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normalisation is supported"
        )


class _MergeTable:
    """A hash table from pairs of ids to ranks. `results[rank]` is the merged id; no merge has rank `none`."""

    def __init__(self, merges: np.ndarray):
        self.results = merges[:, 2]
        self.none = len(merges)
        self._keys = np.append(merges[:, 0] << 32 | merges[:, 1], -1)
        self._bits = len(merges).bit_length() + 3
        # Linear probing: in the order of their home slots, each key takes its own or the next free one.
        order = np.argsort(self._homes(self._keys[:-1]), kind="stable")
        slots = np.maximum.accumulate(
            self._homes(self._keys[order]) - np.arange(self.none)
        ) + np.arange(self.none)
        self._table = np.full(
            max(1 << self._bits, slots.max(initial=0) + 2),
            self.none,
            np.min_scalar_type(self.none),
        )
        self._table[slots] = order

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - self._bits).view(np.int64)

    def rank(self, left: int, right: int) -> int:
        key = left << 32 | right
        slot = key * _GOLDEN_RATIO % 2**64 >> 64 - self._bits
        while (rank := self._table.item(slot)) != self.none and self._keys.item(
            rank
        ) != key:
            slot += 1
        return rank

    def symbols(self, ids: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Each id, with the rank of its merge with the following id in the upper 32 bits."""
        keys = ids << 32 | following
        slots = self._homes(keys)
        ranks = self._table[slots].astype(np.int64)
        searching = np.flatnonzero((ranks != self.none) & (self._keys[ranks] != keys))
        while len(searching):
            slots[searching] += 1
            ranks[searching] = found = self._table[slots[searching]]
            searching = searching[
                (found != self.none) & (self._keys[found] != keys[searching])
            ]
        return ranks << 32 | ids


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    added = _added_token_spans(data.tobytes(), offsets, vocabulary)
    walls = np.zeros(len(data) + 1, bool)
    walls[offsets] = walls[added] = True
    cuts = _pretokenize_boundaries(data, walls, vocabulary.classes)
    cuts[1:-1] |= vocabulary.forces_cut[_byte_pairs(data)]
    for start, stop in added:
        cuts[start + 1 : stop] = False
    bounds = np.flatnonzero(cuts)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    fragments = pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    )
    encoded = _encode_fragments(fragments.dictionary, vocabulary).take(
        fragments.indices
    )
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(bounds, offsets)), encoded.values
    )


def _added_token_spans(
    data: bytes, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    present = sorted(
        (content for content in vocabulary.added if content in data),
        key=len,
        reverse=True,
    )
    pattern = re.compile(b"|".join(map(re.escape, present)))
    texts = pairwise(offsets) if present else ()
    return np.array(
        [found.span() for text in texts for found in pattern.finditer(data, *text)],
        np.intp,
    ).reshape(-1, 2)


def _pretokenize_boundaries(
    data: np.ndarray, walls: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Where the byte-level split pattern cuts the stretches between walls; one flag per gap between bytes."""
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    wide = np.flatnonzero(data >= 0x80)
    wide_points = np.frombuffer(
        data[wide].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[wide] = table[wide_points][np.cumsum(data[wide] >= 0xC0) - 1]

    changes = (classes[1:] != classes[:-1]) & ~walls[1:-1]
    # The last white space before a visible character leaves its run. A plain space joins what follows.
    last_white = changes & (classes[:-1] == _SPACE)
    joining = last_white & (data[:-1] == ord(" "))
    cuts = walls.copy()
    cuts[1:-1] |= changes ^ joining
    cuts[:-2] |= joining
    alone = np.flatnonzero(last_white ^ joining)
    for _ in range(3):
        alone -= data[alone] & 0xC0 == 0x80
    cuts[alone] = True

    apostrophes = np.flatnonzero((data == ord("'")) & cuts[:-1])
    for ending in _CONTRACTIONS:
        at = apostrophes
        for distance, byte in enumerate(ending, 1):
            at = at[~walls[at + distance]]
            at = at[data[at + distance] == byte]
        cuts[at + 1], cuts[at + 1 + len(ending)] = False, True
    return cuts


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The ids of each fragment.

    A merge shortens a fragment by one symbol, so fragments of one length are rows of a matrix that
    loses a column per step, joined by the fragments of the next shorter length and left by finished ones.
    """
    data, offsets = utf8_bytes(fragments)
    ids = vocabulary.byte_ids[data].astype(np.int64)
    lengths = np.diff(offsets)
    merges = vocabulary.merges
    added = pc.index_in(fragments, pa.array(list(vocabulary.added), fragments.type))
    whole = np.flatnonzero(added.is_valid())
    ids[offsets[whole]], lengths[whole] = (
        np.array(list(vocabulary.added.values()), np.int64)[added.drop_null()],
        1,
    )
    following = np.roll(ids, -1)
    following[offsets[:-1] + lengths - 1] = _ID_MASK
    symbols = merges.symbols(ids, following)

    long = np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES)
    results = [
        _merge_by_heap(symbols[offsets[each] : offsets[each + 1]], merges)
        for each in long
    ]
    finished = [long]
    sizes = [np.array([len(result) for result in results], np.int64)]
    owners = long[:0]
    rows = np.zeros((0, _MAX_VECTORIZED_BYTES), np.int64)
    for width in range(_MAX_VECTORIZED_BYTES, 0, -1):
        joining = np.flatnonzero(lengths == width)
        owners = np.append(owners, joining)
        rows = np.vstack([rows, symbols[offsets[joining, None] + np.arange(width)]])
        places = np.arange(len(rows)) * width + rows.argmin(1)
        done = rows.ravel()[places] >> 32 == merges.none
        finished.append(owners[done])
        sizes.append(np.full(len(finished[-1]), width))
        results.append(rows[done].ravel() & _ID_MASK)
        owners = owners[~done]
        rows = _merge_once(rows, ~done, places[~done], merges)
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(sizes)),
        np.concatenate(results).astype(np.int32),
    )
    positions = np.empty(len(lists), np.intp)
    positions[np.concatenate(finished)] = np.arange(len(lists))
    return lists.take(positions)


def _merge_once(
    rows: np.ndarray, active: np.ndarray, places: np.ndarray, merges: _MergeTable
) -> np.ndarray:
    """The active rows after merging the symbol at each flat place with the next."""
    width, flat = rows.shape[1], rows.ravel()
    merged = merges.results[flat[places] >> 32]
    columns = places % width
    after = np.where(
        columns + 2 < width, flat.take(places + 2, mode="clip") & _ID_MASK, _ID_MASK
    )
    before = places[columns > 0] - 1
    flat[places] = merges.symbols(merged, after)
    flat[before] = merges.symbols(flat[before] & _ID_MASK, merged[columns > 0])
    kept = np.repeat(active, width)
    kept[places + 1] = False
    return flat[kept].reshape(len(places), width - 1)


def _merge_by_heap(symbols: np.ndarray, merges: _MergeTable) -> np.ndarray:
    """Merge one fragment in n log n steps, always the leftmost pair of the lowest rank."""
    ids = [*(symbols & _ID_MASK).tolist(), _ID_MASK]
    ranks = [*(symbols >> 32).tolist(), merges.none]
    before = list(range(-1, len(symbols)))
    after = list(range(1, len(symbols) + 1))
    heap = sorted((rank, at) for at, rank in enumerate(ranks) if rank != merges.none)
    while heap:
        rank, at = heapq.heappop(heap)
        if ranks[at] != rank:
            continue
        absorbed = after[at]
        ids[at], ids[absorbed], ranks[absorbed] = (
            merges.results.item(rank),
            _ID_MASK,
            merges.none,
        )
        after[at], before[after[absorbed]] = after[absorbed], at
        for left in (before[at], at) if before[at] >= 0 else (at,):
            ranks[left] = merges.rank(ids[left], ids[after[left]])
            if ranks[left] != merges.none:
                heapq.heappush(heap, (ranks[left], left))
    return np.array([each for each in ids if each != _ID_MASK], np.int64)


def _decode(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    unknown = len(vocabulary.spellings) - 1
    ids = lists.flatten().fill_null(-1).to_numpy()
    data, offsets = utf8_bytes(
        vocabulary.spellings.take(np.where(ids < 0, unknown, np.minimum(ids, unknown)))
    )
    bounds = offsets[lengths_to_offsets(lists.value_lengths().to_numpy())]
    return pa.array(
        [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(bounds.tolist())
        ],
        pa.string(),
    )
