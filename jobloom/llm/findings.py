"""Detect text spans with regex patterns and a trained tagger, and filter, format or redact them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, transform

from jobloom.llm.batches import apply_text_udf
from jobloom.llm.crf import CrfTagger
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SpanPattern:
    """A rule that reports the leftmost non-overlapping matches of `regex` that pass `accepts` as spans of `kind`.

    `dead_end` matches text that is safe to skip: if no match starts at its first character, none can
    start inside it. Skipping that text keeps the search linear.
    """

    kind: str
    regex: str
    accepts: Callable[[re.Match], bool] = bool
    dead_end: str = "(?!)"

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield `(row, start, end)` for every span. Arrow's regex engine prefilters to the few texts that match."""
        scanner = re.compile(f"(?P<match>{self.regex})|{self.dead_end}", re.ASCII)
        for row in np.flatnonzero(pc.match_substring_regex(texts, self.regex)).tolist():
            for match in scanner.finditer(texts[row].as_py()):
                if match.lastgroup and self.accepts(match):
                    yield row, *match.span()


def find_spans(
    text: Column | str,
    patterns: Sequence[SpanPattern],
    tagger: CrfTagger,
    *file_kind: Column,
) -> Column:
    """Return a struct whose `spans` array holds `kind, start, end` (in code points) and `by_pattern`.

    The array contains all pattern spans, plus the tagger spans not contained in any of them. It is sorted
    by start, then by kind in pattern order, then by end.
    """
    kind_ranks = {
        kind: rank
        for rank, kind in enumerate(
            dict.fromkeys([*(pattern.kind for pattern in patterns), *tagger.kinds])
        )
    }

    def find_in_batch(texts: pa.Array, *file_kinds: pa.Array) -> Sequence:
        matched = [[] for _ in range(len(texts))]
        for pattern in patterns:
            for row, start, end in pattern.search(texts):
                matched[row].append((pattern.kind, start, end, True))
        tagged = tagger.spans(texts, *(kinds.to_numpy() for kinds in file_kinds))
        merged = (
            (
                regex_spans + _filter_uncovered_spans(tagger_spans, regex_spans)
                if tagger_spans
                else regex_spans
            )
            for regex_spans, tagger_spans in zip(matched, tagged)
        )
        return (
            [
                sorted(spans, key=lambda span: (span[1], kind_ranks[span[0]], span[2]))
                for spans in merged
            ],
        )

    return apply_text_udf(
        find_in_batch,
        "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>",
        text,
        *file_kind,
    )


def _filter_uncovered_spans(
    tagger_spans: list[tuple], regex_spans: list[tuple]
) -> list[tuple]:
    intervals = sorted(span[1:3] for span in regex_spans)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return [
        (kind, start, end, False)
        for kind, start, end in tagger_spans
        if max_ends[bisect_right(starts, start)] < end
    ]


def pattern_spans(spans: Column | str, kind: str | None = None) -> Column:
    """Return the spans found by patterns, optionally restricted to one `kind`."""
    return F.filter(
        spans,
        lambda span: (
            span["by_pattern"]
            if kind is None
            else span["by_pattern"] & (span["kind"] == kind)
        ),
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def redact_spans(text: Column | str, spans: Column | str = "spans") -> Column:
    """Replace each span in the text with `[KIND]`. Overlapping spans are merged and take the first one's kind."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> Sequence:
        results = []
        for value, row_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            parts, cursor = [], 0
            for span in row_spans or ():
                if span["start"] >= cursor:
                    parts += [
                        value[cursor : span["start"]],
                        f"[{span['kind'].upper()}]",
                    ]
                cursor = max(cursor, span["end"])
            results.append("".join([*parts, value[cursor:]]))
        return (results,)

    return apply_text_udf(
        redact_batch,
        "text string",
        text,
        col(spans) if isinstance(spans, str) else spans,
    )["text"]
