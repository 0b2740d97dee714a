"""Template-based detection of license notices.

A template is the text of a notice with markup in the style of the SPDX license list:

    <<beginOptional>> ... <<endOptional>>    optional text; regions may be nested
    <<var;match="licence|license">>          one of the listed alternatives
    <<var;words=8>>                          a wildcard of up to eight words, such as a copyright holder's name

Each template is compiled into a word-level NFA that accepts a passage only if all required text
matches exactly. A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased,
so punctuation, line breaks and comment markers are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from jobloom.llm.batches import apply_text_udf, utf8_values
from jobloom.llm.frames import with_struct_fields
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Phrases that identify a license regardless of context, mapped to their labels.
KEY_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_DEFAULT_WILDCARD_WORDS = 20
_ANY_WORD = b""
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, "
    "notices array<struct<label: string, first_word: long, end_word: long, completeness: double, key_phrase: boolean>>"
)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class LicenseTemplate:
    """A template compiled to a position automaton (Glushkov NFA), with start state 0 and one state per word."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes, list[int]]] = [{}]
        self._most_wording = [0]
        end_states, optional_stack = {0}, []
        for tag, literal in re.findall(r"<<(.*?)>>|((?:(?!<<).)+)", markup, re.DOTALL):
            if literal:
                end_states = self._extend(end_states, _tokenize(literal.encode()))
                self.mandatory.update(
                    () if optional_stack else _tokenize(literal.encode())
                )
            elif tag.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif tag == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif tag.startswith("var"):
                end_states = self._replaceable(end_states, tag)
            else:
                raise ValueError(f"unexpected <<{tag}>> in the template of {label}")
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"the template of {label} must close its optional regions and have mandatory wording"
            )
        self._accepting = end_states

    def _extend(self, end_states: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            self._most_wording.append(
                max(self._most_wording[state] for state in end_states)
                + (word != _ANY_WORD)
            )
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states

    def _replaceable(self, end_states: set[int], tag: str) -> set[int]:
        if choices := re.search(r'match="(\w[\w .|-]*)"', tag):
            return {
                state
                for choice in choices[1].split("|")
                for state in self._extend(end_states, _tokenize(choice.encode()))
            }
        word_limit = re.search(r"words=(\d+)", tag)
        exit_states = set(end_states)
        for _ in range(int(word_limit[1]) if word_limit else _DEFAULT_WILDCARD_WORDS):
            end_states = self._extend(end_states, [_ANY_WORD])
            exit_states |= end_states
        return exit_states

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, float]]:
        """Yield `(start, end, completeness)` for the leftmost non-overlapping matches in `words`."""
        prev_end = 0
        for start, word in enumerate(words):
            if start >= prev_end and word in self._moves[0]:
                num_matched, end = self._fullest_match(words, start)
                if num_matched:
                    prev_end = end
                    yield start, end, num_matched / max(self._most_wording)

    def _fullest_match(self, words: Sequence[bytes], start: int) -> tuple[int, int]:
        """Simulate the NFA and return `(count, end)` for the accepting path that matches the most literal words."""
        active_states = {0: 0}
        best_count = 0
        end = start
        pos = start
        while active_states and pos < len(words):
            next_states = defaultdict(int)
            for state, num_matched in active_states.items():
                for symbol, increment in ((words[pos], 1), (_ANY_WORD, 0)):
                    for target in self._moves[state].get(symbol, ()):
                        next_states[target] = max(
                            next_states[target], num_matched + increment
                        )
            active_states, pos = next_states, pos + 1
            for state in self._accepting.intersection(active_states):
                if active_states[state] > best_count:
                    best_count, end = active_states[state], pos
        return best_count, end


def standard_templates() -> list[LicenseTemplate]:
    """Load the bundled templates for common open-source and Creative Commons licenses."""
    _, *entries = re.split(
        r"(?m)^== (.+)$",
        Path(__file__).with_name("license_templates.txt").read_text(encoding="utf-8"),
    )
    return [
        LicenseTemplate(label, markup)
        for label, markup in zip(entries[::2], entries[1::2])
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `n_words` and `notices` columns, with one notice per template or key phrase match.

    Each notice has a `label`, zero-based `first_word` and `end_word` offsets, a `key_phrase` flag, and
    `completeness`: the fraction of the template's literal words that matched, including optional ones.
    Notices are sorted by first word, then label. `templates` defaults to `standard_templates()`.

    A null or empty text has no words and no notices. Each row is scanned independently and in full, so
    duplicate rows get identical results. Empty input returns an empty DataFrame. Existing columns with
    the output names are overwritten.
    """
    matchers = [
        (LicenseTemplate(label, phrase), True) for phrase, label in KEY_PHRASES.items()
    ]
    matchers += [
        (template, False)
        for template in (standard_templates() if templates is None else templates)
    ]
    vocabulary = set().union(*(matcher.mandatory for matcher, _ in matchers))

    def scan_batch(texts: pa.Array) -> Sequence:
        results = []
        for words in map(_tokenize, utf8_values(texts)):
            present_words = vocabulary.intersection(words)
            notices = [
                (matcher.label, *match, is_key_phrase)
                for matcher, is_key_phrase in matchers
                if matcher.mandatory <= present_words
                for match in matcher.matches(words)
            ]
            results.append(
                (len(words), sorted(notices, key=lambda notice: (notice[1], notice[0])))
            )
        return list(zip(*results))

    return with_struct_fields(docs, apply_text_udf(scan_batch, _RESULT_SCHEMA, text))
