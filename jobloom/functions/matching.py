"""Compile rule lists into native column expressions that match against lowercased text.

Running dozens of `\\b...` patterns over every description is the most expensive cleaning step, so each
pattern is guarded by a cheap prefilter. These optimizations do not change the results:

* a pattern anchored at the start of a word runs only if its prefix is among the text's words, which are
  tokenized once; a single whole-word pattern needs only the lookup;
* any other pattern runs only if the text contains its longest literal substring;
* a leading word boundary is rewritten as a lookbehind after the literal prefix, which lets the regex
  engine scan for that prefix directly.

Patterns with groups run unmodified. The expressions are generated as SQL strings, because building
hundreds of columns through individual API calls takes longer than processing a small batch.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobloom.rules import Rule

# Use Unicode word boundaries and whitespace; '.' matches any character except a line feed.
REGEX_FLAGS = "(?Ud)"

# Matches a pattern with no groups, alternation or escapes that take arguments.
_SIMPLE_BRANCH_RE = re.compile(
    r"(?:\\[bBdDsSwW\W]|\[\^?[^\[\]\\^][^\[\]\\]*\]|[^\\\[\]()|])+"
)
_NON_LITERAL_RE = re.compile(r"\\.|\[.*?\]|\{.*?\}|.(?=[?*{])|[^a-z0-9 ]", re.DOTALL)
_WORD_PREFIX_RE = re.compile(
    r"\\b(?P<letters>[a-z0-9]+)(?![?*+{])(?P<word_end>(?:\\b|\\s\+|\\\+)(?![?*{]))?"
)

_NULL_LABEL_SQL = "CAST(NULL AS STRING)"


def _split_alternatives(regex: str) -> list[str]:
    """Split a pattern into its alternatives if they are all simple; otherwise keep it as a single branch."""
    branches = _SIMPLE_BRANCH_RE.findall(regex)
    return branches if branches and "|".join(branches) == regex else [regex]


def _match_word_prefix(branch: str) -> re.Match | None:
    """Match a simple branch's literal word prefix (`letters`) and any `word_end` that must follow it."""
    return _SIMPLE_BRANCH_RE.fullmatch(branch) and _WORD_PREFIX_RE.match(branch)


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def _sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`, evaluating it once even under filter pushdown."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _rlike_sql(branch: str) -> str:
    if prefix := _match_word_prefix(branch):
        branch = rf"{prefix['letters']}(?<=\b{prefix['letters']}){branch[prefix.end('letters') :]}"
    return f"text RLIKE {_sql_string_literal(REGEX_FLAGS + branch)}"


def _prefiltered_rlike_sql(branch: str) -> str:
    longest_literal = (
        max(_NON_LITERAL_RE.split(branch), key=len)
        if _SIMPLE_BRANCH_RE.fullmatch(branch)
        else ""
    )
    contains_sql = f"contains(text, {_sql_string_literal(longest_literal)})"
    return (
        contains_sql
        if longest_literal == branch
        else f"{contains_sql} AND {_rlike_sql(branch)}"
    )


class _WordPrefilter:
    """Builds SQL predicates that prefilter on `words`, the text's tokens that match some pattern's word prefix.

    If a pattern specifies only a word stem, such as 'statistic', matching tokens are truncated to that stem.
    """

    def __init__(self, branches: Iterable[str]):
        prefixes = list(filter(None, map(_match_word_prefix, branches)))
        self.stems = sorted(
            {prefix["letters"] for prefix in prefixes if not prefix["word_end"]}
        )
        in_list = (
            ", ".join(
                sorted(
                    {
                        _sql_string_literal(self._stemmed(prefix["letters"]))
                        for prefix in prefixes
                    }
                )
            )
            or "''"
        )
        token_regex = _sql_string_literal(
            "(?U)(" + "|".join([*self.stems, r"\w+"]) + r")\w*\W*"
        )
        self.words = f"filter(regexp_extract_all(text, {token_regex}, 1), word -> word IN ({in_list}))"

    def test(self, branch: str) -> str:
        prefix = _match_word_prefix(branch)
        if not prefix:
            return _prefiltered_rlike_sql(branch)
        word = self._stemmed(prefix["letters"])
        lookup_sql = f"array_contains(words, {_sql_string_literal(word)})"
        is_exact_lookup = branch == rf"\b{word}\b" and word not in self.stems
        return (
            lookup_sql if is_exact_lookup else f"{lookup_sql} AND {_rlike_sql(branch)}"
        )

    def _stemmed(self, word: str) -> str:
        return next(filter(word.startswith, self.stems), word)


def all_matching_labels(column: str, rules: Sequence[Rule]) -> Column:
    """Return the sorted, distinct labels of all rules matching the named column; an empty array for null input."""
    branches = defaultdict(list)
    for rule in sorted(rules):
        branches[rule.label] += _split_alternatives(rule.regex)
    prefilter = _WordPrefilter(chain.from_iterable(branches.values()))
    label_exprs = [
        f"if({' OR '.join(map(prefilter.test, branches[label]))}, {_sql_string_literal(label)}, NULL)"
        for label in branches
    ]
    labels_sql = f"filter(array({', '.join([*label_exprs, _NULL_LABEL_SQL])}), label -> label IS NOT NULL)"
    return expr(
        _sql_let(
            "text", f"lower(`{column}`)", _sql_let("words", prefilter.words, labels_sql)
        )
    )


def first_matching_label(column: str, rules: Sequence[Rule]) -> Column:
    """Return the label of the first rule matching the named column, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {_prefiltered_rlike_sql(branch)} THEN {_sql_string_literal(rule.label)}"
        for rule in rules
        for branch in _split_alternatives(rule.regex)
    )
    return expr(
        _sql_let("text", f"lower(`{column}`)", f"CASE {when_clauses} END")
        if rules
        else _NULL_LABEL_SQL
    )
