"""Text normalization functions. Whitespace follows the Unicode definition, including tabs and no-break spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    contains,
    ilike,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    trim,
    when,
)

_CASED_CHAR_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# A Unicode noncharacter, which is reserved for internal use, followed by a space.
_WORD_BREAK = "\uffff "


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return rlike(or_empty(text), lit(r"(?U)\S"))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to one space and trim the ends; null becomes ''."""
    # Fast path: most values are already normalized ASCII, and checking is far cheaper than replacing.
    is_normalized = rlike(text, lit(r"^[ -~]*+\z")) & ~contains(text, lit("  "))
    return trim(
        when(is_normalized, or_empty(text)).otherwise(
            regexp_replace(or_empty(text), r"(?U)\s+", " ")
        )
    )


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters: 'sr. AI/ML eng-ii' becomes 'Sr. Ai/Ml Eng-Ii'.

    `initcap` starts a word only after a space, so the other runs get one for the duration.
    """
    with_breaks = regexp_replace(
        text, f"[^ {_CASED_CHAR_CLASS}](?=[{_CASED_CHAR_CLASS}])", f"$0{_WORD_BREAK}"
    )
    return replace(initcap(with_breaks), lit(_WORD_BREAK))


def normalize_title(title: Column | str) -> Column:
    """Normalize a cleaned title for comparison: lowercase it and keep only a-z, 0-9, space and '/'."""
    return trim(regexp_replace(lower(title), "[^a-z0-9 /]+", ""))


def tokenize_words(text: Column | str) -> Column:
    """Split the lowercased text into tokens of a-z and 0-9; null yields an empty array."""
    return regexp_extract_all(lower(or_empty(text)), lit("[a-z0-9]+"), 0)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Test for a case-insensitive substring match. '%' and '_' in the keyword act as SQL LIKE wildcards."""
    return ilike(text, lit("%" + keyword.replace("\\", "\\\\") + "%"))


def join_with_commas(names: Column | str) -> Column:
    """Join an array of names into a comma-separated string."""
    return array_join(names, ", ")
