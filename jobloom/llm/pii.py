"""Detection of personally identifiable information (PII).

Regex patterns match well-formed email addresses, IPv4 addresses, card numbers and international phone
numbers. A conditional random field (CRF) over word shapes covers what they cannot express: obfuscated
addresses, national phone numbers, names in introductions, street addresses, birth dates and ID numbers.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from jobloom.llm.crf import CrfTagger, train_tagger
from jobloom.llm.findings import SpanPattern, find_spans
from jobloom.llm.frames import with_struct_fields
from jobloom.llm.starter_labels import generate_pii_examples
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _extract_digits(found: re.Match) -> str:
    return re.sub("[^0-9]", "", found[0])


def _is_valid_ipv4(found: re.Match) -> bool:
    octets = (part.lstrip("0") or "0" for part in found[0].split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(found: re.Match) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PATTERNS = (
    SpanPattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        dead_end=r"[A-Za-z0-9._%+-]+",
    ),
    SpanPattern(
        "ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_valid_ipv4, dead_end="[0-9]+"
    ),
    SpanPattern("card", r"[0-9](?:[ -]?[0-9])+", _is_valid_card_number),
    SpanPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
)


def find_personal_data(
    docs: DataFrame, tagger: CrfTagger | None = None, text: str = "text"
) -> DataFrame:
    """Add a `spans` column with the `kind, start, end` (in code points) and `by_pattern` flag of each PII match.

    `tagger` is a model from `crf.train_tagger`; by default, one is trained on the starter examples.
    Use `findings.redact_spans` to redact the spans from the text.

    A null or empty text has no spans. Each row is scanned independently and in full, so duplicate rows
    get identical spans. Spans with the same start offset follow the order of `PATTERNS`. Empty input
    returns an empty DataFrame. An existing `spans` column is overwritten.
    """
    tagger = tagger or train_tagger(generate_pii_examples(docs.sparkSession))
    return with_struct_fields(docs, find_spans(text, PATTERNS, tagger))
