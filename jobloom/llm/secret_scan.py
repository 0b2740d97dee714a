"""Detection of secrets and credentials.

Regex patterns match assignments to well-known names, cloud access keys and long hexadecimal strings.
A conditional random field (CRF) finds other secrets by BIO-tagging tokens. Its features are the token
shape, the neighbouring words, the file type inferred from the file name, and whether the content looks
like prose, configuration or code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, substring_index, when

from jobloom.llm.crf import CrfTagger, train_tagger
from jobloom.llm.findings import SpanPattern, find_spans
from jobloom.llm.frames import with_struct_fields
from jobloom.llm.starter_labels import generate_secret_examples

SECRET_PATTERNS = (
    SpanPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 12,
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{14,}"),
    SpanPattern("hex", "[0-9a-f]{16,}"),
)

# Extensions by file type. Unrecognized or missing file names share a separate "unknown" type.
FILE_EXTENSIONS = {
    "settings": "cfg conf env ini json properties toml yaml yml".split(),
    "code": "c cpp cs go java js php py rb rs scala sh ts".split(),
    "prose": "html md rst txt".split(),
    "checksums": "lock md5 sha256 sum".split(),
}


def train_secret_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> CrfTagger:
    """Train the CRF on at most `max_examples` rows of `file_name, text, spans`; see `crf.train_tagger`."""
    return train_tagger(labelled_df, _file_type_index(col("file_name")), max_examples)


def find_secrets(
    docs: DataFrame,
    tagger: CrfTagger | None = None,
    text: str = "text",
    file_name: str | None = None,
) -> DataFrame:
    """Add a `spans` column with the `kind, start, end` (in code points) and `by_pattern` flag of each secret.

    Spans found by the CRF have the kind `secret`. By default, the CRF is trained on the starter examples.
    `file_name` is an optional column of file names or paths.

    A null or empty text has no spans, and a null file name is treated as an unknown file type. Each row is
    scanned independently and in full, so duplicate rows get identical spans. Spans with the same start offset
    follow the order of `SECRET_PATTERNS`, with CRF spans last. Empty input returns an empty DataFrame.
    An existing `spans` column is overwritten.
    """
    tagger = tagger or train_secret_tagger(generate_secret_examples(docs.sparkSession))
    file_type = lit(0) if file_name is None else _file_type_index(col(file_name))
    return with_struct_fields(
        docs, find_spans(text, SECRET_PATTERNS, tagger, file_type)
    )


def _file_type_index(file_name: Column) -> Column:
    extension = lower(substring_index(file_name, ".", -1))
    cases = (
        when(extension.isin(extensions), index)
        for index, extensions in enumerate(FILE_EXTENSIONS.values(), 1)
    )
    return coalesce(*cases, lit(0))
