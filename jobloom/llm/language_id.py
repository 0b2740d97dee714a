"""Language identification for texts that may mix several languages.

A word is a run of letters in a single script. The script restricts the candidates to languages that used it
in the training data, and naive Bayes over character trigrams scores each candidate. Viterbi decoding then assigns
a language to every word, with a penalty per switch, and consecutive words in one language are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from jobloom.llm import characters
from jobloom.llm.batches import CHUNK_BYTES, bounded_slices, code_points, apply_text_udf
from jobloom.llm.frames import with_struct_fields
from jobloom.llm.viterbi import IMPOSSIBLE_SCORE, viterbi_decode
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode blocks of the major scripts. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Odia": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
_NUM_FEATURES = _NUM_TRIGRAM_BUCKETS + _NUM_SCRIPTS
# Scores are quantized to integers, with this many units per nat.
_QUANTIZATION_SCALE = 16
# Maximum penalty per word in nats, so that a single name or loanword cannot force a language switch.
_WORD_SCORE_LIMIT = 8
# A language is a candidate for a script if more than this fraction of its training words use that script.
_MIN_SCRIPT_SHARE = 0.01
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """`weights[language, trigram]` holds log probabilities; `writes[language, script]` is the candidate mask."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    docs_per_language: int = 2_000,
) -> LanguageModel:
    """Train a model from trigram and script counts over about `docs_per_language` full texts per language.

    Texts are sampled by hash and counted on the executors. Rows with a null label or text contribute no
    counts, and duplicate texts count once. Empty input produces a model with no languages.
    """
    train_df = labelled_df.select(
        col(label).cast("string").alias("lang"), col(text).alias("text")
    ).dropna(subset=["lang"])
    doc_counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    languages = tuple(doc_counts)
    char_table = _build_char_table()
    lang_id = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")).cast(
            "int"
        )
        - 1
    )
    hash_bucket = pmod(
        xxhash64("text"),
        get(lit(list(doc_counts.values())).cast("array<long>"), lang_id),
    )
    sample_df = (
        train_df.dropna()
        .filter(hash_bucket < docs_per_language)
        .select(make_valid_utf8("text"), lang_id)
        .distinct()
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, lang_ids in (batch.columns for batch in batches):
            for chunk in bounded_slices(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                yield _feature_counts(
                    _WordBatch(texts[chunk], char_table), lang_ids[chunk].to_numpy()
                )

    totals = (
        sample_df.mapInArrow(count_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    trigram_counts = counts[:, :_NUM_TRIGRAM_BUCKETS]
    script_counts = counts[:, _NUM_TRIGRAM_BUCKETS:]
    # Smooth every language with the same floor, so unseen trigrams do not favour languages with small samples.
    trigram_probs = (
        trigram_counts / np.maximum(trigram_counts.sum(1, keepdims=True), 1)
        + 0.1 / _NUM_TRIGRAM_BUCKETS
    )
    weights = np.rint(np.log(trigram_probs) * _QUANTIZATION_SCALE).astype(np.int16)
    weights[:, 0] = 0
    return LanguageModel(
        languages,
        weights,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = 14,
) -> DataFrame:
    """Add `spans` (`lang, start, end` in code points), `lang_pred` and `score` columns.

    `lang_pred` is the language whose spans cover the most letters, with ties broken alphabetically. `score`
    is that fraction of letters times the language's probability given the words assigned to it. Each language
    switch costs `switch_penalty` nats; by default, a span in the middle of a text needs four foreign words.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Words in a script with no candidate language form `und` spans; a text with only such words gets the first
    language and score 0. Each row is labelled independently from its full text, so duplicate rows get identical
    labels. Empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    """
    char_table = _build_char_table()
    num_languages = len(model.languages)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    transitions = (np.eye(num_languages + 1, dtype=np.int32) - 1) * round(
        switch_penalty * _QUANTIZATION_SCALE
    )

    def identify_batch(texts: pa.Array) -> Sequence:
        words = _WordBatch(texts, char_table)
        scores = _word_scores(words, model)
        is_first_word = np.diff(words.owners, prepend=-1) != 0
        path = viterbi_decode(scores, transitions, is_first_word)
        dominant_ids, confidence = _dominant_languages(words, scores, path)
        return (
            lang_names.take(dominant_ids),
            confidence,
            _build_language_spans(words, path, is_first_word, lang_names),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            identify_batch,
            _RESULT_SCHEMA,
            text,
            piece_bytes=CHUNK_BYTES * 16 // max(16, num_languages),
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` and scores at least `min_score`.

    `languages` defaults to all languages in the model.
    """
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), col(text).alias("text")), model
    )
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_target_language & (col("score") >= min_score)
    ).select("row.*")


def _build_char_table() -> np.ndarray:
    """Build a bit-packed lookup table indexed by code point.

    Entries for letters and marks hold the script ID in bits 24 and up, an is-letter flag in bit 23, and the
    lowercase code point in the low bits. All other entries are 0.
    """
    script_ids = np.full(characters.NUM_CODE_POINTS, _NUM_SCRIPTS - 1, np.uint32)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    entries = (
        script_ids << 24
        | characters.letters().astype(np.uint32) << 23
        | characters.lower_case()
    )
    return entries * (characters.letters() | characters.marks())


class _WordBatch:
    """Word boundaries for a batch of texts, plus the hash of the trigram around each position (0 between words)."""

    def __init__(self, texts: pa.Array, char_table: np.ndarray):
        codepoints, self.text_offsets = code_points(texts)
        padded = np.zeros(len(codepoints) + 2, np.uint32)
        symbols = char_table.take(codepoints, out=padded[1:-1], mode="clip")
        script_ids = (padded[:-1] >> 24).astype(np.uint8)
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1])
        run_scripts = script_ids[1:][boundaries]
        word_runs = np.flatnonzero(run_scripts)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.scripts = run_scripts[word_runs]
        self.owners = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(self.starts, self.text_offsets)),
        )
        self.has_letter = (
            np.bitwise_or.reduceat(symbols, self.text_offsets[:-1]) & (1 << 23) != 0
        )
        hashes = (
            padded[:-2] * 0x9E3779B1 + symbols * 0x85EBCA77 + padded[2:] * 0xC2B2AE3D
        )
        self.trigrams = ((hashes >> (32 - _TRIGRAM_BITS)) * (symbols != 0)).astype(
            np.intp
        )


def _feature_counts(words: _WordBatch, languages: np.ndarray) -> pa.RecordBatch:
    """Return the non-zero cells of the flattened language-by-feature count matrix (trigrams, then scripts)."""
    row_offsets = languages * _NUM_FEATURES
    trigram_cells = (
        np.repeat(row_offsets, np.diff(words.text_offsets)) + words.trigrams
    )[words.trigrams > 0]
    counts = np.bincount(
        np.append(
            trigram_cells,
            row_offsets[words.owners] + _NUM_TRIGRAM_BUCKETS + words.scripts,
        )
    )
    return pa.record_batch(
        {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _word_scores(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Score each word in each language, relative to its best score. The last state covers unsupported scripts."""
    scores = np.full(
        (len(model.languages) + 1, len(words.starts)), IMPOSSIBLE_SCORE, np.int32
    )
    is_candidate = np.vstack([model.writes, ~model.writes.any(0)]).take(
        words.scripts, axis=1
    )
    scores[-1] = 0
    for lang_id in np.flatnonzero(is_candidate[:-1].any(1)):
        trigram_scores = model.weights[lang_id].astype(np.int32)[words.trigrams]
        scores[lang_id] = np.add.reduceat(trigram_scores, words.starts, dtype=np.int32)
    scores[~is_candidate] = IMPOSSIBLE_SCORE
    return np.where(
        is_candidate,
        np.maximum(scores - scores.max(0), -_WORD_SCORE_LIMIT * _QUANTIZATION_SCALE),
        np.int32(IMPOSSIBLE_SCORE),
    )


def _dominant_languages(
    words: _WordBatch, scores: np.ndarray, path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's dominant language (or of `und`) and its confidence score."""
    num_texts = len(words.has_letter)
    num_languages = len(scores) - 1
    if not num_languages:
        return np.zeros(num_texts, np.int64), np.zeros(num_texts)
    flat_indices = words.owners * len(scores) + path
    letter_counts = np.bincount(
        flat_indices, words.ends - words.starts, num_texts * len(scores)
    ).reshape(num_texts, -1)
    dominant_ids = letter_counts[:, :num_languages].argmax(1)
    coverage = letter_counts[np.arange(num_texts), dominant_ids] / np.maximum(
        letter_counts.sum(1), 1
    )
    is_dominant = path == dominant_ids[words.owners]
    log_likelihoods = (
        np.stack(
            [
                np.bincount(words.owners, row * is_dominant, num_texts)
                for row in scores[:num_languages]
            ]
        )
        / _QUANTIZATION_SCALE
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(0))
    probability = likelihoods[dominant_ids, np.arange(num_texts)] / likelihoods.sum(0)
    return (
        np.where(words.has_letter, dominant_ids, num_languages),
        coverage * probability * words.has_letter,
    )


def _build_language_spans(
    words: _WordBatch, path: np.ndarray, is_first_word: np.ndarray, lang_names: pa.Array
) -> pa.Array:
    """Merge consecutive words with the same Viterbi state into a list of spans per text."""
    boundaries = np.flatnonzero(
        np.append(is_first_word | (np.diff(path, prepend=-1) != 0), True)
    )
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    text_starts = words.text_offsets[words.owners[first_words]]
    columns = [
        lang_names.take(path[first_words]),
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
    ]
    offsets = np.searchsorted(
        words.owners[first_words], np.arange(len(words.text_offsets))
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["lang", "start", "end"])
    )
