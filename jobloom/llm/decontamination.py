"""Detect benchmark questions in a corpus, even when their numbers, names and units were changed.

Both sides are normalised to templates: case and punctuation are removed, and every number, name and
unit becomes a typed placeholder (a slot). Sliding windows of template tokens are hashed and joined.
Matches between one document and one question that share the same offset form an alignment. An alignment
is valid if it fills the slots consistently: values repeated in the question are repeated in the
document, and distinct names stay distinct. Every inserted or deleted word starts a new alignment. A
question has leaked if its valid alignments together cover enough of it.

Only DataFrame functions are used, and the corpus is scanned once. A small benchmark is broadcast. For a
large one, a Bloom filter of bounded size is broadcast instead, and only the windows that pass are shuffled.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobloom.llm.frames import filter_by_ids
from jobloom.operators.skew import salted_join
from jobloom.scratch import lookup_side, stage

# Broadcast up to about 60 MB of benchmark windows. Above that, broadcast a Bloom filter of at most
# _BLOOM_FILTER_WORDS 64-bit words, which has a false positive rate of 1 in 500 at three million keys.
MAX_BROADCAST_WINDOWS = 250_000
_BLOOM_FILTER_WORDS = 1 << 20

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeters millimetres centimeters centimetres meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes h hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit
    $ € £ ¥ ₹ cent cents dollar dollars euro euros rupee rupees yen % percent
""".split()
# Words that are capitalised because they start a sentence and must not be treated as names.
SENTENCE_STARTERS = """
    after all an and are as at before but by calculate can compute did do does during each every find for from given
    he her his how if in is it its let of on or she since so solve suppose that the their then there these they this
    to we what when where which while who why with you
""".split()

# Kana and Han are written without spaces, so each character is a token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
# These symbols count as units only next to a digit. Elsewhere they are punctuation.
_UNIT_SYMBOL_REGEX = "[$€£¥₹%](?:(?<=[0-9] ?.)|(?=[0-9]))"
_TOKEN_REGEX = rf"[a-z[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]]++|[0-9]++(?:[.,][0-9]++)*+|[{_CJK_RANGES}]|{_UNIT_SYMBOL_REGEX}"
# Templates encode slots with these codes and every other word as a negative hash.
_NUMBER, _UNIT, _NAME = range(3)
_SIGN_BIT = -(2**63)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for reporting a match as a leak.

    Alignments are built from windows of `window` tokens. In each alignment, at most `1 - min_consistency`
    of the slots may conflict. Together the alignments must cover `min_tokens` tokens of the question, or
    the fraction `min_coverage` of it if that is fewer tokens.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per document and `benchmark` question (`item_id, text`) that it contains.

    The columns are `doc_id, item_id, first_token` (in the document), `n_tokens` and `coverage` (of the
    question), `n_slots`, `n_changed` (slots with different values) and the minimum `consistency`.

    Null and empty texts never match. Neither do questions shorter than a window, which would match by
    chance. Rows that share an id, including null, count as one document or question, so duplicate rows
    have no effect. Texts are never truncated. Other columns are ignored, regardless of their names.
    The result is empty if either input is empty.
    """
    # Names cannot be detected in single-case text, so also index each question with names as plain words.
    questions = benchmark.select(
        "item_id", explode(array("text", lower("text"))).alias("text")
    )
    benchmark_windows = _sliding_windows(
        questions, "item_id", "text", thresholds.window
    ).toDF("item_id", "item_length", "item_start", "key", "item_words", "item_codes")
    doc_windows = _sliding_windows(
        docs, id_column, text_column, thresholds.window
    ).select(col("id").alias("doc_id"), "start", "key", "words")
    matches = _join_windows(
        doc_windows,
        stage(benchmark_windows.distinct(), "benchmark-windows"),
        broadcast_windows,
    )
    required_tokens = least(
        lit(thresholds.min_tokens), col("item_length") * thresholds.min_coverage
    )
    leaks = (
        _score_alignments(matches)
        .filter(col("consistency") >= thresholds.min_consistency)
        .groupBy("doc_id", "item_id", "item_length")
        .agg(
            F.min("first_token").alias("first_token"),
            _count_covered_positions("places").alias("n_tokens"),
            (_count_covered_positions("places") / col("item_length")).alias("coverage"),
            _count_covered_positions("slot_places").alias("n_slots"),
            _count_covered_positions("changed_places").alias("n_changed"),
            F.min("consistency").alias("consistency"),
        )
    )
    return leaks.filter(col("n_tokens") >= required_tokens).drop("item_length")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id, contaminated` and a summary of the `find_leaks` results for every row of `docs`.

    The summary columns are `n_items` (number of leaked questions), their maximum `coverage`, and
    `reparameterised` (whether any of them appears with different numbers, names or units).
    """
    summaries = (
        find_leaks(docs, benchmark, thresholds, id_column, text_column)
        .groupBy(col("doc_id").alias("leaking"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("coverage").alias("coverage"),
            bool_or(col("n_changed") > 0).alias("reparameterised"),
        )
    )
    ids = docs.select(col(id_column).alias("doc_id"))
    joined = ids.join(summaries, col("doc_id").eqNullSafe(col("leaking")), "left")
    flagged = joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *summaries.columns[1:],
    )
    return flagged.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` whose id is reported by `find_leaks`, leaving the rest unchanged."""
    contaminated_ids = (
        find_leaks(docs, benchmark, thresholds, id_column, text_column)
        .select("doc_id")
        .distinct()
    )
    return filter_by_ids(
        docs, id_column, lookup_side(contaminated_ids, "contaminated"), "anti"
    )


def _template_code(written: Column, word: Column) -> Column:
    """Return a token's template code. Cheap checks come first because most tokens are plain words."""
    starts_with_digit = word < ":"
    is_name = (
        (written != word)
        & ~word.isin(SENTENCE_STARTERS)
        & written.rlike(r"^\p{Lu}\p{Ll}")
    )
    return (
        when(
            word.isin(NUMBER_WORDS + UNIT_WORDS),
            when(word.isin(UNIT_WORDS), _UNIT).otherwise(_NUMBER),
        )
        .when(starts_with_digit, _NUMBER)
        .when(is_name, _NAME)
        .otherwise(xxhash64(word).bitwiseOR(_SIGN_BIT))
    )


def _sliding_windows(
    df: DataFrame, id_column: str, text_column: str, window_size: int
) -> DataFrame:
    """Return `id, length, start, key, words, codes` for each window of `window_size` tokens.

    A window that is mostly slots, such as a row of numbers, is not selective enough as a template, so
    its join key is a hash of the literal values instead.
    """
    # Uppercasing turns ß into SS, which lowercasing does not reverse.
    raw_tokens = regexp_extract_all(
        replace(col(text_column), lit("ß"), lit("ss")), lit(_TOKEN_REGEX), 0
    )
    tokens = (
        df.select(col(id_column).alias("id"), raw_tokens.alias("written"))
        .withColumn("words", transform("written", lambda token: lower(token)))
        .select(
            "id", "words", zip_with("written", "words", _template_code).alias("codes")
        )
    )
    # With a plain explode, Spark would infer a filter that tokenises every text a second time.
    starts = explode_outer(
        when(
            size("codes") >= window_size, sequence(lit(0), size("codes") - window_size)
        )
    )
    codes = [get("codes", col("start") + offset) for offset in range(window_size)]
    plain_word_count = reduce(
        operator.add, (shiftrightunsigned(code, 63) for code in codes)
    )
    words = F.slice("words", col("start") + 1, window_size)
    return (
        tokens.withColumn("start", starts)
        .filter(col("start").isNotNull())
        .select(
            "id",
            size("codes").alias("length"),
            "start",
            when(plain_word_count * 2 >= window_size, xxhash64(*codes))
            .otherwise(xxhash64(words))
            .alias("key"),
            words.alias("words"),
            F.slice("codes", col("start") + 1, window_size).alias("codes"),
        )
    )


def _join_windows(
    doc_windows: DataFrame, benchmark_windows: DataFrame, broadcast_windows: int
) -> DataFrame:
    if benchmark_windows.count() <= broadcast_windows:
        return doc_windows.join(broadcast(benchmark_windows), "key")
    # A key's low bits select a word of the Bloom filter, and its high bits select four bits in that word.
    word_index = col("key").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = benchmark_windows.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        bit_mask.bitwiseAND(col("bits")) == bit_mask
    )
    return salted_join(
        stage(
            doc_windows.join(broadcast(bloom_filter), might_contain, "semi"),
            "suspect-windows",
        ),
        benchmark_windows,
        ["key"],
        ["doc_id"],
    )


def _score_alignments(matches: DataFrame) -> DataFrame:
    """Collect and score the token pairs of each alignment. Their number is bounded by the question length."""
    tokens = matches.select(
        "doc_id",
        "item_id",
        "item_length",
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        posexplode(arrays_zip("item_codes", "item_words", "words")).alias(
            "offset", "token"
        ),
    )
    position = col("item_start") + col("offset")
    slot = struct(
        position.alias("place"),
        col("token.item_codes").alias("kind"),
        col("token.item_words").alias("asked"),
        col("token.words").alias("found"),
    )
    alignments = tokens.groupBy("doc_id", "item_id", "item_length", "shift").agg(
        collect_set(position).alias("places"),
        collect_set(when(col("token.item_codes") >= 0, slot)).alias("slots"),
    )
    name_slots = F.filter("slots", lambda entry: entry["kind"] == _NAME)
    conflicts = _count_slot_conflicts(col("slots"), "asked") + _count_slot_conflicts(
        name_slots, "found"
    )
    return alignments.select(
        "doc_id",
        "item_id",
        "item_length",
        (array_min("places") + col("shift")).alias("first_token"),
        "places",
        col("slots.place").alias("slot_places"),
        F.filter("slots", lambda entry: entry["asked"] != entry["found"])[
            "place"
        ].alias("changed_places"),
        greatest(lit(0.0), 1 - conflicts / greatest(size("slots"), lit(1))).alias(
            "consistency"
        ),
    )


def _count_covered_positions(positions_column: str) -> Column:
    """Count the distinct positions across all alignments of one document and question."""
    return size(array_distinct(flatten(collect_list(positions_column))))


def _count_slot_conflicts(slots: Column, side: str) -> Column:
    """Count the extra mappings of values on `side` that map to more than one value on the other side."""
    distinct_pairs = array_distinct(arrays_zip(slots["asked"], slots["found"]))
    return size(distinct_pairs) - size(array_distinct(slots[side]))
