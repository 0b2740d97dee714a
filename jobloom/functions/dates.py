"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_substr,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from jobloom.functions.text import normalize_whitespace

SECONDS_PER_DAY = 86_400

_DATE_REGEX = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_REGEX = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def start_of_day(day: date) -> Column:
    """Return midnight UTC on `day` as a timestamp literal. Comparisons with it support predicate pushdown."""
    return lit(datetime.combine(day, time(), timezone.utc))


def parse_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, or return null if it is missing or invalid."""
    return regexp_substr(text, lit(f"^{_DATE_REGEX}")).try_cast("date")


def parse_days_ago(text: Column | str) -> Column:
    """The age that a board's wording gives, such as 'Today' or 'Posted 30+ days ago'; else null."""
    normalized = lower(normalize_whitespace(text))
    days = regexp_extract(
        normalized, r"^(?:posted )?([0-9]{1,3})\+? days? ago\z", 1
    ).try_cast("int")
    return when(normalized.isin("today", "posted today", "just posted"), 0).otherwise(
        days
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse the entire string as a yyyy-MM-ddTHH:mm:ss[.ffffff] timestamp, or return null if it is invalid."""
    matched = regexp_substr(text, lit(rf"^{_DATE_REGEX}T{_TIME_REGEX}\z"))
    return concat(matched, lit("Z")).try_cast("timestamp")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp with six fractional digits. This is the inverse of `parse_timestamp`."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    # Avoid `date_format`: it converts through the session time zone and shifts times that fall in a DST gap.
    iso_seconds = overlay(substring_index(utc_ntz.cast("string"), ".", 1), lit("T"), 11)
    return concat(
        iso_seconds,
        format_string(".%06d", pmod(unix_micros(timestamp), lit(1_000_000))),
    )
