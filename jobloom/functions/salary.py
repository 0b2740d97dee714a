"""Parse currency, pay period and amounts from free-text salaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    try_element_at,
    when,
)

LAKH = 100_000

# Currency patterns, matched against lowercased text in order of precedence. LPA is lakhs per annum.
CURRENCY_PATTERNS = {"INR": "₹|inr|lpa", "USD": r"\$|usd", "GBP": "£|gbp"}

# Pay period patterns, matched the same way. An LPA amount is always annual, regardless of the rest of the text.
PERIOD_PATTERNS = {
    "annual": r"[0-9.]\s*lpa",
    "hourly": r"\bper\s+hour\b|/hr\b|hourly",
    "monthly": r"\bper\s+month\b|/mo\b|monthly|p\.m\.",
}

# Pay periods per year; hourly assumes 52 weeks of 40 hours.
PERIODS_PER_YEAR = {"monthly": 12, "hourly": 2080}

# Amount formats in order of precedence: LPA range, LPA value, plain range, plain value.
# The lookbehinds keep matching linear-time on long runs of digits.
AMOUNT_PATTERNS = (
    r"(?i)(?<![0-9.])[0-9.]+\s*[-–to]+\s*[0-9.]+\s*lpa",
    r"(?i)(?<![0-9.])[0-9.]+\s*lpa",
    r"(?<![0-9,])[0-9,]+(?:\.[0-9]+)?\s*(?:[-–]|to)\s*[₹$£]?\s*[0-9,]+(?:\.[0-9]+)?",
    r"[0-9,]+(?:\.[0-9]+)?",
)


def _first_matching_key(text: Column, patterns: dict[str, str], default: str) -> Column:
    lowercased = lower(text)
    matches = [
        when(lowercased.rlike(f"(?U){pattern}"), key)
        for key, pattern in patterns.items()
    ]
    return when(text != "", coalesce(*matches, lit(default))).otherwise("")


def currency(text: Column) -> Column:
    """Return 'INR', 'USD' or 'GBP', or '' if no currency is recognized."""
    return _first_matching_key(text, CURRENCY_PATTERNS, "")


def parse_pay_period(text: Column) -> Column:
    """Return 'hourly' or 'monthly' if stated, otherwise 'annual'; '' for null or empty text."""
    return _first_matching_key(text, PERIOD_PATTERNS, "annual")


def extract_amount_phrase(text: Column) -> Column:
    """Extract the substring containing the salary amount, such as '8 - 14 LPA'; null if there is none."""
    return coalesce(
        *(
            get(regexp_extract_all(text, lit(f"(?U){pattern}"), 0), 0)
            for pattern in AMOUNT_PATTERNS
        )
    )


def annualize_bounds(phrase: Column, pay_period: Column) -> tuple[Column, Column]:
    """Annualize the first and last amounts from `extract_amount_phrase`, without reordering or currency conversion.

    An unparseable amount, such as ',' or '1.2.5', yields a null bound.
    """
    amounts = regexp_extract_all(phrase, lit("[0-9.,]+"), 0)
    multiplier = coalesce(
        when(phrase.rlike("(?i)lpa"), LAKH),
        *(
            when(pay_period == period, count)
            for period, count in PERIODS_PER_YEAR.items()
        ),
        lit(1),
    )

    def annualize_at(position: int) -> Column:
        amount = try_element_at(amounts, lit(position))
        return replace(amount, lit(",")).try_cast("double") * multiplier

    return annualize_at(1), annualize_at(-1)


def format_rupees(amount: Column) -> Column:
    """Format an axis label in whole lakhs ('₹12L', rounded half to even), or as '₹99,999' below one lakh."""
    lakh_label = format_string("₹%dL", bround(amount / LAKH).cast("bigint"))
    return when(amount >= LAKH, lakh_label).when(
        amount < LAKH, format_string("₹%,d", amount.cast("bigint"))
    )
