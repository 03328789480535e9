"""Lenient parsing of exported strings: surrounding whitespace is ignored and unparseable values become null.

Each value is validated with a regex before casting. Spark's casts accept values that are invalid in the exports
("2024", "NaN", "1f"), and a failed cast constructs an exception, which costs far more than the regex. Values in the
most common format take a fast path straight to the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.arithmetic import MONEY_TYPE

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?"
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?+\d++)?+"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def _extract_full_match(text: Column, pattern: str) -> Column:
    return F.nullif(
        F.regexp_extract(
            text, rf"\A{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}\z", 1
        ),
        F.lit(""),
    )


def to_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss, or yyyy-MM-dd as midnight, into a timestamp without a time zone."""
    is_exact_match = text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z")
    return (
        F.when(is_exact_match, text)
        .otherwise(_extract_full_match(text, _TIMESTAMP_PATTERN))
        .try_cast("timestamp_ntz")
    )


def to_measure(text: Column) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    number = _extract_full_match(text, _NUMBER_PATTERN).try_cast("double")
    is_simple_decimal = text.rlike(r"\A\d{1,18}+(?:\.\d*+)?+\z")
    return F.when(is_simple_decimal, text.try_cast("double")).when(
        F.abs(number) < float("inf"), number
    )


def to_money(text: Column) -> Column:
    """Parse an exact decimal and round it to the nearest cent, with ties away from zero."""
    # Replace near-zero amounts with 0 first, as casting a value such as 1e-99999999 would expand it digit by digit.
    amount = (
        F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text)
        .when(F.abs(to_measure(text)) < 0.001, "0")
        .otherwise(_extract_full_match(text, _NUMBER_PATTERN))
    )
    return amount.try_cast(MONEY_TYPE)


def to_whole(text: Column) -> Column:
    """Parse an integer, allowing decimal and scientific notation: 3.0 and 30e-1 become 3, and 2.5 becomes null."""

    def extract_significant_digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))

    # Truncation is lossless if it preserves every significant digit, regardless of the length of the fractional part.
    truncated = to_measure(text).try_cast("int")
    is_lossless = extract_significant_digits(text) == extract_significant_digits(
        truncated.cast("string")
    )
    return F.when(text.rlike(r"\A\d++\z"), text.try_cast("int")).when(
        is_lossless, truncated
    )
