"""Test column expressions against Python's built-in parsing. The malformed values are synthetic."""

import re
from datetime import datetime
from decimal import Decimal as D
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallwise.functions.dates import elapsed_days, month_label
from stallwise.functions.parsing import to_measure, to_money, to_timestamp, to_whole
from stallwise.functions.text import null_safe_key, trim_title, trim_upper
from stallwise.session import overriding, create_local_df

WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    filter(str.isspace, map(chr, range(0x20, 0x3001)))
)


def apply_column_function(spark, column_fn, texts) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_timestamp_parsing_accepts_only_two_formats(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "\u00a02024-01-02\r\n": datetime(2024, 1, 2),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-1-2",
        "2023-02-29",
        "0000-01-01",
        "02/01/2024",
        "２０２４-01-02",
        "today",
    ]
    invalid += [
        f"2024-01-02{time}"
        for time in ("T03:04:05", " 03:04", " 24:00:00", " 23:59:60", " 03:04:05.6")
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_column_function(spark, to_timestamp, expected) == expected


def test_money_parsing_edge_cases(spark):
    valid = {
        "1.005": D("1.01"),
        " -1.005\t": D("-1.01"),
        "1.00499999999999999999999999999999999999999999": D("1.00"),
        "5.": D(5),
        "+.5E1": D(5),
        "9999999999999999.99": D("9999999999999999.99"),
        "0e99": D(0),
        "1e-999999999": D(0),
    }
    expected = valid | dict.fromkeys(
        [None, "", ".", "1,5", "$1", "1f", "NaN", "1e999", "9999999999999999.995", "٣"]
    )
    assert apply_column_function(spark, to_money, expected) == expected


def test_integer_parsing_edge_cases(spark):
    valid = {
        "3.0": 3,
        " 007 ": 7,
        "-0": 0,
        "250e-1": 25,
        "1e2": 100,
        "0e99": 0,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "2.5",
        "25e-1",
        "2147483648",
        "1e-400",
        "3.000000000000000000000000000000000000000001",
        "3x",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_column_function(spark, to_whole, expected) == expected


def test_measurement_parsing_accepts_only_finite_numbers(spark):
    expected = {"0": 0.0, "8.28E+02\n": 828.0} | dict.fromkeys(
        ["1e999", "Infinity", "NaN", "1d", "0x1p3", "1 2"]
    )
    assert apply_column_function(spark, to_measure, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0159]{0,11}\.?[0459]{0,4}([eE][+-]?[0-9])?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_numeric_parsing_matches_exact_fractions(spark, texts):
    amounts = apply_column_function(spark, to_money, texts)
    integers = apply_column_function(spark, to_whole, texts)
    for text in texts:
        if not re.match(r" ?[+-]?\.?\d", text):
            assert amounts[text] is None and integers[text] is None
            continue
        value = Fraction(D(text))
        cents = int(abs(value) * 100 + Fraction(1, 2)) * (1 if value > 0 else -1)
        assert amounts[text] == (D(cents) / 100 if abs(cents) < 10**18 else None)
        assert integers[text] == (
            value if value.denominator == 1 and -(2**31) <= value < 2**31 else None
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abZãÉçжЖ'-2 \t\u00a0😀", max_size=12), min_size=40))
def test_title_case_matches_python(spark, texts):
    assert apply_column_function(spark, trim_title, texts) == {
        text: text.strip().title() for text in texts
    }


def test_title_case_matches_python_for_latin1_letters(spark):
    letters = [
        letter
        for letter in map(chr, range(256))
        if len(letter.swapcase()) == 1 and letter.swapcase() != letter
    ]
    texts = [
        f" {letter * 2}  {letter}{suffix}"
        for letter in letters
        for suffix in (" ", "-")
    ]
    assert apply_column_function(spark, trim_title, texts) == {
        text: text.strip().title() for text in texts
    }


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    long_text = "A😀 \n" * 50_000 + "😀"
    expected = {
        f"{WHITE_SPACE}s p{WHITE_SPACE}": "S P",
        WHITE_SPACE: "",
        None: None,
        f" {long_text} ": long_text,
    }
    assert apply_column_function(spark, trim_upper, expected) == expected
    assert list(
        apply_column_function(
            spark, to_whole, [f"{WHITE_SPACE}4{WHITE_SPACE}"]
        ).values()
    ) == [4]


def test_null_safe_keys_are_distinct_and_never_null(spark):
    keys = [None, "", "=", "a", "=a"]
    assert len(
        set(apply_column_function(spark, null_safe_key, keys).values()) - {None}
    ) == len(keys)


def test_elapsed_days_and_month_label_across_midnight_and_dst(spark):
    start = to_timestamp(F.lit("2024-03-09 23:00:00"))
    days = {
        "2024-03-10 01:00:00": 0,
        "2024-03-09 21:00:00": -1,
        "2024-03-10 23:00:00": 1,
        "2024-03-10 22:59:59": 0,
    }
    months = {
        "2024-03-31 23:59:59": "2024-03",
        "2024-04-01": "2024-04",
        "0001-01-01": "0001-01",
        None: None,
    }
    with overriding(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert (
            apply_column_function(
                spark, lambda end: elapsed_days(start, to_timestamp(end)), days
            )
            == days
        )
        assert (
            apply_column_function(
                spark, lambda col: month_label(to_timestamp(col)), months
            )
            == months
        )
