"""Normalisation of names, codes and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches strings containing only spaces and Latin-1 letters with a one-to-one case mapping.
_LATIN1_WORDS_PATTERN = r"\A[ A-Za-zÀ-ÖØ-Þà-öø-þ]*+\z"


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. Spark's built-in trim leaves tabs, line breaks and no-break spaces."""
    return F.regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def trim_lower(text: Column) -> Column:
    """Trim and lowercase a string, such as a status."""
    return F.lower(trim(text))


def trim_upper(text: Column) -> Column:
    """Trim and uppercase a string, such as a state code."""
    return F.upper(trim(text))


def trim_title(text: Column) -> Column:
    """Trim and title-case a place name, capitalising every sequence of letters, as in "Vila D'Ormo-Sul 2A".

    Spark's initcap treats only spaces as word boundaries, so names containing other characters are split into letter
    and non-letter tokens.
    """

    def capitalise(token: Column) -> Column:
        first = F.substr(token, F.lit(1), F.lit(1))
        rest = F.substr(token, F.lit(2))
        return F.when(
            first.rlike(r"\p{L}"), F.concat(F.upper(first), F.lower(rest))
        ).otherwise(token)

    tokens = F.regexp_extract_all(trim(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = F.array_join(F.transform(tokens, capitalise), "")
    return F.when(text.rlike(_LATIN1_WORDS_PATTERN), F.initcap(F.trim(text))).otherwise(
        title_cased
    )


def null_safe_key(key: Column) -> Column:
    """Encode a nullable string key as a non-null join key, treating null as a distinct value.

    Grouping and joining on the encoded key share one shuffle, unlike grouping on the original key and joining with <=>.
    """
    return F.coalesce(F.concat(F.lit("="), key), F.lit(""))


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots or spaces in a CSV header."""
    return "`" + name.replace("`", "``") + "`"
