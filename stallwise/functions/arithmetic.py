"""Sums and ratios. Monetary amounts use decimal types, so totals do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a floating-point percentage of `whole`, or null if `whole` is 0."""
    return safe_divide(part * 100, whole)


def decimal_ratio(numerator: Column, count: Column) -> Column:
    """Divide as decimals. Use for values that will be rounded, as floating-point error can make a tie round down."""
    return F.try_divide(numerator.cast(MONEY_TOTAL_TYPE), count)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to one decimal place with ties away from zero."""
    return F.round(decimal_ratio(part * 100, whole), 1).cast("decimal(4,1)")


def round_to_cents(amount: Column) -> Column:
    """Round to the nearest cent, with ties away from zero."""
    return F.round(amount, 2).cast(MONEY_TOTAL_TYPE)
