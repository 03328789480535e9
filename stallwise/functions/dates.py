"""Date arithmetic on timestamps without a time zone. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(timestamp: Column) -> Column:
    """Truncate to the first day of the month. Group by this and format afterwards, as formatting every row is slow."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format the month as yyyy-MM."""
    return F.date_format(month_start(timestamp), "yyyy-MM")


def fractional_days(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end` in fractional 24-hour days, with second precision."""
    return (end - start).cast("long") / SECONDS_PER_DAY


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the 24-hour days from `start` to `end`, floored: +2 hours is 0, even across midnight; -2 hours is -1."""
    return F.floor(fractional_days(start, end)).cast("int")
