"""Deterministic removal of repeated keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.text import quoted

# An optional column: how many rows a row stands for. It is summed where repeats are removed.
DUPLICATE_COUNT_COLUMN = "_copies"


def first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, whole, the row of each key that comes first by the SQL expression `order`. Null counts as one key.

    `order` must be non-null and unique within a key. This is an aggregate, so copies of a key collapse before the
    shuffle, and each column is picked by itself, so columns that nobody asks for are never read.
    """

    def merged(name: str) -> Column:
        return (
            F.sum(DUPLICATE_COUNT_COLUMN)
            if name == DUPLICATE_COUNT_COLUMN
            else F.expr(f"min_by({quoted(name)}, {order})")
        ).alias(name)

    return rows.groupBy(key).agg(
        *[merged(name) for name in rows.columns if name != key]
    )
