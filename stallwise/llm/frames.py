"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a table of groups or keys.
MAX_BROADCAST_ROWS = 100_000
MIN_HOT_KEY_ROWS = 100


def text_or_empty(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def with_source_partition(rows: DataFrame) -> DataFrame:
    """Add the partition id as `origin`. As the last key of a range sort, it spreads equal rows across tasks.

    Unlike a random salt or a sequence number, it is stable when a retried task reads its rows in a different order.
    """
    return rows.withColumn("origin", F.spark_partition_id())


def compute_hot_key_threshold(total_rows: int) -> int:
    """Return the row count above which a key is hot. Fewer than MAX_BROADCAST_ROWS keys in a table can exceed it."""
    return max(total_rows // MAX_BROADCAST_ROWS, MIN_HOT_KEY_ROWS)


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a narrow DataFrame as the build side of a join: broadcast if it is small, otherwise shuffle hash."""
    return (
        F.broadcast(rows)
        if row_count <= MAX_BROADCAST_ROWS
        else rows.hint("shuffle_hash")
    )


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join `rows` to `groups`, which has one row per `key` with that key's row count in the `size` column.

    Hot keys use a broadcast join, so their rows are never shuffled to a single task. Both inputs are read more than
    once and should be materialised.
    """
    group_count, total_rows = groups.agg(F.count("*"), F.sum(size)).first()
    if group_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key, "left")
    hot_groups = F.broadcast(
        groups.filter(F.col(size) > compute_hot_key_threshold(total_rows))
    )
    return (
        rows.join(hot_groups, key, "anti")
        .join(groups, key, "left")
        .unionByName(rows.join(hot_groups, key))
    )


def first_per_group(docs: DataFrame, group_key: Column, id_col: str) -> DataFrame:
    """Return each `group` and its full `row` with the smallest id, nulls last. Aggregates partially before the shuffle."""
    keyed_rows = docs.select(
        group_key.alias("group"), F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    sort_key = F.struct(F.isnull("id"), "id", F.xxhash64(F.col("row").cast("string")))
    return keyed_rows.groupBy("group").agg(F.min_by("row", sort_key).alias("row"))
