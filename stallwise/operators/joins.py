"""Skew-aware joins for data in which a few keys account for a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.session import get_shuffle_partitions, create_local_df

MIN_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_HOT_KEY_LIMIT = 1_000
_HOT_KEYS_PER_PARTITION = 4


def can_auto_broadcast(rows: DataFrame) -> bool:
    """Check whether the plan's estimated size is within Spark's auto-broadcast threshold, without triggering a job."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def hot_keys(rows: DataFrame, key: str, min_rows: int = MIN_HOT_KEY_ROWS) -> set:
    """Estimate from a sample which keys, including null, have at least `min_rows` rows and a large share of all rows.

    The share threshold is the smaller of 0.1% of all rows and a quarter of a shuffle partition, which bounds the
    number of hot keys.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    max_keys = max(
        _MIN_HOT_KEY_LIMIT,
        _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
    )
    counts = (
        rows.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key))
    )
    top_counts = (
        counts.filter(F.col("_rows") >= min_rows * fraction)
        .orderBy(F.desc("_rows"))
        .take(max_keys)
    )
    sample_size = sum(count for _, count, is_total in top_counts if is_total)
    return {
        value
        for value, count, is_total in top_counts
        if not is_total and count * max_keys > sample_size
    }


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left join `facts` to a `lookup` table that has at most one row per join key.

    Fact rows with hot keys avoid the shuffle through a broadcast of just those keys' lookup rows. All other rows use
    a regular join, so the hot key estimate affects only performance, never the result. Spark's built-in skew handling
    does not cover this case: it needs a new shuffle on both sides, and a deduplicated lookup is not shuffled again.

    Unless `lookup` is small enough to broadcast, `facts` is read more than once and should be a scan or pinned.
    """
    skewed_keys = (
        set() if can_auto_broadcast(lookup) else hot_keys(facts, key, min_hot_rows)
    )
    non_null_skewed_keys = sorted(skewed_keys - {None})
    if not (skewed_keys if how == "left" else non_null_skewed_keys):
        return facts.join(lookup, key, how)
    is_skewed = F.col(key).isNull() | F.col(key).isin(non_null_skewed_keys)
    broadcast_joined = facts.filter(is_skewed).join(
        F.broadcast(lookup.filter(is_skewed)), key, how
    )
    shuffle_joined = facts.filter(~is_skewed).join(lookup, key, how)
    return shuffle_joined.unionByName(broadcast_joined)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_metrics(*metric_dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, or one row per `by` group."""
    combined = union_by_name(metric_dfs)
    return combined.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in combined.columns if name not in by]
    )


def reindex_by_labels(df: DataFrame, key: str, labels: Iterable[str]) -> DataFrame:
    """Reindex `df` to one row for each of a few fixed labels, with nulls for labels that have no match."""
    labels_df = create_local_df(
        df.sparkSession, [(label,) for label in labels], f"{key} string"
    )
    return labels_df.join(df, key, "left")
