"""Scalable ranks, ntiles and running totals.

An unpartitioned window sorts the whole table in a single task. These operators instead range-partition the rows into
consecutive slices. Each slice is numbered independently and then offset by the total of the preceding slices. The
offsets table has one row per partition and group, which bounds the size of the only cross-slice window and broadcast.

`order_by` must be unique within a group, so that tied values spread across slices and recomputation is deterministic.
`by` is intended for a few large groups, such as classes or models; for many small groups, use a regular window.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.session import pin


def _slice_id(by: Sequence[str]) -> Column:
    return F.struct(*by, F.spark_partition_id().alias("_partition"))


def _slice_totals(measure: str, by: Sequence[str]) -> tuple[Column, Column]:
    """Return window sums of `measure` over a group's preceding slices and all its slices, given one row per slice."""
    group_window = Window.partitionBy(*[F.col("_slice")[name] for name in by])
    return F.sum(measure).over(group_window.orderBy("_slice._partition")) - F.col(
        measure
    ), F.sum(measure).over(group_window)


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    return sorted_df.withColumns(
        {"_slice": _slice_id(by), "_serial": F.monotonically_increasing_id()}
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    sliced = pin(_sort_into_slices(df, order_by, by))
    preceding_total, group_total = _slice_totals("_rows", by)
    offsets = pin(
        sliced.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_slice",
            (preceding_total - F.col("_first")).alias("_shift"),
            group_total.alias("group_size"),
        )
    )
    position = F.col("_serial") + F.col("_shift")
    return sliced.join(F.broadcast(offsets), "_slice").select(
        *df.columns, position.alias("position"), "group_size"
    )


def _ntile_start_positions(num_tiles: int) -> list[Column]:
    """Return the start position of every ntile after the first."""
    base_size = F.call_function("div", F.col("group_size"), F.lit(num_tiles))
    remainder = F.col("group_size") % num_tiles
    return [
        base_size * tile + F.least(remainder, F.lit(tile))
        for tile in range(1, num_tiles)
    ]


def with_ntile(
    df: DataFrame, output_col: str, num_tiles: int, order_by: Sequence[Column]
) -> DataFrame:
    """Add SQL's NTILE: consecutive buckets numbered from 1 whose sizes differ by at most one, larger ones first."""
    boundary_flags = [
        (F.col("position") >= start).cast("int")
        for start in _ntile_start_positions(num_tiles)
    ]
    return with_position(df, order_by).select(
        *df.columns, sum(boundary_flags, F.lit(1)).alias(output_col)
    )


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], num_tiles: int, key: str
) -> DataFrame:
    """Add an ntile column per measure, as `with_ntile` does, sorting ascending and breaking ties by `key`.

    Measures must be exact, non-null numbers. A single sort of just the key and measures finds the ntile boundaries,
    and rows are then compared with those without a shuffle. `df` is read twice and should be pinned.
    """
    unpivoted = df.unpivot(
        key,
        [value.alias(name) for name, value in measures.items()],
        "_measure",
        "_value",
    )
    ranked = with_position(unpivoted, [F.col("_value"), F.col(key)], by=["_measure"])
    boundaries = ranked.filter(
        F.array_contains(F.array(*_ntile_start_positions(num_tiles)), F.col("position"))
    )
    ntile_cols = dict.fromkeys(measures, F.lit(1))
    for name, value, boundary_key in boundaries.select(
        "_measure", "_value", key
    ).collect():
        ntile_cols[name] += (
            (measures[name] > value)
            | (measures[name] == value) & (F.col(key) >= boundary_key)
        ).cast("int")
    return df.withColumns(ntile_cols)


def _partition_running_sum(measure: str) -> Column:
    """Return the running sum within each partition. Uses a UDF because a window would shuffle the slices again."""

    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in filter(len, batches):
            sums = pc.cumulative_sum_checked(batch, start=running_total)
            running_total = sums[-1]
            yield sums

    return F.arrow_udf(accumulate, "long").asNondeterministic()(
        F.col(measure).cast("long")
    )


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive `running_<measure>` and the group's `total_<measure>`. Measures must be non-null counts."""
    sliced = pin(
        _sort_into_slices(df, order_by, by).withColumns(
            {f"_sum_{name}": _partition_running_sum(name) for name in measures}
        )
    )
    offsets = sliced.groupBy("_slice").agg(
        *[F.sum(name).alias(name) for name in measures],
        *[
            F.min(F.col(f"_sum_{name}") - F.col(name)).alias(f"_shift_{name}")
            for name in measures
        ],
    )
    for name in measures:
        preceding_total, group_total = _slice_totals(name, by)
        offsets = offsets.withColumns(
            {
                f"_shift_{name}": preceding_total - F.col(f"_shift_{name}"),
                f"total_{name}": group_total,
            }
        )
    return sliced.join(F.broadcast(offsets.drop(*measures)), "_slice").select(
        *df.columns,
        *[
            (F.col(f"_sum_{name}") + F.col(f"_shift_{name}")).alias(f"running_{name}")
            for name in measures
        ],
        *[f"total_{name}" for name in measures],
    )


def top_k_per_group(
    df: DataFrame,
    rank_col: str,
    k: int,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. Each task emits only its local top `k` per group."""
    if by:
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return ranked.filter(F.col(rank_col) <= k)
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
