"""Percentages, medians and histograms. Each pre-aggregates by value, so a frequent value takes only one row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.arithmetic import zero_if_null, percent, rounded_percent
from stallwise.operators.ranking import with_running_totals
from stallwise.session import pin, create_local_df


def with_percentage(
    counts: DataFrame, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's `percentage` of the total count, overall or within `by`. The groups are counted only once."""
    total = (
        F.sum(count_col).over(Window.partitionBy(*by))
        if by
        else counts.agg(F.sum(count_col)).scalar()
    )
    return counts.withColumn("percentage", percent(F.col(count_col), total))


def with_rounded_percentage(counts: DataFrame, count_col: str) -> DataFrame:
    """Add `percentage`, rounded to one decimal place. Runs in a single task, so use only for a few fixed categories."""
    return counts.withColumn(
        "percentage",
        rounded_percent(F.col(count_col), F.sum(count_col).over(Window.partitionBy())),
    )


def compute_value_distribution(
    df: DataFrame, value_col: Column | str, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and percentage of each value, including null, most frequent first."""
    counts = df.groupBy(value_col, *by).agg(F.count("*").alias(count_col))
    return with_percentage(counts, count_col, by).orderBy(
        F.desc(count_col), counts.columns[0]
    )


def _compute_cumulative_counts(
    df: DataFrame, columns: Sequence[str], weight: Column
) -> DataFrame:
    """Return the weighted count (`rows`), running count and total for each `measure` (column) and non-null `value`."""
    frequencies = (
        df.unpivot(weight.alias("weight"), list(columns), "measure", "value")
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(F.sum("weight").alias("rows"))
    )
    return with_running_totals(frequencies, ["rows"], [F.col("value")], by=["measure"])


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], weight: str
) -> dict[str, float]:
    """Return the exact median of each column that has non-null values, counting every row `weight` times.

    For an even count, the two middle values are averaged. Spark's built-in median is avoided because it collects all
    distinct values in a single task.
    """
    midpoint_offset = 2 * F.col("running_rows") - F.col("total_rows")
    lower = F.min(F.when(midpoint_offset >= 0, F.col("value")))
    upper = F.min(F.when(midpoint_offset > 0, F.col("value")))
    medians = (
        _compute_cumulative_counts(df, columns, F.col(weight))
        .groupBy("measure")
        .agg(lower / 2 + upper / 2)
    )
    return dict(medians.collect())


def compute_histogram(
    df: DataFrame, column: str, num_bins: int, count_col: str
) -> DataFrame:
    """Compute an equal-width histogram of an integer column from its minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. The range of a constant column is
    padded by 0.5 on each side. Binning uses integer arithmetic, so rounding never moves an edge value to a lower bin.
    """
    counts = pin(
        df.groupBy(F.col(column).cast("long").alias("value")).agg(
            F.count("*").alias(count_col)
        )
    ).dropna()
    min_value, max_value = counts.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return create_local_df(
            df.sparkSession,
            [],
            f"bin int, lower_bound double, upper_bound double, {count_col} long",
        )

    # Scale the range by 2 so that edges padded by 0.5 remain integers.
    start, width = (
        (2 * min_value, 2 * (max_value - min_value))
        if min_value < max_value
        else (2 * min_value - 1, 2)
    )
    bin_index = F.call_function(
        "div", (2 * F.col("value") - start) * num_bins, F.lit(width)
    )
    bin_counts = counts.groupBy(
        F.least(bin_index, F.lit(num_bins - 1)).alias("id")
    ).agg(F.sum(count_col).alias(count_col))

    def get_bin_edge(index: Column) -> Column:
        return (start * num_bins + index * width) / (2 * num_bins)

    return (
        df.sparkSession.range(num_bins)
        .join(F.broadcast(bin_counts), "id", "left")
        .select(
            (F.col("id") + 1).cast("int").alias("bin"),
            get_bin_edge(F.col("id")).alias("lower_bound"),
            get_bin_edge(F.col("id") + 1).alias("upper_bound"),
            zero_if_null(count_col).alias(count_col),
        )
    )
