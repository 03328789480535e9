"""Read and write versioned tables. Each table is a folder of the same name that holds its versions as Parquet."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.joins import union_by_name
from stallwise.session import run_in_parallel
from stallwise.sources.versions import Release, VersionSnapshot

# The versioned dataset that holds a warehouse's loads. Each load is itself a folder of tables.
LOADS = "loads"


def write_table(release: Release, name: str, df: DataFrame) -> DataFrame:
    """Write a table to a release and return a DataFrame backed by the written files."""
    path = release.path(name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    release: Release, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write several tables to a release in parallel and return the stored tables."""
    return run_in_parallel(
        release.spark, lambda name: write_table(release, name, tables[name]), tables
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the table `name` in `folder` with `df` and return the stored table."""
    with Release(df.sparkSession, folder) as release:
        return write_table(release, name, df)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Replace several tables atomically and return the stored tables."""
    with Release(next(iter(tables.values())).sparkSession, folder) as release:
        return write_tables(release, tables)


def table_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, str]:
    """Resolve each table's current path from a consistent snapshot, checking the folder's current load first."""
    snapshots = [VersionSnapshot(spark, folder)]
    if load_path := snapshots[0].current(LOADS):
        snapshots.insert(0, VersionSnapshot(spark, load_path))
    paths = {
        name: next(
            filter(None, (snapshot.current(name) for snapshot in snapshots)), None
        )
        for name in names
    }
    if missing := [name for name, path in paths.items() if path is None]:
        raise FileNotFoundError(f"{folder} has no {', '.join(missing)}")
    return paths


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table's current version, a plain Parquet folder that any tool can read."""
    return table_paths(spark, folder, [name])[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table."""
    return spark.read.parquet(table_path(spark, folder, name))


def count_rows_by_table(
    tables: Mapping[str, DataFrame],
    name_col: str = "table_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `row_count` of each table, optionally grouped by `by`, with the table name in `name_col`."""
    row_count = F.count("*").alias("row_count")
    return union_by_name(
        df.groupBy(*by).agg(F.lit(name).alias(name_col), row_count)
        for name, df in tables.items()
    )
