"""Bucketed Parquet tables, which Spark can join and group on the bucket key without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.operators.joins import hot_keys, union_by_name
from stallwise.sources.files import HadoopFileSystem

# Subfolders written by `write_skew_aware_bucketed`. Other readers see them as `key_kind` partitions.
_BUCKETED = "key_kind=bucketed"
_NULL = "key_kind=null"
_HOT = "key_kind=hot"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only gets bucketing metadata from the catalog. The table is external, so dropping it leaves the files intact.
    """
    table_name = f"stallwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per non-empty bucket."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_external_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed` from a path or glob pattern."""
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {path!r}"
        )
        return spark.table(table_name)


def write_skew_aware_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int
) -> None:
    """Like `write_bucketed`, but write rows with hot keys separately, without a shuffle, to avoid skewed buckets."""
    skewed_keys = hot_keys(df, key)
    key_col = F.col(key)
    skew_predicates = {_NULL: key_col.isNull()} if None in skewed_keys else {}
    if skewed_keys - {None}:
        skew_predicates[_HOT] = key_col.isNotNull() & key_col.isin(
            sorted(skewed_keys - {None})
        )
    for partition, predicate in skew_predicates.items():
        df.filter(predicate).write.parquet(f"{path}/{partition}")
        df = df.filter(~predicate)
    write_bucketed(df, f"{path}/{_BUCKETED}", key, num_buckets)


def read_skew_aware_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_skew_aware_bucketed`.

    The null partition's key is a null literal, so a join on the key prunes that partition and needs no shuffle.
    A shuffle is still required if there is a hot-key partition.
    """
    dfs = [read_bucketed(spark, f"{path}/{_BUCKETED}", schema, key, num_buckets)]
    existing_partitions = HadoopFileSystem(spark).names(path)
    for partition, key_expr in {
        _NULL: F.lit(None).cast(schema[key].dataType),
        _HOT: F.col(key),
    }.items():
        if partition in existing_partitions:
            dfs.append(
                spark.read.schema(schema)
                .parquet(f"{path}/{partition}")
                .withColumn(key, key_expr)
            )
    return union_by_name(dfs)
