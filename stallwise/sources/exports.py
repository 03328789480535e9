"""Readers for raw exports in CSV or Parquet format."""

from collections.abc import Collection, Mapping
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.text import quoted
from stallwise.operators.joins import union_by_name
from stallwise.sources.csv_files import (
    FILE_POSITION_COLUMNS,
    file_position_columns,
    scan_csv,
)
from stallwise.sources.files import HadoopFileSystem
from stallwise.sources.schemas import EXPORTS, SOURCE_ROW, ExportSpec

_SUFFIXES = (".parquet", ".csv", ".csv.gz")


def _source_row_order(spark: SparkSession, path: str) -> Column:
    """Return a sort key that orders rows by file path, relative to `path`, and then by position within the file."""
    depth = urlparse(HadoopFileSystem(spark).qualified(path)).path.count("/")
    relative_path = F.regexp_replace(
        "_path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]*){{{depth}}}", ""
    )
    return F.struct(relative_path.alias("file"), "_block", "_serial")


def read_export(
    spark: SparkSession, path: str, export: ExportSpec, multi_line: bool = True
) -> DataFrame:
    """Read an export by column name, returning `source_row` followed by the declared and extra columns as strings.

    Paths ending in .parquet are read as Parquet and all others as CSV. A missing `source_row` falls back to file order.
    """
    if path.rstrip("/").endswith(".parquet"):
        parquet_df = spark.read.parquet(path)
        if parquet_df.schema == export.schema:
            return parquet_df
        export.check_columns(parquet_df.columns, path)
        scans = [parquet_df.withColumns(file_position_columns())]
    else:
        scans = scan_csv(spark, path, export, multi_line)

    df, source_row_flags = union_by_name(scans), {
        SOURCE_ROW in scan.columns for scan in scans
    }
    if export.key and len(source_row_flags) > 1:
        raise ValueError(f"only some files of {path} have the column {SOURCE_ROW}")
    if export.key:
        position = (
            F.col(SOURCE_ROW).cast("long")
            if all(source_row_flags)
            else _source_row_order(spark, path)
        )
        df = df.withColumn(SOURCE_ROW, position)

    extra_cols = [
        name
        for name in df.columns
        if name not in (*export.schema.names, *FILE_POSITION_COLUMNS)
    ]
    cast_exprs = [
        f"CAST({quoted(name) if name in df.columns else 'NULL'} AS STRING) AS {quoted(name)}"
        for name in (*export.columns, *extra_cols)
    ]
    return (
        df.selectExpr(SOURCE_ROW, *cast_exprs)
        if export.key
        else df.selectExpr(*cast_exprs)
    )


class RawExports:
    """The eight exports in a folder, each loaded lazily on first access.

    An export is a file or folder named raw_orders.csv, raw_orders.parquet, etc., unless overridden in `file_names`.
    Tables listed in `single_line` are CSV exports known to contain no quoted line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        single_line: Collection[str] = (),
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._file_names = file_names or {}
        self._single_line = single_line
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            multi_line = table not in self._single_line
            self._opened[table] = read_export(
                self.spark, self._path_of(table), EXPORTS[table], multi_line
            )
        return self._opened[table]

    def _path_of(self, table: str) -> str:
        default_names = [EXPORTS[table].file_stem + suffix for suffix in _SUFFIXES]
        candidate_names = (
            [self._file_names[table]] if table in self._file_names else default_names
        )
        for name in candidate_names:
            if self._files.exists(f"{self._folder}/{name}"):
                return f"{self._folder}/{name}"
        raise FileNotFoundError(
            f"{self._folder} has no {table} export: looked for {', '.join(candidate_names)}"
        )
