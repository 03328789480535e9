"""CSV export readers that preserve record boundaries, column alignment and field contents."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stallwise.functions.text import quoted
from stallwise.session import clone_session
from stallwise.sources.schemas import ExportSpec

# Field values that are read as null, whether quoted or not.
MISSING_VALUE_TOKENS = ("", "NA", "N/A", "null", "NaN")
FILE_POSITION_COLUMNS = ("_path", "_block", "_serial")

_MAX_HEADER_CHARS = 16_384
_FILE_SIZE_UPPER_BOUND = 2**42
# Each partition's `monotonically_increasing_id` starts at a multiple of this.
_IDS_PER_PARTITION = 2**33


class CsvLayout(NamedTuple):
    """The column names and line separator of a CSV file, inferred from its header line."""

    columns: tuple[str, ...]
    line_end: str

    @property
    def schema(self) -> str:
        return ", ".join(f"{quoted(name)} string" for name in self.columns)

    @property
    def options(self) -> dict[str, str]:
        """CSV reader options for this layout.

        Quotes are escaped by doubling. Setting `lineSep` stops Spark from normalising line breaks in quoted fields.
        """
        strict_options = {"mode": "FAILFAST", "columnPruning": "false"}
        return {
            "lineSep": self.line_end,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            **strict_options,
        }


def file_position_columns() -> dict[str, Column]:
    """Return columns for a row's source file and its order within that file. Apply them directly to the scan."""
    return dict(
        zip(
            FILE_POSITION_COLUMNS,
            (
                F.input_file_name(),
                F.input_file_block_start(),
                F.monotonically_increasing_id(),
            ),
        )
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _null_if_missing(name: str) -> Column:
    return F.expr(f"if({quoted(name)} IN {MISSING_VALUE_TOKENS}, NULL, {quoted(name)})")


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _read_file_prefixes(spark: SparkSession, path: str) -> DataFrame:
    """Read the start of each file into its own partition, split on commas since the line separator is not yet known.

    Spark may keep sending rows to a Python task that has stopped reading, so the token count is capped at the maximum
    a header can contain.
    """
    session = clone_session(spark)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", _FILE_SIZE_UPPER_BOUND)
    session.conf.set("spark.sql.files.openCostInBytes", _FILE_SIZE_UPPER_BOUND)
    tokens = (
        _recursive_reader(session)
        .text(_escape_glob(path), lineSep=",")
        .select("value", "_metadata.file_path")
    )
    return tokens.filter(
        F.monotonically_increasing_id() % _IDS_PER_PARTITION <= _MAX_HEADER_CHARS
    )


def _read_header_lines(spark: SparkSession, path: str) -> RDD:
    """Return an RDD of (header line including its line separator, file path) pairs, skipping empty files."""

    def extract_header_line(tokens: Iterator[tuple[str, str]]) -> list[tuple[str, str]]:
        prefix = ""
        for token, file_path in tokens:
            prefix = f"{prefix}{token},".lstrip("\r\n")
            if "\r" in prefix or "\n" in prefix or len(prefix) > _MAX_HEADER_CHARS:
                break
        line = re.match(r"[^\r\n]*(\r\n|\r|\n)?", prefix[:-1])[0]
        return [(line[:_MAX_HEADER_CHARS], unquote(file_path))] if line else []

    return _read_file_prefixes(spark, path).rdd.mapPartitions(extract_header_line)


def _layout(header_line: str, file_path: str, export: ExportSpec) -> CsvLayout:
    header = header_line.rstrip("\r\n")
    if len(header) >= _MAX_HEADER_CHARS:
        raise ValueError(f"{file_path} does not start with a header line")
    columns = next(csv.reader([header]))
    export.check_columns(columns, file_path)
    return CsvLayout(tuple(columns), header_line[len(header) :] or "\n")


def scan_csv(
    spark: SparkSession, path: str, export: ExportSpec, multi_line: bool = True
) -> list[DataFrame]:
    """Read a CSV file or folder as string columns plus `file_position_columns`, returning one DataFrame per layout.

    Spark applies a schema by position, so the headers are validated against the export spec first, and each layout
    gets a schema in its own column order. Empty files are skipped, and a record with the wrong number of fields fails
    the read. Since a record may span lines, each file is parsed by a single task regardless of size. Disable
    `multi_line` if no field contains a line break, so that Spark can split files across tasks.
    """
    header_lines = _read_header_lines(spark, path)
    sample_file_by_header = header_lines.reduceByKeyLocally(min)
    if not sample_file_by_header:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    layouts = {
        line: _layout(line, file_path, export)
        for line, file_path in sample_file_by_header.items()
    }
    paths_by_layout = defaultdict(list)
    for line, file_path in (
        header_lines.collect() if len(layouts) > 1 else [(*layouts, path)]
    ):
        paths_by_layout[layouts[line]].append(_escape_glob(file_path))

    scans = []
    for layout, paths in paths_by_layout.items():
        reader = (
            _recursive_reader(spark)
            .schema(layout.schema)
            .options(header=True, multiLine=multi_line, **layout.options)
        )
        df = reader.csv(paths).withColumns(file_position_columns())
        scans.append(
            df.withColumns({name: _null_if_missing(name) for name in layout.columns})
        )
    return scans


def stream_csv(
    spark: SparkSession, reader: DataStreamReader, folder: str, export: ExportSpec
) -> DataFrame:
    """Stream a folder of CSV files, parsing them like `scan_csv` and selecting only the declared columns.

    The stream uses the layout of the folder's first file, or the declared layout if the folder is empty. A file with
    a different header fails the stream instead of producing misaligned columns.
    """
    files_df = _recursive_reader(spark).format("binaryFile").load(_escape_glob(folder))
    (first_path,) = files_df.filter("length > 0").agg(F.min("path")).first()
    headers = _read_header_lines(spark, first_path).collect() if first_path else []
    layout = (
        _layout(*headers[0], export)
        if headers
        else CsvLayout(tuple(export.schema.names), "\n")
    )
    reader = reader.schema(layout.schema).options(
        header=True, enforceSchema=False, multiLine=True, **layout.options
    )
    column_exprs = defaultdict(
        lambda: F.lit(None), {name: _null_if_missing(name) for name in layout.columns}
    )
    declared_cols = [
        column_exprs[field.name].cast(field.dataType).alias(field.name)
        for field in export.schema
    ]
    return reader.csv(folder).select(declared_cols)
