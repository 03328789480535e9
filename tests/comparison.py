"""Helpers for comparing results with each other and with their SQL definitions."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallwise.sources.schemas import EXPORTS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the exports in a folder and return the schema, with Spark type names, and the rows."""
    with duckdb.connect() as connection:
        for export in EXPORTS.values():
            path = Path(folder, f"{export.file_stem}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {export.file_stem} AS FROM '{file_pattern}'"
            )
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return dtypes, connection.execute(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists contain the same rows in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a SQL query over the same exports."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan, without the AQE initial plan sections."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth < skip_depth:
            skip_depth = None
        if skip_depth is None and "== Initial Plan ==" in line:
            skip_depth = depth
        if skip_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)
