"""Counts of values that are silently coerced to null during cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.cleaning.tables import TYPE_CASTS, cleaned_columns
from stallwise.operators.joins import union_by_name
from stallwise.sources.exports import RawExports


def _build_table_report(raw_df: DataFrame, table: str) -> DataFrame:
    summaries = []
    for column in TYPE_CASTS[table]:
        total_count = F.count("*")
        non_null_count = F.count(column)
        valid_count = F.count(cleaned_columns(table)[column])
        summaries.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                total_count.alias("total_rows"),
                (total_count - non_null_count).alias("null_rows"),
                (non_null_count - valid_count).alias("invalid_rows"),
                valid_count.alias("valid_rows"),
            )
        )
    return raw_df.agg(F.array(*summaries).alias("rows")).select(F.inline("rows"))


def build_coercion_report(
    raw_tables: RawExports | Mapping[str, DataFrame],
) -> DataFrame:
    """Count the null, invalid and valid raw values of each typed column. Each table is scanned once."""
    return union_by_name(
        _build_table_report(raw_tables[table], table) for table in TYPE_CASTS
    )
