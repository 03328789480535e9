"""Quarantine for raw rows rejected during cleaning, with the rejection reason for each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.cleaning.tables import REQUIRED_IDS
from stallwise.functions.text import null_safe_key, quoted
from stallwise.operators.joins import lookup_join, union_by_name
from stallwise.session import run_in_parallel, pin
from stallwise.sources.exports import RawExports
from stallwise.sources.schemas import EXPORTS, SOURCE_ROW
from stallwise.sources.tables import write_table
from stallwise.sources.versions import Release
from stallwise.warehouse import TABLES

EXACT_REPEAT = "exact_repeat"
CONFLICTING_REPEAT = "conflicting_repeat"


def _get_rejection_reasons(table: str) -> list[str]:
    if table in REQUIRED_IDS:
        return [f"null_{column}" for column in REQUIRED_IDS[table]]
    return [EXACT_REPEAT, CONFLICTING_REPEAT]


def _find_rows_missing_ids(raw_df: DataFrame, table: str) -> DataFrame:
    checks = [
        F.when(F.col(column).isNull(), reason)
        for column, reason in zip(REQUIRED_IDS[table], _get_rejection_reasons(table))
    ]
    return raw_df.withColumn("reason", F.coalesce(*checks)).dropna(subset="reason")


def _find_duplicates(raw_df: DataFrame, key: str) -> DataFrame:
    """Return all rows except the first for each key. Column values are compared only for duplicated keys."""
    keyed = raw_df.withColumn("_key", null_safe_key(F.col(key)))
    duplicate_keys = (
        keyed.groupBy("_key")
        .agg(F.min(SOURCE_ROW).alias("_first"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    duplicate_rows = pin(lookup_join(keyed, duplicate_keys, "_key"))
    row_values = F.struct(
        *[quoted(name) for name in raw_df.columns if name != SOURCE_ROW]
    )
    is_first = F.col(SOURCE_ROW) == F.col("_first")
    first_rows = duplicate_rows.filter(is_first).select(
        "_key", row_values.alias("_kept")
    )
    reason = F.when(row_values == F.col("_kept"), EXACT_REPEAT).otherwise(
        CONFLICTING_REPEAT
    )
    return lookup_join(duplicate_rows.filter(~is_first), first_rows, "_key").select(
        *map(quoted, raw_df.columns), reason.alias("reason")
    )


def rejected_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the rows that cleaning drops from an export, with their raw values and a rejection `reason`."""
    return (
        _find_rows_missing_ids(raw_df, table)
        if table in REQUIRED_IDS
        else _find_duplicates(raw_df, EXPORTS[table].key)
    )


def quarantine_rejected_rows(
    spark: SparkSession, raw_tables: RawExports | Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Replace all quarantine tables in `target` in one release, and count the written rows by table and reason."""

    def quarantine_table(table: str) -> DataFrame:
        quarantined = write_table(
            release, f"rejected_{table}", rejected_rows(raw_tables[table], table)
        )
        count_exprs = [
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in _get_rejection_reasons(table)
        ]
        reason_counts = quarantined.agg(F.lit(table).alias("table_name"), *count_exprs)
        return reason_counts.unpivot(
            "table_name", _get_rejection_reasons(table), "reason", "rejected_rows"
        )

    with Release(spark, target) as release:
        return union_by_name(run_in_parallel(spark, quarantine_table, TABLES).values())
