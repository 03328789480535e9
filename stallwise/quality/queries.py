"""Entry points that run each data quality report on a folder. The rejection and coercion reports need raw exports."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.quality import coercion, integrity, rejections, timelines
from stallwise.session import new_run_path
from stallwise.sources.exports import RawExports
from stallwise.sources.tables import count_rows_by_table
from stallwise.warehouse import TABLES, Warehouse, open_warehouse


def _get_tables_without_product_measures(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        name: warehouse.product_categories if name == "products" else warehouse[name]
        for name in TABLES
    }


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the seven cleaned tables."""
    return count_rows_by_table(
        _get_tables_without_product_measures(open_warehouse(spark, folder))
    )


def rejected_rows_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine the raw rows rejected during cleaning in `target`, and count them by table and reason."""
    quarantine_path = target or new_run_path(spark, "quarantine")
    return rejections.quarantine_rejected_rows(
        spark, RawExports(spark, folder), quarantine_path
    )


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, invalid and valid raw values of each typed column."""
    return coercion.build_coercion_report(RawExports(spark, folder))


def unmatched_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleaned rows that joins drop because their join key has no match."""
    return integrity.build_unmatched_keys_report(
        _get_tables_without_product_measures(open_warehouse(spark, folder))
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's billed and paid amounts and the difference between them."""
    warehouse = open_warehouse(spark, folder)
    return integrity.payment_reconciliation(
        warehouse["orders"], warehouse["items"], warehouse["payments"]
    )


def order_timeline_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose status and timestamps are inconsistent."""
    return timelines.order_timeline_conflicts(open_warehouse(spark, folder)["orders"])
