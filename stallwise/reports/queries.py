"""Entry points that run each report on a folder containing a stored warehouse or raw exports."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.cleaning.persons import PERSON_ID_COLUMN
from stallwise.facts import (
    SALE_COLUMNS,
    aggregate_items_by_order,
    aggregate_sales_by_product,
)
from stallwise.reports import (
    cube,
    estimates,
)
from stallwise.session import new_run_path
from stallwise.sources.exports import RawExports
from stallwise.warehouse import open_warehouse


def delivered_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the sales fact table (one row per unit in a delivered order) to `target` for other reports to read."""
    return open_warehouse(spark, folder).store_sales(
        target or new_run_path(spark, "sales")
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, order counts and customer counts for every combination of month, state and category."""
    warehouse = open_warehouse(spark, folder)
    return cube.sales_cube(
        warehouse["orders"],
        warehouse["items"],
        warehouse["customers"],
        warehouse.product_categories,
    )


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts."""
    return estimates.approx_monthly_customers(open_warehouse(spark, folder)["orders"])


def approx_product_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate product measurement medians. Requires raw exports, since nulls are already imputed in a warehouse."""
    return estimates.approx_product_medians(RawExports(spark, folder)["products"])


def approx_clv_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer a value segment based on approximate spend quartiles."""
    return estimates.approx_clv_segments(open_warehouse(spark, folder).order_sales)


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery times per customer state."""
    warehouse = open_warehouse(spark, folder)
    return estimates.approx_delivery_percentiles(
        warehouse["orders"], warehouse["customers"]
    )
