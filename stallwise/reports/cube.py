"""Sales for every combination of dashboard filters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.cleaning.tables import CATEGORY_COLUMN
from stallwise.facts import PURCHASED_AT, is_delivered
from stallwise.functions.arithmetic import sum_or_zero
from stallwise.functions.dates import month_label, month_start
from stallwise.operators.joins import lookup_join

DIMENSIONS = {
    "by_month": "month",
    "by_state": "customer_state",
    "by_category": "category",
}


def _is_first(partition_cols: list[str], order_cols: list[str]) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        == 1
    )


def _build_base_cuboid(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales at the finest grain: month, state and category.

    To make the rollup counts additive, an order or customer that spans several cells is counted only in the first.
    The windows run on pre-aggregated rows: one per order and category, and one per customer, month and category.
    """
    categories = products.select("product_id", F.col(CATEGORY_COLUMN).alias("category"))
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id", "customer_id", month_start(F.col(PURCHASED_AT)).alias("month")
    )
    order_category_totals = (
        lookup_join(
            items.select("order_id", "product_id", "price"),
            categories,
            "product_id",
            "left",
        )
        .groupBy("order_id", "category")
        .agg(F.sum("price").alias("revenue"))
        .join(delivered_orders, "order_id")
        .withColumn("opens_order", _is_first(["order_id"], ["category"]))
    )
    first_row_flags = {
        "customers": _is_first(["customer_id"], ["month", "category"]),
        "month_customers": _is_first(["customer_id", "month"], ["category"]),
        "category_customers": _is_first(["customer_id", "category"], ["month"]),
    }
    customer_cell_totals = (
        order_category_totals.groupBy("customer_id", "month", "category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_if("opens_order").alias("orders"),
            F.count("*").alias("category_orders"),
        )
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .withColumns(first_row_flags)
    )
    return customer_cell_totals.groupBy(*DIMENSIONS.values()).agg(
        *[F.sum(name).alias(name) for name in ("revenue", "orders", "category_orders")],
        *[
            F.count(F.when(F.col(name), F.col("customer_id"))).alias(name)
            for name in first_row_flags
        ],
        F.count("customer_id").alias("cell_customers"),
    )


def sales_cube(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue and exact distinct order and customer counts for all eight grouping sets of the dimensions.

    A plain cube with two distinct counts would shuffle 24 copies of every sale. Since an order has one month and one
    customer, and a customer has one state, a few additive counts cover every grouping set, so the cube can run on
    pre-aggregated totals.
    """
    base_cuboid = _build_base_cuboid(orders, items, customers, products).withColumn(
        "month", month_label(F.col("month"))
    )
    grouping_flags = {
        flag: F.grouping(dimension) == 0 for flag, dimension in DIMENSIONS.items()
    }
    distinct_orders = F.when(
        grouping_flags["by_category"], F.sum("category_orders")
    ).otherwise(F.sum("orders"))
    distinct_customers = (
        F.when(
            grouping_flags["by_month"] & grouping_flags["by_category"],
            F.sum("cell_customers"),
        )
        .when(grouping_flags["by_month"], F.sum("month_customers"))
        .when(grouping_flags["by_category"], F.sum("category_customers"))
        .otherwise(F.sum("customers"))
    )
    cube = base_cuboid.cube(*DIMENSIONS.values()).agg(
        *[is_grouped.alias(flag) for flag, is_grouped in grouping_flags.items()],
        sum_or_zero("revenue").alias("revenue"),
        distinct_orders.alias("orders"),
        distinct_customers.alias("customers"),
    )
    return cube.select(
        *DIMENSIONS, *DIMENSIONS.values(), "revenue", "orders", "customers"
    )
