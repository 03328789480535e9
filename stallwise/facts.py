"""Business definitions shared by all reports: sales, delivery times and late deliveries.

Revenue is always the sum of item prices over delivered orders, excluding freight. Items, payments and reviews are
pre-aggregated to one row per order before joining to orders, which prevents join fan-out even for very large orders.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import elapsed_days, month_label, month_start
from stallwise.operators.joins import lookup_join

PURCHASED_AT = "order_purchase_timestamp"
SHIPPED_AT = "order_delivered_carrier_date"
RECEIVED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
# Order columns used by sales reports, and the additional ones used by delivery reports.
SALE_COLUMNS = ("order_id", "customer_id", "order_status", PURCHASED_AT)
DELIVERY_COLUMNS = (RECEIVED_AT, PROMISED_AT)
SCORE_COLUMNS = ("score_sum", "scored_rows")


def is_delivered() -> Column:
    """Return whether the order status is "delivered". The order's timestamps may be inconsistent with its status."""
    return F.col("order_status") == "delivered"


def delivery_days() -> Column:
    """Return the whole days from purchase to delivery."""
    return elapsed_days(F.col(PURCHASED_AT), F.col(RECEIVED_AT))


def delay_days() -> Column:
    """Return the whole days from estimated to actual delivery. A positive value means at least 24 hours late."""
    return elapsed_days(F.col(PROMISED_AT), F.col(RECEIVED_AT))


def on_time_status() -> Column:
    """Classify a delivery as "On Time" or "Late". Any delay or a missing estimate is late. Null until received."""
    received_at = F.col(RECEIVED_AT)
    return F.when(received_at <= F.col(PROMISED_AT), "On Time").when(
        received_at.isNotNull(), "Late"
    )


def aggregate_by_month(
    df: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by purchase `month`, formatted as yyyy-MM. Rows without a purchase timestamp are grouped under null."""
    monthly_df = df.groupBy(*by, month_start(F.col(PURCHASED_AT)).alias("month")).agg(
        *agg_exprs
    )
    return monthly_df.withColumn("month", month_label(F.col("month")))


def aggregate_by_state(
    df: DataFrame,
    customers: DataFrame | None,
    additive_measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute named sums or counts per non-null `customer_state`. `customers` can be None if `df` has that column."""
    agg_exprs = [measure.alias(name) for name, measure in additive_measures.items()]
    if customers is not None:
        df = (
            df.groupBy(*by, "customer_id")
            .agg(*agg_exprs)
            .join(customers, "customer_id")
        )
        agg_exprs = [F.sum(name).alias(name) for name in additive_measures]
    return (
        df.dropna(subset="customer_state")
        .groupBy(*by, "customer_state")
        .agg(*agg_exprs)
    )


def _item_aggregates() -> list[Column]:
    return [
        F.sum("price").alias("revenue"),
        F.count("*").alias("item_rows"),
        F.count("price").alias("priced_rows"),
    ]


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Compute `revenue` (null if all prices are null), `item_rows` and `priced_rows` per order."""
    return items.groupBy("order_id").agg(*_item_aggregates())


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Compute `score_sum`, `review_rows` and `scored_rows` per order."""
    return reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("*").alias("review_rows"),
        F.count("review_score").alias("scored_rows"),
    )


def first_purchases(
    orders: DataFrame, customer_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest purchase timestamp per non-null `customer_id`, with any `customer_columns` from `orders`."""
    valid_orders = orders.dropna(subset=["customer_id", PURCHASED_AT])
    return valid_orders.groupBy("customer_id", *customer_columns).agg(
        F.min(PURCHASED_AT).alias(PURCHASED_AT)
    )


def delivered_sales(
    orders: DataFrame, items: DataFrame, order_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the sales fact table: one row per item of a delivered order, with any extra `order_columns` appended."""
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id", "customer_id", PURCHASED_AT, *order_columns
    )
    order_items = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    return lookup_join(order_items, delivered_orders, "order_id").select(
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        PURCHASED_AT,
        month_label(F.col(PURCHASED_AT)).alias("month"),
        "price",
        "freight_value",
        *order_columns,
    )


def order_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per delivered order that has items, with its customer, purchase timestamp and item totals."""
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    return delivered_orders.join(aggregate_items_by_order(items), "order_id")


def roll_up_sales(sales: DataFrame, order_columns: Sequence[str] = ()) -> DataFrame:
    """Roll up an existing sales fact table to match `order_sales`, with any extra `order_columns`."""
    return sales.groupBy("order_id", "customer_id", PURCHASED_AT, *order_columns).agg(
        *_item_aggregates()
    )


def aggregate_sales_by_product(reviewed_sales: DataFrame) -> DataFrame:
    """Sum `price`, `score_sum` and `scored_rows` per product. The last two are null for products without reviews.

    An order's reviews are counted once for each of its items.
    """
    # Sum as doubles, because item count times review count can overflow a 64-bit integer for a very large order.
    score_aggs = [
        F.sum(F.col(name).cast("double")).alias(name) for name in SCORE_COLUMNS
    ]
    return reviewed_sales.groupBy("product_id").agg(
        F.sum("price").alias("price"), *score_aggs
    )
