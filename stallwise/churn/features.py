"""Behavioural features for churn prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.churn.labels import (
    CHURN_AFTER_DAYS,
    last_purchase_date,
    with_churn_label,
)
from stallwise.facts import (
    PURCHASED_AT,
    RECEIVED_AT,
    SALE_COLUMNS,
    is_delivered,
    aggregate_items_by_order,
    aggregate_reviews_by_order,
)
from stallwise.functions.arithmetic import zero_if_null, safe_divide, sum_or_zero
from stallwise.session import pin
from stallwise.warehouse import Warehouse

# Never add recency here: it defines the label, so it would cause target leakage.
FEATURE_COLUMNS = (
    "order_frequency",
    "total_spend",
    "avg_order_value",
    "avg_review_score",
    "avg_installments",
)


def build_order_activity(warehouse: Warehouse) -> DataFrame:
    """Join every order to its item, review and payment aggregates. All four inputs share one partitioning."""
    installments = (
        warehouse["payments"]
        .groupBy("order_id")
        .agg(
            F.sum("payment_installments").alias("installments"),
            F.count("payment_installments").alias("payments"),
        )
    )
    return (
        warehouse["orders"]
        .select(*SALE_COLUMNS)
        .join(aggregate_items_by_order(warehouse["items"]), "order_id", "left")
        .join(aggregate_reviews_by_order(warehouse["reviews"]), "order_id", "left")
        .join(installments, "order_id", "left")
    )


def aggregate_customer_features(order_activity: DataFrame) -> DataFrame:
    """Aggregate `build_order_activity` output into features and last purchase date per `customer_id`, including null.

    Frequency and spend cover delivered orders only, and `avg_order_value` is their mean item price. Review scores and
    installments are averaged over orders of any status. Features with no data default to 0.
    """
    delivered_revenue = F.when(is_delivered(), F.col("revenue"))
    priced_item_count = F.when(is_delivered(), F.col("priced_rows"))
    return order_activity.groupBy("customer_id").agg(
        F.count(F.when(is_delivered(), F.col("order_id"))).alias("order_frequency"),
        sum_or_zero(delivered_revenue).alias("total_spend"),
        zero_if_null(
            safe_divide(F.sum(delivered_revenue), F.sum(priced_item_count))
        ).alias("avg_order_value"),
        zero_if_null(safe_divide(F.sum("score_sum"), F.sum("scored_rows"))).alias(
            "avg_review_score"
        ),
        zero_if_null(safe_divide(F.sum("installments"), F.sum("payments"))).alias(
            "avg_installments"
        ),
        last_purchase_date(),
    )


def build_unlabelled_features(warehouse: Warehouse) -> DataFrame:
    """Return the five features needed for scoring, for each non-null `customer_id`."""
    return (
        aggregate_customer_features(build_order_activity(warehouse))
        .dropna(subset="customer_id")
        .select("customer_id", *FEATURE_COLUMNS)
    )


def build_labelled_customers(
    order_activity: DataFrame, churn_after_days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Return features, recency and label per non-null `customer_id`. The features are materialised for cheap reuse."""
    return with_churn_label(
        pin(aggregate_customer_features(order_activity)), churn_after_days
    )


def build_churn_features(
    warehouse: Warehouse, churn_after_days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Build the model input: each customer's five features and label, excluding recency."""
    return build_labelled_customers(
        build_order_activity(warehouse), churn_after_days
    ).select("customer_id", *FEATURE_COLUMNS, "churned")


def build_point_in_time_features(
    warehouse: Warehouse,
    churn_after_days: int = CHURN_AFTER_DAYS,
    periods_back: int = 0,
) -> DataFrame:
    """Build features as of the start of a churn period, labelled by each customer's activity during that period.

    In `build_churn_features`, a recent order both raises the frequency and determines the label, and this leakage
    inflates model metrics. Here only orders, deliveries and reviews up to the cutoff count, and customers acquired
    later are excluded. A period lasts `churn_after_days` + 1 days and ends `periods_back` periods before the latest
    purchase.
    """
    orders = warehouse.sharing("orders", (*SALE_COLUMNS, RECEIVED_AT))["orders"]
    reviews = warehouse["reviews"]
    period = F.make_dt_interval(F.lit(churn_after_days + 1))
    period_end = orders.agg(F.max(PURCHASED_AT)).scalar() - period * periods_back

    def occurred_by_cutoff(timestamp_column: str) -> Column:
        return F.col(timestamp_column) <= period_end - period

    status_at_cutoff = F.when(occurred_by_cutoff(RECEIVED_AT), F.col("order_status"))
    snapshot = warehouse.replacing(
        orders=orders.filter(occurred_by_cutoff(PURCHASED_AT)).withColumn(
            "order_status", status_at_cutoff
        ),
        reviews=reviews.filter(occurred_by_cutoff("review_answer_timestamp")),
    )
    last_purchases = (
        orders.filter(F.col(PURCHASED_AT) <= period_end)
        .groupBy("customer_id")
        .agg(F.max(PURCHASED_AT).alias("last"))
    )
    features = aggregate_customer_features(build_order_activity(snapshot)).join(
        last_purchases, "customer_id"
    )
    return features.select(
        "customer_id",
        *FEATURE_COLUMNS,
        occurred_by_cutoff("last").cast("int").alias("churned")
    )
