"""Churn labels and class balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.facts import PURCHASED_AT
from stallwise.functions.arithmetic import percent
from stallwise.functions.dates import elapsed_days
from stallwise.session import pin

CHURN_AFTER_DAYS = 180
# Class weight for churned customers in the boosted model. Retained customers have weight 1.
BOOSTING_CHURN_WEIGHT = 5.0


def last_purchase_date() -> Column:
    """Return the aggregate expression for a customer's `last_purchase_date`, regardless of order status."""
    return F.max(PURCHASED_AT).alias("last_purchase_date")


def with_churn_label(
    customers: DataFrame, churn_after_days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Add `days_since_purchase` and `churned`, relative to the latest purchase in the table rather than today.

    The row with a null `customer_id` contributes to that reference time and is then dropped. Customers without a
    purchase timestamp are labelled as retained.
    """
    recency_days = elapsed_days(
        F.col("last_purchase_date"), customers.agg(F.max("last_purchase_date")).scalar()
    )
    return (
        customers.dropna(subset="customer_id")
        .withColumn("days_since_purchase", recency_days)
        .withColumn(
            "churned",
            F.when(F.col("days_since_purchase") > churn_after_days, 1).otherwise(0),
        )
    )


def churn_labels(
    orders: DataFrame, churn_after_days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Return each customer's last purchase date and whether it is more than `churn_after_days` whole days old."""
    return with_churn_label(
        pin(orders.groupBy("customer_id").agg(last_purchase_date())), churn_after_days
    )


def compute_class_balance(labelled_customers: DataFrame) -> DataFrame:
    """Return the customer count, percentage and training weights of each class."""
    class_counts = labelled_customers.groupBy("churned").agg(
        F.count("*").alias("customers")
    )
    class_size = F.col("customers")
    total_customers = class_counts.agg(F.sum("customers")).scalar()
    return class_counts.withColumn("everyone", total_customers).select(
        "churned",
        "customers",
        percent(class_size, F.col("everyone")).alias("percentage"),
        (F.col("everyone") / (2 * class_size)).alias("balanced_weight"),
        F.when(F.col("churned") == 1, BOOSTING_CHURN_WEIGHT)
        .otherwise(1.0)
        .alias("boosting_weight"),
    )
