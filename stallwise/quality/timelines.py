"""Checks for inconsistent order statuses and timestamps, which distort the funnel and delivery reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.facts import (
    PROMISED_AT,
    PURCHASED_AT,
    RECEIVED_AT,
    SHIPPED_AT,
    is_delivered,
)


def order_timeline_conflicts(orders: DataFrame) -> DataFrame:
    """Return one row per order and `conflict`. Null timestamps are never flagged as out of sequence."""
    purchased_at = F.col(PURCHASED_AT)
    shipped_at = F.col(SHIPPED_AT)
    received_at = F.col(RECEIVED_AT)
    checks = {
        "approved_before_purchase": F.col("order_approved_at") < purchased_at,
        "shipped_before_purchase": shipped_at < purchased_at,
        "promised_before_purchase": F.col(PROMISED_AT).cast("date")
        < purchased_at.cast("date"),
        "received_before_purchase": received_at < purchased_at,
        "received_before_shipping": received_at < shipped_at,
        "delivered_without_receipt": is_delivered() & received_at.isNull(),
        "received_but_not_delivered": ~is_delivered().eqNullSafe(True)
        & received_at.isNotNull(),
        "shipped_without_carrier_date": (F.col("order_status") == "shipped")
        & shipped_at.isNull(),
    }
    conflict = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return orders.select("order_id", "order_status", conflict.alias("conflict")).dropna(
        subset="conflict"
    )
