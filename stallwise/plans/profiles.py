"""Customer profile table used to target retention campaigns."""

from pyspark.sql import DataFrame

from stallwise.churn.features import build_labelled_customers, build_order_activity
from stallwise.churn.rules import with_rule_score
from stallwise.facts import is_delivered
from stallwise.reports.customer_value import customer_lifetime_value, rfm_segments
from stallwise.session import run_in_parallel, pin
from stallwise.sources.tables import replace_table
from stallwise.warehouse import Warehouse


def refresh_customer_profiles(warehouse: Warehouse, target: str) -> DataFrame:
    """Write the state, value segments and churn risk of every customer with an order.

    Segments are null for customers with no sales.
    """
    activity = pin(build_order_activity(warehouse))
    order_sales = activity.filter(is_delivered()).dropna(subset="item_rows")
    builders = {
        "risk": lambda: with_rule_score(build_labelled_customers(activity)),
        "value": lambda: customer_lifetime_value(order_sales).select(
            "customer_id", "clv_segment"
        ),
        "rfm": lambda: rfm_segments(order_sales).withColumnRenamed(
            "segment", "rfm_segment"
        ),
    }
    churn_risk, clv, rfm = run_in_parallel(
        activity.sparkSession, lambda name: builders[name](), builders
    ).values()
    profiles = (
        churn_risk.join(
            warehouse["customers"].select("customer_id", "customer_state"),
            "customer_id",
            "left",
        )
        .join(clv, "customer_id", "left")
        .join(rfm, "customer_id", "left")
        .select(
            "customer_id",
            "customer_state",
            "total_spend",
            "days_since_purchase",
            "churned",
            "clv_segment",
            "rfm_segment",
            "score",
            "risk_band",
        )
    )
    return replace_table(profiles, target, "customer_profile")
