"""Customer identity resolution. Without it, a person who opens another account appears as both churned and new."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.dedup import first_per_key
from stallwise.operators.joins import lookup_join

PERSON_ID_COLUMN = "customer_unique_id"


def _drop_null_ids(customers: DataFrame) -> DataFrame:
    return customers.dropna(subset=["customer_id", PERSON_ID_COLUMN])


def resolve_order_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace each order's `customer_id` with the account's person id, or null if there is no match."""
    id_mapping = _drop_null_ids(customers).select(
        "customer_id", F.col(PERSON_ID_COLUMN).alias("_person")
    )
    resolved_orders = lookup_join(orders, id_mapping, "customer_id", "left").withColumn(
        "customer_id", F.col("_person")
    )
    return resolved_orders.drop("_person")


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per person, with the person id as `customer_id` and the address of their lowest-id account."""
    return first_per_key(
        _drop_null_ids(customers), PERSON_ID_COLUMN, "customer_id"
    ).withColumn("customer_id", F.col(PERSON_ID_COLUMN))
