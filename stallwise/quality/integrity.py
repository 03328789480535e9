"""Referential integrity and reconciliation checks across the cleaned tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.arithmetic import MONEY_TOTAL_TYPE, zero_if_null, sum_or_zero
from stallwise.operators.joins import union_by_name

# Maps each join key to the (source, target) table pairs in which every source row should have a match in the target.
FOREIGN_KEYS = {
    "customer_id": [("orders", "customers")],
    "product_id": [("items", "products")],
    "seller_id": [("items", "sellers")],
    "order_id": [
        ("items", "orders"),
        ("payments", "orders"),
        ("reviews", "orders"),
        ("orders", "items"),
        ("orders", "payments"),
        ("orders", "reviews"),
    ],
}


def _count_unmatched_rows(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    table_names = sorted(
        {name for table_pair in FOREIGN_KEYS[key] for name in table_pair}
    )
    rows_per_key = (
        union_by_name(
            tables[name].select(key, F.lit(True).alias(name)) for name in table_names
        )
        .groupBy(key)
        .agg(*[F.count(name).alias(name) for name in table_names])
    )
    summaries = []
    for source, target in FOREIGN_KEYS[key]:
        source_count = F.col(source)
        is_unmatched = (
            F.col(key).isNotNull() & (source_count > 0) & (F.col(target) == 0)
        )
        summaries.append(
            F.struct(
                F.lit(source).alias("from_table"),
                F.lit(target).alias("to_table"),
                zero_if_null(F.sum(source_count)).alias("total_rows"),
                zero_if_null(F.sum(F.when(F.col(key).isNull(), source_count))).alias(
                    "null_key_rows"
                ),
                zero_if_null(F.sum(F.when(is_unmatched, source_count))).alias(
                    "unmatched_rows"
                ),
                F.count_if(is_unmatched).alias("unmatched_keys"),
            )
        )
    return rows_per_key.agg(F.array(*summaries).alias("rows")).select(F.inline("rows"))


def build_unmatched_keys_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with a null or unmatched join key for each table relationship.

    All relationships on a key share one aggregation that counts each key value in every table, which avoids joins.
    """
    return union_by_name(_count_unmatched_rows(key, tables) for key in FOREIGN_KEYS)


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile the billed amount (price plus freight) with the paid amount for each order with a non-null ID."""
    billed = items.groupBy("order_id").agg(
        sum_or_zero(zero_if_null("price") + zero_if_null("freight_value")).alias(
            "billed"
        )
    )
    paid = payments.groupBy("order_id").agg(sum_or_zero("payment_value").alias("paid"))
    difference = (F.col("paid") - F.col("billed")).cast(MONEY_TOTAL_TYPE)
    outcome = (
        F.when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payments")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.select("order_id")
        .dropna()
        .join(billed, "order_id", "left")
        .join(paid, "order_id", "left")
        .withColumns({"difference": difference, "outcome": outcome})
    )
