"""Declared schemas for the eight raw marketplace exports."""

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

SOURCE_ROW = "source_row"

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASUREMENT_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
REVIEW_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")
REVIEW_TIMESTAMP_COLUMNS = ("review_creation_date", "review_answer_timestamp")


@dataclass(frozen=True)
class ExportSpec:
    """Specification of a raw export. All declared columns are strings.

    `optional` columns are not used in cleaning, so they may be missing. An export with a `key` may contain duplicate
    keys, and also has `source_row`, the row position used to keep the first occurrence during deduplication.
    """

    file_stem: str
    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    key: str | None = None

    @property
    def schema(self) -> StructType:
        source_row_fields = [StructField(SOURCE_ROW, LongType())] if self.key else []
        return StructType(
            source_row_fields
            + [StructField(name, StringType()) for name in self.columns]
        )

    def check_columns(self, actual_columns: list[str], source: str) -> None:
        """Raise ValueError if the source is missing a required column."""
        missing = [
            name
            for name in self.columns
            if name not in actual_columns and name not in self.optional
        ]
        if missing:
            raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


EXPORTS = {
    "orders": ExportSpec(
        "raw_orders",
        ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
        key="order_id",
    ),
    "items": ExportSpec(
        "raw_order_items",
        (
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
        ),
        optional=("order_item_id", "seller_id"),
    ),
    "customers": ExportSpec(
        "raw_customers",
        (
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ),
        optional=("customer_unique_id", "customer_zip_code_prefix"),
        key="customer_id",
    ),
    "products": ExportSpec(
        "raw_products",
        ("product_id", "product_category_name", *PRODUCT_MEASUREMENT_COLUMNS),
        key="product_id",
    ),
    "sellers": ExportSpec(
        "raw_sellers",
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        optional=("seller_zip_code_prefix",),
        key="seller_id",
    ),
    "payments": ExportSpec(
        "raw_payments",
        (
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
        ),
        optional=("payment_sequential",),
    ),
    "reviews": ExportSpec(
        "raw_reviews",
        (
            "review_id",
            "order_id",
            "review_score",
            *REVIEW_COMMENT_COLUMNS,
            *REVIEW_TIMESTAMP_COLUMNS,
        ),
        optional=REVIEW_COMMENT_COLUMNS,
        key="review_id",
    ),
    "translation": ExportSpec(
        "raw_category_translation",
        ("product_category_name", "product_category_name_english"),
        key="product_category_name",
    ),
}
