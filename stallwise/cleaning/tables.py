"""Cleaning rules for each table.

Unparseable values become null and their rows are kept. Deduplication keeps the entire first source row for each key,
treating null as a single key. Columns without a rule pass through unchanged.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.parsing import to_measure, to_money, to_timestamp, to_whole
from stallwise.functions.text import trim_lower, trim_title, trim_upper
from stallwise.operators.dedup import first_per_key
from stallwise.operators.distributions import compute_exact_medians
from stallwise.operators.joins import lookup_join
from stallwise.sources.schemas import (
    EXPORTS,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASUREMENT_COLUMNS,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
    SOURCE_ROW,
)

ColumnTransforms = dict[str, Callable[[Column], Column]]

TYPE_CASTS: dict[str, ColumnTransforms] = {
    "orders": dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, to_timestamp),
    "items": {
        "shipping_limit_date": to_timestamp,
        "price": to_money,
        "freight_value": to_money,
    },
    "products": dict.fromkeys(PRODUCT_MEASUREMENT_COLUMNS, to_measure),
    "payments": {"payment_installments": to_whole, "payment_value": to_money},
    "reviews": {
        "review_score": to_whole,
        **dict.fromkeys(REVIEW_TIMESTAMP_COLUMNS, to_timestamp),
    },
}
NORMALISATION_RULES: dict[str, ColumnTransforms] = {
    "orders": {"order_status": trim_lower},
    "customers": {"customer_city": trim_title, "customer_state": trim_upper},
    "sellers": {"seller_city": trim_title, "seller_state": trim_upper},
}
REQUIRED_IDS = {"items": ("order_id", "product_id"), "payments": ("order_id",)}

CATEGORY_COLUMN = "product_category_name"
UNKNOWN_CATEGORY = "unknown"


@cache
def cleaned_columns(table: str) -> dict[str, Column]:
    """Return the cleaning expressions by column name. Cached because building them takes many JVM calls."""
    transforms = TYPE_CASTS.get(table, {}) | NORMALISATION_RULES.get(table, {})
    return {name: transform(F.col(name)) for name, transform in transforms.items()}


def clean_values(raw: DataFrame, table: str) -> DataFrame:
    """Cast and normalise a table's columns without dropping any rows."""
    return raw.withColumns(cleaned_columns(table))


def has_required_ids(table: str) -> Column:
    """Return whether all required ids of an item or payment row are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_IDS[table]))


def _deduplicate_by_source_order(df: DataFrame, table: str) -> DataFrame:
    return first_per_key(df, EXPORTS[table].key, SOURCE_ROW).drop(SOURCE_ROW)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate orders, parse their timestamps, and trim and lowercase the status."""
    return _deduplicate_by_source_order(clean_values(raw, "orders"), "orders")


def clean_items(raw: DataFrame) -> DataFrame:
    """Drop items missing an order or product id, and parse amounts and shipping deadlines. Duplicates are kept."""
    return clean_values(raw.filter(has_required_ids("items")), "items")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customer accounts, converting the city to title case and the state to upper case."""
    return _deduplicate_by_source_order(clean_values(raw, "customers"), "customers")


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Deduplicate sellers, converting the city to title case and the state to upper case."""
    return _deduplicate_by_source_order(clean_values(raw, "sellers"), "sellers")


def clean_payments(raw: DataFrame) -> DataFrame:
    """Drop payments missing an order id, and parse amounts and installments. Duplicates are kept."""
    return clean_values(raw.filter(has_required_ids("payments")), "payments")


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicate reviews, parse their scores and timestamps, and drop the free-text columns."""
    return _deduplicate_by_source_order(
        clean_values(raw.drop(*REVIEW_COMMENT_COLUMNS), "reviews"), "reviews"
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate each category using its first translation row, and add the match count as `_listings` (at least 1)."""
    category_lookup = translation.groupBy(CATEGORY_COLUMN).agg(
        F.min_by("product_category_name_english", SOURCE_ROW).alias("_english"),
        F.count("*").alias("_listings"),
    )
    column_updates = {
        CATEGORY_COLUMN: F.coalesce(
            "_english", CATEGORY_COLUMN, F.lit(UNKNOWN_CATEGORY)
        ),
        "_listings": F.coalesce("_listings", F.lit(1)),
    }
    return (
        lookup_join(products, category_lookup, CATEGORY_COLUMN, "left")
        .withColumns(column_updates)
        .drop("_english")
    )


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Deduplicate products, translate categories to English and impute missing measurements with the column median.

    Untranslated categories keep their original name. Medians are computed before deduplication, with each product
    weighted by the number of translation rows for its category.
    """
    products = translate_categories(clean_values(raw, "products"), translation)
    medians = compute_exact_medians(
        products, PRODUCT_MEASUREMENT_COLUMNS, weight="_listings"
    )
    imputed_columns = {
        name: F.coalesce(name, F.lit(median)) for name, median in medians.items()
    }
    return _deduplicate_by_source_order(
        products.drop("_listings"), "products"
    ).withColumns(imputed_columns)


def clean_product_categories(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Return only the id and category columns of `clean_products`, avoiding the cost of computing medians."""
    products = translate_categories(
        raw.select(SOURCE_ROW, "product_id", CATEGORY_COLUMN), translation
    )
    return _deduplicate_by_source_order(products.drop("_listings"), "products")
