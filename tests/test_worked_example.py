"""Tests that compare query results with manually calculated values."""

import pytest

from stallwise.catalog import QUERIES
from stallwise.sources.schemas import ORDER_TIMESTAMP_COLUMNS
from tests.comparison import assert_same_rows
from tests.samples import write_parquet_exports


def test_median_imputation_includes_duplicate_products_and_translations(
    spark, tmp_path
):
    weights = [
        ("p1", "a", "1"),
        ("p2", None, "2"),
        ("p3", "b", "3"),
        ("p1", "twice", "10"),
        ("p4", "twice", None),
    ]
    translations = [
        ("a", "apples"),
        ("twice", None),
        ("twice", "ignored"),
        ("twice", "also ignored"),
    ]
    exports = {
        "products": [
            dict(zip(["product_id", "product_category_name", "product_weight_g"], row))
            for row in weights
        ],
        "translation": [
            dict(zip(["product_category_name", "product_category_name_english"], row))
            for row in translations
        ],
    }
    products = QUERIES["clean_products"](
        spark, write_parquet_exports(tmp_path, exports)
    )
    assert_same_rows(
        products.select(products.columns[:4]),
        [
            ("p1", "apples", 1.0, None),
            ("p2", "unknown", 2.0, None),
            ("p3", "b", 3.0, None),
            ("p4", "twice", 6.5, None),
        ],
    )


def test_detects_all_timeline_conflict_types(spark, tmp_path):
    """Each case is (expected conflicts, status, then purchase, approval, shipping, delivery and estimated days)."""
    cases = [
        (["approved_before_purchase"], "processing", 5, 4, None, None, 9),
        (["shipped_before_purchase"], "shipped", 5, 5, 4, None, 9),
        (["promised_before_purchase"], None, 5, 5, None, None, 4),
        (
            ["received_before_purchase", "received_before_shipping"],
            "delivered",
            5,
            5,
            6,
            4,
            9,
        ),
        (["delivered_without_receipt"], "delivered", 5, 5, 6, None, 9),
        *[
            (["received_but_not_delivered"], status, 5, 5, 6, 7, 9)
            for status in (None, "", "canceled")
        ],
        (["shipped_without_carrier_date"], "shipped", 5, 5, None, None, 9),
        ([], "delivered", 5, 5, 5, 5, 5),
    ]
    orders = [
        {"order_id": str(i), "order_status": status}
        | {
            column: f"2024-01-0{day}"
            for column, day in zip(ORDER_TIMESTAMP_COLUMNS, days)
            if day
        }
        for i, (_, status, *days) in enumerate(cases)
    ]
    actual_df = QUERIES["order_timeline_conflicts"](
        spark, write_parquet_exports(tmp_path, {"orders": orders})
    )
    assert_same_rows(
        actual_df,
        [
            (str(i), case[1], conflict)
            for i, case in enumerate(cases)
            for conflict in case[0]
        ],
    )


def test_rejected_rows_are_counted_by_first_rejection_reason(spark, tmp_path):
    exports = {
        "items": [
            {},
            {"order_id": "o1"},
            {"product_id": "p1"},
            {"order_id": "o1", "product_id": "p1"},
        ],
        "orders": [
            {"order_status": status} for status in ("shipped", "shipped", "Shipped")
        ],
    }
    report = QUERIES["rejected_rows_report"](
        spark, write_parquet_exports(tmp_path, exports)
    )
    duplicate_counts = [
        ("orders", "exact_repeat", 1),
        ("orders", "conflicting_repeat", 1),
    ]
    null_key_counts = [("items", "null_order_id", 2), ("items", "null_product_id", 1)]
    assert_same_rows(
        report.filter("rejected_rows > 0"), duplicate_counts + null_key_counts
    )
