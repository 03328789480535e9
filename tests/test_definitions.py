"""Test that queries with exact results match their SQL definitions."""

import pytest

from stallwise.catalog import QUERIES
from stallwise.definitions import build_standalone_sql
from stallwise.operators import joins
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "clean_products",
        "delivered_sales",
        "sales_cube",
        "rejected_rows_report",
    ],
)
@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_handling_preserves_results(spark, odd_folder, monkeypatch, name):
    find_hot_keys = joins.hot_keys
    detected_keys = set()

    def find_hot_keys_with_low_threshold(df, key, _):
        hot_keys = find_hot_keys(df, key, min_rows=4)
        detected_keys.update(hot_keys)
        return hot_keys

    monkeypatch.setattr(joins, "hot_keys", find_hot_keys_with_low_threshold)
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), odd_folder, build_standalone_sql(name)
    )
    assert detected_keys
