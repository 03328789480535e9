"""Tests for warehouse table overrides: person-level views and incrementally maintained tables."""

import pytest

from stallwise import open_warehouse
from stallwise.cli import main
from tests.comparison import assert_same_rows
from tests.samples import six_orders, write_parquet_exports


def test_by_person_maps_account_ids_to_person_ids(spark, odd_folder):
    warehouse = open_warehouse(spark, odd_folder)
    valid_customers = sorted(
        row for row in warehouse["customers"].collect() if None not in row[:2]
    )
    person_by_account = {
        row.customer_id: row.customer_unique_id for row in valid_customers
    }
    state_by_person = {
        row.customer_unique_id: row.customer_state for row in reversed(valid_customers)
    }
    expected_orders = [
        (row.order_id, person_by_account.get(row.customer_id))
        for row in warehouse["orders"].collect()
    ]

    person_warehouse = warehouse.by_person()
    assert len(state_by_person) < len(person_by_account)
    assert_same_rows(
        person_warehouse["orders"].select("order_id", "customer_id"), expected_orders
    )
    assert_same_rows(
        person_warehouse["customers"].select("customer_id", "customer_state"),
        state_by_person.items(),
    )


def test_sql_by_person_aggregates_across_accounts(spark, tmp_path, capsys):
    customers = [
        {"customer_id": account_id, "customer_unique_id": "u1"}
        for account_id in ("c1", "c2")
    ]
    folder = write_parquet_exports(tmp_path, six_orders() | {"customers": customers})
    query = "SELECT sum(price) FROM delivered_sales JOIN customers USING (customer_id) GROUP BY customer_id"
    main(["sql", folder, query, "--by-person"])
    assert "260.00" in capsys.readouterr().out


def test_replacing_rejects_unknown_table(spark, six_orders_folder):
    with pytest.raises(ValueError, match="no table order"):
        open_warehouse(spark, six_orders_folder).replacing(order=spark.range(1))
