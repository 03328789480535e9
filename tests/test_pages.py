"""Tests for dashboard pages built with filters and as part of a full refresh."""

from unittest import mock

import pytest

from stallwise import Selection, open_warehouse, read_table
from stallwise.operators.joins import lookup_join
from stallwise.plans import pages
from stallwise.selection import build_dashboard_views
from stallwise.warehouse import Warehouse
from tests.comparison import assert_same_rows


def test_additional_selections_do_not_repeat_order_joins(spark, six_orders_folder):
    def count_joins(*states: str) -> int:
        with mock.patch(
            "stallwise.selection.lookup_join", wraps=lookup_join
        ) as join_spy:
            selections = {state: Selection(state=state) for state in states}
            pages.build_filtered_pages(
                open_warehouse(spark, six_orders_folder), selections
            )
        return len(join_spy.call_args_list)

    assert count_joins("AA", "BB") == count_joins("AA")


def test_additional_selections_do_not_rescan_tables(spark, six_orders_folder):
    def count_file_scans(*states: str) -> int:
        with mock.patch.object(pages, "pin", wraps=pages.pin) as pin_spy:
            selections = {state: Selection(state=state) for state in states}
            pages.build_filtered_pages(
                open_warehouse(spark, six_orders_folder), selections
            )
        plans = [
            call.args[0]._jdf.queryExecution().sparkPlan().toString()
            for call in pin_spy.call_args_list
        ]
        return sum(plan.count("FileScan") for plan in plans)

    assert count_file_scans("AA", "BB") == count_file_scans("AA") > 0


@pytest.mark.parametrize(
    "exports, stored_sales", [("odd", False), ("odd", True), ("empty", False)]
)
def test_batched_selections_match_individual_results(
    spark, request, exports, stored_sales
):
    selections = {
        "all": Selection(),
        "both": Selection("2023-04", "2024-10", "AA"),
        "no orders": Selection("1900-01", "1900-01"),
        "no customers": Selection(state="NOWHERE"),
    }
    warehouse = open_warehouse(spark, request.getfixturevalue(f"{exports}_folder"))
    snapshot = warehouse.snapshot(spark)
    expected = [
        (name, page, *row)
        for name, selection in selections.items()
        for page, page_df in pages.build_pages(
            selection.of(snapshot), pages.DASHBOARD_PAGES
        ).items()
        for row in page_df.collect()
    ]
    assert_same_rows(
        pages.build_filtered_pages(snapshot if stored_sales else warehouse, selections),
        expected,
    )


@pytest.mark.parametrize(
    "stored_sales, further",
    [(False, Selection()), (True, Selection(last_month="2023-06"))],
)
def test_dashboard_views_match_filtered_warehouse(
    spark, odd_folder, stored_sales, further
):
    def get_tables(warehouse: Warehouse) -> list:
        base_tables = [
            warehouse[name] for name in ("orders", "customers", "payments", "reviews")
        ]
        return [*base_tables, warehouse.sales, warehouse.first_purchases]

    full_warehouse = open_warehouse(spark, odd_folder)
    full_warehouse = full_warehouse.snapshot(spark) if stored_sales else full_warehouse
    selections = {"both": Selection("2023-04", "2024-10", "AA"), "further": further}
    for name, view in build_dashboard_views(full_warehouse, selections).items():
        for actual_df, expected_df in zip(
            get_tables(view), get_tables(selections[name].of(full_warehouse))
        ):
            assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_selection_rejects_malformed_month():
    with pytest.raises(ValueError, match="not a month"):
        Selection("2024-3")
