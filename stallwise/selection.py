"""Dashboard filters on purchase period and customer state."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise import facts
from stallwise.functions.dates import month_label
from stallwise.operators.joins import lookup_join
from stallwise.session import run_in_parallel, pin, materialise_to_parquet
from stallwise.warehouse import SALES_TABLE, Warehouse

# The columns that the dashboard pages read from each table.
_PAGE_COLUMNS = {
    "orders": facts.SALE_COLUMNS + facts.DELIVERY_COLUMNS,
    "customers": ("customer_id", "customer_state"),
    "sellers": ("seller_id", "seller_state"),
    "payments": ("order_id", "payment_type", "payment_value"),
    "reviews": ("order_id", "review_score"),
    SALES_TABLE: (
        "order_id",
        "customer_id",
        facts.PURCHASED_AT,
        "month",
        "product_id",
        "seller_id",
        "price",
    ),
}


@dataclass(frozen=True)
class Selection:
    """Optional filters on purchase month range (yyyy-MM, inclusive) and state. Nulls never match an active filter."""

    first_month: str | None = None
    last_month: str | None = None
    state: str | None = None

    def __post_init__(self):
        for month in (self.first_month, self.last_month):
            if month is not None and not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"{month!r} is not a month such as 2024-03")

    def covers(self, month: Column) -> Column:
        """Return a predicate that checks whether `month` is within the selected period."""
        meets_lower_bound = (
            month >= self.first_month if self.first_month else F.lit(True)
        )
        return meets_lower_bound & (
            month <= self.last_month if self.last_month else F.lit(True)
        )

    def in_state(self) -> Column:
        """Return a predicate that matches `customer_state` to the selected state, or always true if none is set."""
        return (
            F.lit(True) if self.state is None else F.col("customer_state") == self.state
        )

    def keeps(self) -> Column:
        """Return the combined filter predicate. Rows must have their order's `month` and `customer_state`."""
        return self.covers(F.col("month")) & self.in_state()

    def of(self, warehouse: Warehouse) -> Warehouse:
        """Apply this selection to a warehouse.

        Orders and their items, payments and reviews are filtered by period and state, and customers by state only.
        Other tables are unfiltered.
        """
        return warehouse if self == Selection() else _FilteredWarehouse(warehouse, self)


class _FilteredWarehouse(Warehouse):
    """A warehouse filtered by a selection. A stored sales fact table, if any, is pruned to the selected months."""

    def __init__(self, warehouse: Warehouse, selection: Selection):
        super().__init__(self._narrowed)
        self._whole = warehouse
        self._selection = selection
        self._in_period = selection.covers(month_label(F.col(facts.PURCHASED_AT)))
        if warehouse.has_stored_sales:
            self._use_sales(
                self._of_state(warehouse.sales.filter(selection.covers(F.col("month"))))
            )

    def _of_state(self, df: DataFrame) -> DataFrame:
        if self._selection.state is None:
            return df
        return lookup_join(
            df, self["customers"].select("customer_id"), "customer_id"
        ).to(df.schema)

    def _narrowed(self, name: str) -> DataFrame:
        df = self._whole[name]
        if name == "orders":
            return materialise_to_parquet(
                self._of_state(df.filter(self._in_period)), "selected-orders"
            )
        if name in ("items", "payments", "reviews"):
            return lookup_join(df, self["orders"].select("order_id"), "order_id").to(
                df.schema
            )
        if name == "customers" and self._selection.state is not None:
            return df.filter(F.col("customer_state") == self._selection.state)
        return df

    @cached_property
    def product_categories(self) -> DataFrame:
        return self._whole.product_categories

    @cached_property
    def first_purchases(self) -> DataFrame:
        """Return first-ever purchases that fall within the period, so returning customers are not counted as new."""
        return facts.first_purchases(self._of_state(self._whole["orders"])).filter(
            self._in_period
        )


class _DashboardView(Warehouse):
    """A view of the `_materialise_dashboard_tables` output for one selection, using only filters and no joins."""

    def __init__(self, enriched_tables: Mapping[str, DataFrame], selection: Selection):
        filtered_tables = {
            name: enriched_tables[name].filter(selection.keeps())
            for name in ("orders", "payments", "reviews", SALES_TABLE)
        }
        tables = {
            **enriched_tables,
            **filtered_tables,
            "customers": enriched_tables["customers"].filter(selection.in_state()),
        }
        super().__init__(
            lambda name: tables[name].select(*_PAGE_COLUMNS.get(name, ["*"]))
        )
        self.tagged = enriched_tables
        self.selection = selection
        self._use_sales(self[SALES_TABLE])
        first_purchases = facts.first_purchases(
            enriched_tables["orders"].filter(selection.in_state())
        )
        self.first_purchases = first_purchases.filter(
            selection.covers(month_label(F.col(facts.PURCHASED_AT)))
        )


class CombinedView(Warehouse):
    """Combines views from `build_dashboard_views` so that a report scans its table once for all of them.

    Each row appears once per matching `selection`. Products and sellers are lookup tables and are not duplicated.
    """

    by = ("selection",)

    def __init__(self, views: Mapping[str, _DashboardView]):
        super().__init__(self._open)
        first_view, *_ = views.values()
        self._tagged = first_view.tagged
        self._selections = {name: view.selection for name, view in views.items()}
        self._use_sales(self[SALES_TABLE])
        order_sales = pin(
            facts.roll_up_sales(self._tagged[SALES_TABLE], ["month", "customer_state"])
        )
        self.order_sales = self._labelled(order_sales)
        self.has_stored_order_sales = True
        first_purchases = facts.first_purchases(
            self._tagged["orders"], ["customer_state"]
        )
        self.first_purchases = self._labelled(
            first_purchases.withColumn("month", month_label(F.col(facts.PURCHASED_AT)))
        )

    def _open(self, name: str) -> DataFrame:
        if name in ("products", "sellers"):
            return self._tagged[name]
        return self._labelled(
            self._tagged[name],
            Selection.in_state if name == "customers" else Selection.keeps,
        )

    def _labelled(
        self, df: DataFrame, predicate: Callable[[Selection], Column] = Selection.keeps
    ) -> DataFrame:
        labels = [
            F.when(predicate(selection), name)
            for name, selection in self._selections.items()
        ]
        return df.withColumn("selection", F.explode(F.array(labels))).dropna(
            subset="selection"
        )

    def to_join(self, name: str) -> None:
        """Return None: rows already include the customer state and order status, so no join is needed."""
        return None

    def in_every_group(self, df: DataFrame) -> DataFrame:
        return self._labelled(df, lambda _: F.lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _materialise_dashboard_tables(
    warehouse: Warehouse, selections: Collection[Selection]
) -> dict[str, DataFrame]:
    """Materialise the data that the dashboard pages read as temporary Parquet tables.

    Orders, sales, payments and reviews are enriched with the order's `month` and `customer_state`. Payments also get
    `order_status`. Sales, payments and reviews that match no selection are dropped. All orders are retained, since
    any of them may be a first purchase.
    """
    spark = warehouse["orders"].sparkSession

    def select_page_columns(name: str) -> DataFrame:
        return (
            warehouse.product_categories
            if name == "products"
            else warehouse[name].select(*_PAGE_COLUMNS[name])
        )

    def materialise(df: DataFrame, name: str) -> DataFrame:
        # Most of the bytes are high-entropy ids, which the default codec cannot compress.
        return materialise_to_parquet(df, name, compression="zstd")

    def with_customer_state(df: DataFrame) -> DataFrame:
        return lookup_join(df, tables["customers"], "customer_id", "left")

    def enrich(name: str) -> DataFrame:
        if name != SALES_TABLE:
            df = tables[name] if name in tables else select_page_columns(name)
            status_cols = ["order_status"] if name == "payments" else []
            return lookup_join(
                df,
                selected_orders.select(
                    "order_id", "month", "customer_state", *status_cols
                ),
                "order_id",
                "left",
            )
        if warehouse.has_stored_sales:
            in_any_period = _any_of(
                selection.covers(F.col("month")) for selection in selections
            )
            return with_customer_state(
                warehouse.sales.filter(in_any_period).select(*_PAGE_COLUMNS[name])
            )
        sales = facts.delivered_sales(
            selected_orders, warehouse["items"], ["customer_state"]
        )
        return sales.select(*_PAGE_COLUMNS[name], "customer_state")

    keyed_tables = ("orders", "reviews", "customers", "products", "sellers")
    tables = run_in_parallel(
        spark, lambda name: materialise(select_page_columns(name), name), keyed_tables
    )
    enriched_orders = with_customer_state(tables["orders"]).withColumn(
        "month", month_label(F.col(facts.PURCHASED_AT))
    )
    tables["orders"] = materialise(enriched_orders, "orders")
    is_selected = _any_of(selection.keeps() for selection in selections)
    selected_orders = tables["orders"].filter(is_selected)
    child_tables = (SALES_TABLE, "payments", "reviews")
    return tables | run_in_parallel(
        spark,
        lambda name: materialise(enrich(name).filter(is_selected), name),
        child_tables,
    )


def build_dashboard_views(
    warehouse: Warehouse, selections: Mapping[str, Selection]
) -> dict[str, _DashboardView]:
    """Build one view per selection, equivalent to `Selection.of` but limited to the data the dashboard pages read.

    The views share the same materialised tables, so each table is joined to orders only once, regardless of the
    number of selections and pages.
    """
    enriched_tables = _materialise_dashboard_tables(warehouse, selections.values())
    return {
        name: _DashboardView(enriched_tables, selection)
        for name, selection in selections.items()
    }
