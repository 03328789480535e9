"""Datasets for the dashboard pages and the exploratory report.

Each page is one (panel, label, value) table, computed from one load and saved in one write to keep panels consistent.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.facts import (
    DELIVERY_COLUMNS,
    PURCHASED_AT,
    SALE_COLUMNS,
    SCORE_COLUMNS,
    aggregate_sales_by_product,
    roll_up_sales,
)
from stallwise.operators.joins import union_by_name
from stallwise.reports.customers import (
    customers_by_state,
    monthly_customers,
    monthly_new_customers,
)
from stallwise.reports.delivery import (
    delivery_days_by_state,
    delivery_days_histogram,
    delivery_status_breakdown,
    delivery_timeliness,
)
from stallwise.reports.orders import order_status_breakdown
from stallwise.reports.payments import (
    payment_method_distribution,
    revenue_by_payment_type,
)
from stallwise.reports.revenue import (
    monthly_revenue_trend,
    revenue_by_state,
    top_categories,
)
from stallwise.reports.reviews import (
    five_star_share,
    lowest_rated_categories,
    review_score_distribution,
)
from stallwise.reports.sellers import top_sellers
from stallwise.reports.summary import business_summary, executive_kpis
from stallwise.selection import CombinedView, Selection, build_dashboard_views
from stallwise.session import (
    run_in_parallel,
    pin,
    materialise_to_parquet,
    create_local_df,
)
from stallwise.sources.tables import count_rows_by_table
from stallwise.warehouse import Warehouse

_DEFAULT_KPIS = {
    "total_revenue": 0.0,
    "total_orders": 0.0,
    "avg_order_value": None,
    "avg_review_score": None,
}


def _to_chart_series(
    report: DataFrame, label: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert a report to a chart series with one (label, value) pair per row."""
    return report.select(
        *by,
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value")
    )


def _unpivot_kpis(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a single-row KPI report into (label, value) rows, using the column names as labels."""
    kpi_cols = [name for name in kpis.columns if name not in by]
    numeric_kpis = kpis.select(*by, *[F.col(name).cast("double") for name in kpi_cols])
    return numeric_kpis.unpivot(list(by), kpi_cols, "label", "value")


def _fill_missing_groups(
    panel: DataFrame, warehouse: Warehouse, defaults: Mapping[str, float | None]
) -> DataFrame:
    """Fill in `defaults` for groups that a grouped report omits because they have no rows to aggregate."""
    if not warehouse.by:
        return panel
    default_rows = warehouse.in_every_group(
        create_local_df(
            panel.sparkSession, defaults.items(), "label string, blank double"
        )
    )
    joined = default_rows.join(F.broadcast(panel), [*warehouse.by, "label"], "left")
    return joined.withColumn("value", F.coalesce("value", "blank"))


def _assemble_page(
    panels: Mapping[str, DataFrame], part: str = "panel", by: Sequence[str] = ()
) -> DataFrame:
    page = union_by_name(
        df.select(*by, F.lit(panel).alias(part), "label", "value")
        for panel, df in panels.items()
    )
    return page.hint("rebalance")


def _materialise_sales(sales: DataFrame, *further: str) -> DataFrame:
    """Materialise item-level sales in a scratch table so the product and order totals share one items-orders join."""
    projected = sales.select(
        "order_id", "customer_id", PURCHASED_AT, "product_id", "price", *further
    )
    return materialise_to_parquet(projected, "sales")


def _build_order_and_product_totals(
    warehouse: Warehouse,
) -> tuple[DataFrame, DataFrame]:
    """Return sales per order, and sales per product with review scores, both materialised for reuse."""
    if warehouse.has_stored_order_sales:
        return warehouse.order_sales, pin(
            aggregate_sales_by_product(warehouse.reviewed_sales)
        )
    sales = _materialise_sales(warehouse.reviewed_sales, *SCORE_COLUMNS)
    totals = {
        "order": roll_up_sales(sales),
        "product": aggregate_sales_by_product(sales),
    }
    return tuple(
        run_in_parallel(
            sales.sparkSession, lambda grain: pin(totals[grain]), totals
        ).values()
    )


def executive_overview(warehouse: Warehouse) -> DataFrame:
    """Build the executive page: KPIs, table row counts, revenue by month, category and state, and order statuses."""
    warehouse = warehouse.sharing("orders", SALE_COLUMNS)
    by = warehouse.by
    to_series = partial(_to_chart_series, by=warehouse.by)
    orders = warehouse["orders"]
    customers = warehouse["customers"]
    products = warehouse.product_categories
    sales = (
        warehouse.sales
        if warehouse.has_stored_sales
        else _materialise_sales(warehouse.sales)
    )
    order_sales = (
        warehouse.order_sales
        if warehouse.has_stored_order_sales
        else pin(roll_up_sales(sales))
    )
    tables = {
        "orders": orders,
        "customers": customers,
        "products": warehouse.in_every_group(products),
    }
    row_counts = to_series(
        count_rows_by_table(tables, by=by), "table_name", "row_count"
    )
    state_revenue = revenue_by_state(order_sales, warehouse.to_join("customers"), by)
    panels = {
        "kpi": _fill_missing_groups(
            _unpivot_kpis(executive_kpis(order_sales, warehouse["reviews"], by), by),
            warehouse,
            _DEFAULT_KPIS,
        ),
        "dataset": _fill_missing_groups(
            row_counts, warehouse, dict.fromkeys(tables, 0.0)
        ),
        "monthly_revenue": to_series(
            monthly_revenue_trend(order_sales, by), "month", "revenue"
        ),
        "top_categories": to_series(
            top_categories(sales, products, by=by), "category", "revenue"
        ),
        "state_revenue": to_series(state_revenue, "customer_state", "revenue"),
        "order_status": to_series(
            order_status_breakdown(orders, by), "order_status", "orders"
        ),
    }
    return _assemble_page(panels, by=by)


def customer_analytics(warehouse: Warehouse) -> DataFrame:
    """Build the customer page: review scores, payment methods, and customers by month and by state."""
    by = warehouse.by
    to_series = partial(_to_chart_series, by=warehouse.by)
    payment_methods = payment_method_distribution(warehouse["payments"], by)
    panels = {
        "review_scores": to_series(
            review_score_distribution(warehouse["reviews"], by),
            "review_score",
            "review_count",
        ),
        "payment_methods": to_series(payment_methods, "payment_type", "payment_count"),
        "payment_share": to_series(payment_methods, "payment_type", "percentage"),
        "monthly_customers": to_series(
            monthly_customers(warehouse["orders"], by), "month", "customers"
        ),
        "monthly_new_customers": to_series(
            monthly_new_customers(warehouse.first_purchases, by),
            "month",
            "new_customers",
        ),
        "customers_by_state": to_series(
            customers_by_state(warehouse["customers"], by),
            "customer_state",
            "customers",
        ),
    }
    return _assemble_page(panels, by=by)


def operations_sellers(warehouse: Warehouse) -> DataFrame:
    """Build the operations page: top sellers, delivery days by state, payments by type and delivery statuses."""
    warehouse = warehouse.sharing("orders", SALE_COLUMNS + DELIVERY_COLUMNS)
    by = warehouse.by
    to_series = partial(_to_chart_series, by=warehouse.by)
    orders = warehouse["orders"]
    state_delivery_days = delivery_days_by_state(
        orders, warehouse.to_join("customers"), by
    )
    payment_revenue = revenue_by_payment_type(
        warehouse.to_join("orders"), warehouse["payments"], by
    )
    panels = {
        "top_sellers": to_series(
            top_sellers(warehouse.sales, warehouse["sellers"], by=by),
            "seller_id",
            "revenue",
        ),
        "delivery_days_by_state": to_series(
            state_delivery_days, "customer_state", "avg_delivery_days"
        ),
        "revenue_by_payment_type": to_series(
            payment_revenue, "payment_type", "payment_value"
        ),
        "delivery_status_breakdown": to_series(
            delivery_status_breakdown(orders, by), "delivery_status", "orders"
        ),
    }
    return _assemble_page(panels, by=by)


def exploration_report(warehouse: Warehouse) -> DataFrame:
    """Build the exploratory report: revenue, categories, reviews, delivery, geography and a business summary."""
    warehouse = warehouse.sharing("orders", SALE_COLUMNS + DELIVERY_COLUMNS)
    orders = warehouse["orders"]
    reviews = warehouse["reviews"]
    products = warehouse.product_categories
    order_sales, product_sales = _build_order_and_product_totals(warehouse)
    monthly_trend = monthly_revenue_trend(order_sales)
    sections = {
        "monthly_revenue": _to_chart_series(monthly_trend, "month", "revenue"),
        "monthly_orders": _to_chart_series(monthly_trend, "month", "orders"),
        "top_categories": _to_chart_series(
            top_categories(product_sales, products), "category", "revenue"
        ),
        "review_scores": _to_chart_series(
            review_score_distribution(reviews), "review_score", "review_count"
        ),
        "lowest_rated": _to_chart_series(
            lowest_rated_categories(product_sales, products),
            "category",
            "avg_review_score",
        ),
        "delivery_histogram": _to_chart_series(
            delivery_days_histogram(orders), "bin", "orders"
        ),
        "state_revenue": _to_chart_series(
            revenue_by_state(order_sales, warehouse["customers"]),
            "customer_state",
            "revenue",
        ),
        "delivery": _unpivot_kpis(delivery_timeliness(orders)),
        "summary": _unpivot_kpis(business_summary(orders, order_sales, reviews)).union(
            _unpivot_kpis(five_star_share(reviews))
        ),
    }
    return _assemble_page(sections, part="section")


DASHBOARD_PAGES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "executive_overview_page": executive_overview,
    "customer_analytics_page": customer_analytics,
    "operations_sellers_page": operations_sellers,
}
PAGES = DASHBOARD_PAGES | {"exploration_report": exploration_report}


def build_pages(
    warehouse: Warehouse, page_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Build and pin the named pages in parallel."""
    return run_in_parallel(
        warehouse["orders"].sparkSession,
        lambda name: pin(PAGES[name](warehouse)),
        page_names,
    )


def build_filtered_pages(
    warehouse: Warehouse, selections: Mapping[str, Selection]
) -> DataFrame:
    """Build the three dashboard pages for each named selection, as (selection, page, panel, label, value) rows."""
    pages = build_pages(
        CombinedView(build_dashboard_views(warehouse, selections)), DASHBOARD_PAGES
    )
    return union_by_name(
        df.select("selection", F.lit(page).alias("page"), "panel", "label", "value")
        for page, df in pages.items()
    )
