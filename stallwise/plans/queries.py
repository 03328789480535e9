"""Job entry points. Each reads a folder containing a stored warehouse or raw exports.

Jobs write their tables to `target`, which defaults to a scratch folder that lasts for the lifetime of the application.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallwise.plans import pages, profiles
from stallwise.selection import Selection
from stallwise.session import new_run_path
from stallwise.sources.database import Database
from stallwise.sources.tables import replace_table
from stallwise.warehouse import open_warehouse

DEFAULT_SELECTIONS = {
    "period": Selection("2023-10", "2024-03"),
    "state": Selection(state="QV"),
    "both": Selection("2023-10", "2024-03", "ZK"),
}


def _refresh_page(
    spark: SparkSession,
    folder: str,
    target: str | None,
    selection: Selection,
    name: str,
) -> DataFrame:
    page = pages.PAGES[name](selection.of(open_warehouse(spark, folder)))
    return replace_table(page, target or new_run_path(spark, "pages"), name)


def exploration_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the exploratory report on revenue, categories, reviews, delivery and geography."""
    return _refresh_page(spark, folder, target, Selection(), "exploration_report")


def executive_overview_page(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Refresh the executive dashboard page."""
    return _refresh_page(spark, folder, target, selection, "executive_overview_page")


def customer_analytics_page(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Refresh the customer dashboard page."""
    return _refresh_page(spark, folder, target, selection, "customer_analytics_page")


def operations_sellers_page(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Refresh the operations dashboard page."""
    return _refresh_page(spark, folder, target, selection, "operations_sellers_page")


def dashboard_filtered_pages(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selections: Mapping[str, Selection] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Write all three dashboard pages for each selection of purchase period and customer state, from the same load."""
    filtered_pages = pages.build_filtered_pages(
        open_warehouse(spark, folder), selections
    )
    return replace_table(
        filtered_pages,
        target or new_run_path(spark, "pages"),
        "dashboard_filtered_pages",
    )


def customer_profile(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each customer's location, value segments and churn risk."""
    warehouse = open_warehouse(spark, folder)
    return profiles.refresh_customer_profiles(
        warehouse, target or new_run_path(spark, "profiles")
    )
