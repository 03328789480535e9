"""Marketplace analytics on Apache Spark: cleaning, reports, churn models, forecasts and streaming updates."""

from stallwise.selection import Selection
from stallwise.session import build_session
from stallwise.sources.database import Database
from stallwise.sources.exports import RawExports
from stallwise.sources.tables import read_table, table_path, table_paths
from stallwise.warehouse import Warehouse, open_database, open_warehouse

__all__ = [
    "Database",
    "RawExports",
    "Selection",
    "Warehouse",
    "build_session",
    "open_database",
    "open_warehouse",
    "read_table",
    "table_path",
    "table_paths",
]
