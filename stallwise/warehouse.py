"""Unified access to the seven cleaned tables and their derived fact tables, regardless of the data source."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwise import facts
from stallwise.cleaning import tables as cleaning
from stallwise.cleaning.persons import resolve_order_customer_ids, deduplicate_customers
from stallwise.operators.joins import lookup_join
from stallwise.session import run_in_parallel, new_run_path, materialise_to_parquet
from stallwise.sources.buckets import (
    read_skew_aware_bucketed,
    write_skew_aware_bucketed,
)
from stallwise.sources.database import Database
from stallwise.sources.exports import RawExports
from stallwise.sources.files import HadoopFileSystem
from stallwise.sources.schemas import EXPORTS
from stallwise.sources.tables import LOADS, replace_table, table_path
from stallwise.sources.versions import Release, VersionSnapshot

TABLES = ("orders", "items", "customers", "products", "sellers", "payments", "reviews")
SALES_TABLE = "delivered_sales"
# Reports join these tables on order_id, so they can be co-bucketed on that key.
ORDER_TABLES = ("orders", "items", "payments", "reviews", SALES_TABLE)

_LAYOUT_FILE = "_layout.json"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Load:
    """One version of a stored warehouse: its path and, if bucketed by order_id, its bucket count."""

    spark: SparkSession
    path: str
    buckets: int | None

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "Load | None":
        """Return the latest completed load in a warehouse folder, or None if there is none."""
        path = VersionSnapshot(spark, folder).current(LOADS)
        return (
            cls(
                spark,
                path,
                **json.loads(HadoopFileSystem(spark).read(f"{path}/{_LAYOUT_FILE}")),
            )
            if path
            else None
        )

    @classmethod
    @contextmanager
    def publishing(
        cls, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> Iterator["Load"]:
        """Yield a new load whose tables atomically replace the current ones when the block succeeds."""
        with Release(spark, folder) as release:
            path = release.path(LOADS)
            HadoopFileSystem(spark).write(
                f"{path}/{_LAYOUT_FILE}", json.dumps({"buckets": buckets})
            )
            yield cls(spark, path, buckets)

    def has(self, table: str) -> bool:
        """Return whether the table exists in this load."""
        return VersionSnapshot(self.spark, self.path).current(table) is not None

    def is_bucketed(self, table: str) -> bool:
        """Return whether the table is bucketed by order_id in this load."""
        return bool(self.buckets) and table in ORDER_TABLES

    def write_table(self, df: DataFrame, table: str) -> None:
        """Write a table in this load's layout. Unless it is bucketed, the sales fact is partitioned by month."""
        with Release(self.spark, self.path) as release:
            path = release.path(table)
            if self.is_bucketed(table):
                write_skew_aware_bucketed(df, path, "order_id", self.buckets)
            else:
                df.write.parquet(
                    path, partitionBy="month" if table == SALES_TABLE else None
                )
            HadoopFileSystem(self.spark).write(
                f"{path}/{_SCHEMA_FILE}", df.schema.toNullable().json()
            )

    def read_table(self, table: str) -> DataFrame:
        """Read a table from this load using its stored schema."""
        path = table_path(self.spark, self.path, table)
        schema = StructType.fromJson(
            json.loads(HadoopFileSystem(self.spark).read(f"{path}/{_SCHEMA_FILE}"))
        )
        if self.is_bucketed(table):
            return read_skew_aware_bucketed(
                self.spark, path, schema, "order_id", self.buckets
            )
        return self.spark.read.schema(schema).parquet(path).to(schema)


class Warehouse:
    """Cleaned tables accessed by name, as in `warehouse["orders"]`. Each is opened lazily, at most once."""

    # Grouping columns. Each group, such as one of several selections, gets its own dashboard.
    by: tuple[str, ...] = ()

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self.has_stored_sales = False
        self.has_stored_order_sales = False

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    @cached_property
    def product_categories(self) -> DataFrame:
        """The ID and category of every product."""
        return self["products"].select("product_id", cleaning.CATEGORY_COLUMN)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact, with one row per unit sold in a delivered order."""
        return facts.delivered_sales(self["orders"], self["items"])

    @cached_property
    def order_sales(self) -> DataFrame:
        """Order-level sales, with one row per delivered order that has items."""
        return facts.order_sales(self["orders"], self["items"])

    @cached_property
    def reviewed_sales(self) -> DataFrame:
        """The sales fact enriched with each order's review score totals.

        Unless the fact is already stored, scores are joined to orders first, as there are fewer orders than items.
        """
        scores_df = facts.aggregate_reviews_by_order(self["reviews"]).select(
            "order_id", *facts.SCORE_COLUMNS
        )
        if self.has_stored_sales:
            return lookup_join(self.sales, scores_df, "order_id", "left")
        scored_orders_df = self["orders"].join(scores_df, "order_id", "left")
        return facts.delivered_sales(
            scored_orders_df, self["items"], facts.SCORE_COLUMNS
        )

    @cached_property
    def first_purchases(self) -> DataFrame:
        """The first purchase timestamp of each customer."""
        return facts.first_purchases(self["orders"])

    def store_sales(self, folder: str) -> DataFrame:
        """Materialise the sales fact in `folder` to avoid recomputing it.

        Afterwards, this warehouse's facts and the `delivered_sales` temporary view read from the stored table.
        """
        self._use_sales(self._write_sales(folder))
        self.sales.createOrReplaceTempView(SALES_TABLE)
        return self.sales

    def _write_sales(self, folder: str) -> DataFrame:
        return replace_table(
            facts.delivered_sales(self["orders"], self["items"]), folder, SALES_TABLE
        )

    def _use_sales(self, sales_df: DataFrame) -> None:
        self.sales, self.has_stored_sales = sales_df, True
        self.order_sales, self.has_stored_order_sales = (
            facts.roll_up_sales(sales_df),
            False,
        )

    def store_order_sales(self) -> None:
        """Materialise order-level sales in a scratch table so that reports do not repeat the aggregation."""
        self.order_sales, self.has_stored_order_sales = (
            materialise_to_parquet(self.order_sales, "order_sales"),
            True,
        )

    def sharing(self, name: str, columns: Sequence[str]) -> "Warehouse":
        """Return a warehouse for reports that read the same columns of a table. Stored tables are just rescanned."""
        return self

    def to_join(self, name: str) -> DataFrame | None:
        """Return the orders or customers table for a report's lookup join, or None if it is already joined."""
        return self[name]

    def in_every_group(self, df: DataFrame) -> DataFrame:
        """Replicate the rows once for each group defined by `by`."""
        return df

    def snapshot(self, spark: SparkSession) -> "Warehouse":
        """Read each table once into a scratch load that includes the sales fact, for reuse across reports."""
        folder = new_run_path(spark, "snapshot")
        with Load.publishing(spark, folder) as load:
            run_in_parallel(
                spark, lambda table: load.write_table(self[table], table), TABLES
            )
        return StoredWarehouse(folder, load).snapshot(spark)

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a warehouse with the given tables overridden, e.g. by filtered or stream-maintained versions."""
        if unknown_tables := tables.keys() - set(TABLES):
            raise ValueError(
                f"the warehouse has no table {', '.join(sorted(unknown_tables))}"
            )
        return Warehouse(lambda name: tables[name] if name in tables else self[name])

    def by_person(self) -> "Warehouse":
        """Return a warehouse where `customer_id` identifies a person, so reports aggregate across their accounts."""
        accounts_df = self["customers"]
        return self.replacing(
            orders=resolve_order_customer_ids(self["orders"], accounts_df),
            customers=deduplicate_customers(accounts_df),
        )

    def register_views(self) -> None:
        """Register the tables and the sales fact as temporary views for `spark.sql`."""
        for name in TABLES:
            self[name].createOrReplaceTempView(name)
        self.sales.createOrReplaceTempView(SALES_TABLE)


class ExportWarehouse(Warehouse):
    """A warehouse that cleans raw exports on read. Only the columns a report uses are cleaned."""

    _CLEANERS = {
        "orders": cleaning.clean_orders,
        "items": cleaning.clean_items,
        "customers": cleaning.clean_customers,
        "sellers": cleaning.clean_sellers,
        "payments": cleaning.clean_payments,
        "reviews": cleaning.clean_reviews,
    }

    def __init__(self, raw: RawExports | Mapping[str, DataFrame]):
        super().__init__(self._clean)
        self._raw = raw

    def _clean(self, name: str) -> DataFrame:
        if name == "products":
            return cleaning.clean_products(
                self._raw["products"], self._raw["translation"]
            )
        return self._CLEANERS[name](self._raw[name])

    @cached_property
    def product_categories(self) -> DataFrame:
        return cleaning.clean_product_categories(
            self._raw["products"], self._raw["translation"]
        )

    def sharing(self, name: str, columns: Sequence[str]) -> Warehouse:
        """Materialise the cleaned columns in the shared folder so that reports do not repeat the cleaning."""
        warehouse = ExportWarehouse(self._raw)
        warehouse._tables[name] = materialise_to_parquet(
            self[name].select(*columns), name
        )
        return warehouse


class StoredWarehouse(Warehouse):
    """A warehouse pinned to one completed load in `folder`. Later loads do not affect what it reads."""

    def __init__(self, folder: str, load: Load):
        super().__init__(load.read_table)
        self._folder, self._load = folder, load
        if load.has(SALES_TABLE):
            self._use_sales(self[SALES_TABLE])

    def snapshot(self, spark: SparkSession) -> Warehouse:
        """Materialise the sales fact if needed. Loads are immutable, so the other tables need no copy."""
        if not self.has_stored_sales:
            self._use_sales(materialise_to_parquet(self.sales, SALES_TABLE))
        return self

    def _write_sales(self, folder: str) -> DataFrame:
        """Write the sales fact. In the warehouse's own folder, it is added to the load for all later readers."""
        fs = HadoopFileSystem(self._load.spark)
        if fs.qualified(folder) != fs.qualified(self._folder):
            return super()._write_sales(folder)
        if not self._load.has(SALES_TABLE):
            self._load.write_table(self.sales, SALES_TABLE)
        return self[SALES_TABLE]


class DatabaseWarehouse(Warehouse):
    """A warehouse backed by a database. Each read sees the current state of the tables."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        partition_predicates: Mapping[str, Sequence[str]],
    ):
        super().__init__(self._read)
        self._spark = spark
        self._database = database
        self._slices = partition_predicates

    def _read(self, name: str) -> DataFrame:
        predicates = self._slices.get(name) or self._database.slices(
            self._spark, name, EXPORTS[name].key or "order_id"
        )
        return self._database.read(self._spark, name, predicates)

    def sharing(self, name: str, columns: Sequence[str]) -> Warehouse:
        """Materialise the columns in a scratch table so that reports do not fetch them again."""
        return self.replacing(
            **{name: materialise_to_parquet(self[name].select(*columns), name)}
        )


def open_warehouse(spark: SparkSession, folder: str | Database) -> Warehouse:
    """Open a warehouse from a database or from a folder containing either a stored warehouse or raw exports."""
    if isinstance(folder, Database):
        return open_database(spark, folder)
    load = Load.current(spark, folder)
    return (
        StoredWarehouse(folder, load)
        if load
        else ExportWarehouse(RawExports(spark, folder))
    )


def open_database(
    spark: SparkSession,
    database: Database,
    partition_predicates: Mapping[str, Sequence[str]] | None = None,
) -> Warehouse:
    """Open the tables published to a database. Each is read in parallel, split by ID or by `partition_predicates`."""
    return DatabaseWarehouse(spark, database, partition_predicates or {})
