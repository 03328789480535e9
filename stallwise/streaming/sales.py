"""Sales totals, updated incrementally from order item exports.

A ledger table stores each order's grouping key and item totals. Items are counted once their order is known to be
delivered, regardless of which arrives first, and are retracted if newer order data says otherwise.
"""

import uuid
from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.cleaning.tables import clean_items
from stallwise.facts import PURCHASED_AT, is_delivered, aggregate_items_by_order
from stallwise.functions.arithmetic import MONEY_TOTAL_TYPE, zero_if_null, safe_divide
from stallwise.functions.dates import month_label
from stallwise.operators.joins import union_by_name
from stallwise.session import computed_once
from stallwise.streaming.job import IncrementalJob, read_export_stream
from stallwise.streaming.keyed_table import DELETED, BatchId, KeyedTable

_UNIT_TOTAL_COLUMNS = ("revenue", "item_rows", "priced_rows")
_UNIT_TOTALS_SCHEMA = f"revenue {MONEY_TOTAL_TYPE}, item_rows long, priced_rows long"


class _SalesJob(IncrementalJob):
    """Base class for jobs that aggregate raw item rows by a `key` derived from their order.

    `orders` are cleaned orders, upserted into the ledger before the next batch. Omit them to reuse the orders already
    loaded, or identify them with an `orders_version` so that the same version is never read twice.
    """

    table: str
    key: str
    buckets: int | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: DataFrame | None = None,
        orders_version: str | None = None,
    ):
        super().__init__(spark, folder)
        self._orders = orders
        self._orders_batch = f"orders-{orders_version or uuid.uuid4().hex}"
        self._entry = StructType.fromDDL(f"counts_for string, {_UNIT_TOTALS_SCHEMA}")
        ledger_schema = (
            StructType()
            .add("order_id", "string")
            .add("entry", self._entry)
            .add("previous", self._entry)
        )
        self._ledger = KeyedTable(spark, f"{folder}/ledger", "order_id", ledger_schema)
        totals_schema = f"{self.key} string, {_UNIT_TOTALS_SCHEMA}, orders long"
        self._totals = KeyedTable(
            spark, f"{folder}/{self.table}", self.key, totals_schema, self.buckets
        )

    def _key_of_order(self) -> Column:
        return F.col(self.key)

    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        self._enter_orders()
        return read_export_stream(self.spark, landing_dir, "items", files_per_batch)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._enter_orders()
        update_exprs = {
            name: zero_if_null(name) + zero_if_null(f"previous.{name}")
            for name in _UNIT_TOTAL_COLUMNS
        }
        self._post(
            batch_id, aggregate_items_by_order(clean_items(batch_df)), update_exprs
        )

    def _enter_orders(self) -> None:
        if self._orders is not None and not self._totals.has(self._orders_batch):
            group_key = F.when(is_delivered(), self._key_of_order()).alias("counts_for")
            incoming_df = self._orders.dropna(subset="order_id").select(
                "order_id", group_key
            )
            self._post(
                self._orders_batch, incoming_df, {"counts_for": F.col("counts_for")}
            )

    def _post(
        self,
        batch_id: BatchId,
        incoming_df: DataFrame,
        update_exprs: Mapping[str, Column],
    ) -> None:
        """Apply `update_exprs` to the incoming orders' ledger entries, first completing any interrupted batch."""
        self._carry_over()
        if self._ledger.has(batch_id):
            return
        fields = [
            update_exprs.get(name, F.col("previous")[name])
            for name in self._entry.names
        ]
        # An empty ledger has nothing to look up, so the input is read only once and needs no caching.
        with computed_once(incoming_df) if self._ledger.last_batch else nullcontext():
            existing_df = self._ledger.lookup(incoming_df, unique=True).select(
                "order_id", F.col("entry").alias("previous")
            )
            entries = incoming_df.join(existing_df, "order_id", "left").withColumn(
                "entry", F.struct(fields).cast(self._entry)
            )
            self._ledger.upsert(batch_id, entries.filter("NOT entry <=> previous"))
        self._carry_over()

    def _carry_over(self) -> None:
        """Add the ledger's latest changes to the totals, and retract the entries they replaced."""
        batch_id = self._ledger.last_batch
        if batch_id is None or self._totals.has(batch_id):
            return
        deltas = self._movements(self._ledger.changes(batch_id))
        sum_exprs = [
            F.sum(name).alias(name) for name in (*_UNIT_TOTAL_COLUMNS, "orders")
        ]
        with computed_once(deltas) if self._totals.last_batch else nullcontext():
            totals = (
                union_by_name([deltas, self._totals.lookup(deltas, unique=True)])
                .groupBy(self.key)
                .agg(*sum_exprs)
            )
            self._totals.upsert(
                batch_id, totals.withColumn(DELETED, F.col("orders") == 0)
            )

    def _movements(self, changes: DataFrame) -> DataFrame:
        """Compute the net change in totals per key: the changed entries minus their previous versions."""
        sign = F.when(F.col("side") == "entry", 1).otherwise(-1)
        # Items are never removed from an order, so an order with none has no delta and the scan can skip it.
        return (
            changes.filter(F.col("entry.item_rows").isNotNull())
            .unpivot([], ["entry", "previous"], "side", "version")
            .select("side", "version.*")
            .dropna(subset=["counts_for", "item_rows"])
            .groupBy(F.col("counts_for").alias(self.key))
            .agg(
                *[
                    F.sum(F.col(name) * sign).alias(name)
                    for name in _UNIT_TOTAL_COLUMNS
                ],
                F.sum(sign).alias("orders"),
            )
        )


class MonthlyRevenue(_SalesJob):
    """Revenue and order count per purchase month. Each order is counted once, even if its items span batches."""

    table, key, buckets = "monthly_revenue", "month", 1

    def _key_of_order(self) -> Column:
        return month_label(F.col(PURCHASED_AT))

    def result(self) -> DataFrame:
        return self._totals.read().select("month", "revenue", "orders")


class CustomerSpend(_SalesJob):
    """Item counts and spend per known customer. Each batch updates the totals of only the customers it affects."""

    table, key = "customer_spend", "customer_id"

    def result(self) -> DataFrame:
        avg_item_price = zero_if_null(
            safe_divide(F.col("revenue"), F.col("priced_rows"))
        ).alias("avg_item_price")
        total_spend = F.col("revenue").alias("total_spend")
        return self._totals.read().select(
            "customer_id", "item_rows", "priced_rows", total_spend, avg_item_price
        )
