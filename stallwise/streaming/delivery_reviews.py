"""Incremental join of reviews to the on-time delivery status of their orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.facts import PROMISED_AT, RECEIVED_AT, is_delivered, on_time_status
from stallwise.operators.joins import lookup_join, union_by_name
from stallwise.session import computed_once, run_in_parallel, pin
from stallwise.sources.schemas import REVIEW_COMMENT_COLUMNS
from stallwise.streaming.export_table import DeduplicatedExportTable
from stallwise.streaming.job import IncrementalJob, read_export_stream
from stallwise.streaming.keyed_table import DELETED, BatchId, KeyedTable


class DeliveryReviews(IncrementalJob):
    """One row per review of a delivered order, with its `delivery_type`. Either side may arrive arbitrarily late.

    A stream-stream join is unsuitable: it cannot retract a match when an earlier source row replaces either side.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = DeduplicatedExportTable(
            spark, folder, "orders", ("order_status", RECEIVED_AT, PROMISED_AT)
        )
        self._reviews = DeduplicatedExportTable(
            spark, folder, "reviews", ("order_id", "review_score")
        )
        self._matches = KeyedTable(
            spark,
            f"{folder}/matches",
            "review_id",
            "review_id string, order_id string, review_score int, delivery_type string",
        )

    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Union the order and review streams, tagged by `export`, so that they share a checkpoint and batch ids."""
        streams = [
            read_export_stream(
                self.spark, landing_dir, table, files_per_batch
            ).withColumn("export", F.lit(table))
            for table in ("orders", "reviews")
        ]
        return union_by_name(streams).drop(*REVIEW_COMMENT_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Recompute the join only for reviews that changed or whose order changed."""
        if self._matches.has(batch_id):
            return
        changed_orders, changed_reviews = self._merge(batch_df, batch_id)
        delivery_type = F.when(is_delivered(), on_time_status())
        # An order with no delivery type yields no match, and needs a retraction only if it replaced a stored row.
        relevant_orders = changed_orders.dropna(subset="order_id").filter(
            delivery_type.isNotNull() | F.col("replaced").isNotNull()
        )
        existing_reviews = self._reviews.related_to(
            relevant_orders, "order_id", apart_from=batch_id
        ).withColumn("is_new", F.lit(False))
        reviews = changed_reviews.withColumn(
            "is_new", F.col("replaced").isNull()
        ).union(existing_reviews)
        reviews = pin(reviews.select("review_id", "order_id", "review_score", "is_new"))
        deliveries = self._orders.lookup(reviews).select(
            "order_id", delivery_type.alias("delivery_type")
        )
        matches = lookup_join(reviews, deliveries, "order_id", "left").withColumn(
            DELETED, F.isnull("delivery_type")
        )
        # Skip tombstones for new reviews, which have no stored match to delete.
        self._matches.upsert(
            batch_id, matches.filter(~(F.col("is_new") & F.col(DELETED)))
        )

    def _merge(self, batch_df: DataFrame, batch_id: BatchId) -> list[DataFrame]:
        """Merge orders and reviews from a single read of the batch, and return the changed rows of each table."""
        tables = [self._orders, self._reviews]
        used_columns = {
            "export",
            *self._orders.schema.names,
            *self._reviews.schema.names,
        }
        # Cleaning expects every column, so null out those that are not stored instead of dropping them.
        pruned_df = batch_df.withColumns(
            {
                name: F.lit(None).cast("string")
                for name in batch_df.columns
                if name not in used_columns
            }
        )

        def merge_table(table: DeduplicatedExportTable) -> DataFrame:
            table.merge(batch_id, pruned_df.filter(F.col("export") == table.export))
            return table.changes(batch_id)

        with computed_once(pruned_df):
            # Materialize the batch first, or both parallel merges would read the source at the same time.
            pruned_df.count()
            return list(run_in_parallel(self.spark, merge_table, tables).values())

    def result(self) -> DataFrame:
        return self._matches.read()
