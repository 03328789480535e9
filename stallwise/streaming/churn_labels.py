"""Churn labels, updated incrementally from order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.churn.labels import last_purchase_date, with_churn_label
from stallwise.facts import PURCHASED_AT
from stallwise.operators.joins import union_by_name
from stallwise.session import pin
from stallwise.sources.schemas import SOURCE_ROW
from stallwise.streaming.export_table import DeduplicatedExportTable
from stallwise.streaming.job import IncrementalJob, read_export_stream
from stallwise.streaming.keyed_table import DELETED, BatchId, KeyedTable


class ChurnLabels(IncrementalJob):
    """Stores each customer's last purchase. Labels are derived on read, so inactive customers churn without a write."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = DeduplicatedExportTable(
            spark, folder, "orders", ("customer_id", PURCHASED_AT)
        )
        self._customers = KeyedTable(
            spark,
            f"{folder}/last_purchases",
            "customer_id",
            "customer_id string, last_purchase_date timestamp_ntz",
        )

    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        return read_export_stream(self.spark, landing_dir, "orders", files_per_batch)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply a batch, first completing any interrupted one, even if it has a different batch id."""
        self._carry_over()
        self._orders.merge(batch_id, batch_df)
        self._carry_over()

    def _carry_over(self) -> None:
        """Propagate the latest order changes to each customer's last purchase date.

        Only customers whose last purchase may have been retracted are recomputed from their order history.
        """
        batch_id = self._orders.last_batch
        if batch_id is None or self._customers.has(batch_id):
            return
        changes = self._orders.changes(batch_id)
        last_purchase = F.col("last_purchase_date")
        is_changed = F.struct("customer_id", PURCHASED_AT) != F.struct(
            "replaced.customer_id", f"replaced.{PURCHASED_AT}"
        )
        retractions = (
            changes.dropna(subset="replaced")
            .filter(is_changed)
            .select("replaced.customer_id", "replaced")
        )
        updates = union_by_name(
            [
                changes.select(
                    "customer_id", F.col(PURCHASED_AT).alias("last_purchase_date")
                ),
                retractions,
            ]
        )
        latest_retracted = F.max(F.col("replaced")[PURCHASED_AT])
        needs_recompute = (F.count("replaced") > 0) & F.coalesce(
            latest_retracted >= F.max(last_purchase), F.max(last_purchase).isNull()
        )
        affected_customers = pin(
            union_by_name([updates, self._customers.lookup(updates)])
            .groupBy("customer_id")
            .agg(
                F.max(last_purchase).alias("last_purchase_date"),
                needs_recompute.alias("in_doubt"),
            )
        )
        to_recompute = affected_customers.filter("in_doubt")
        recomputed = (
            union_by_name(
                [to_recompute, self._orders.related_to(to_recompute, "customer_id")]
            )
            .groupBy("customer_id")
            .agg(
                last_purchase_date(),
                (F.count(SOURCE_ROW) == 0).alias(DELETED),
                F.bool_or("in_doubt").alias("in_doubt"),
            )
        )
        incremental_updates = affected_customers.filter("NOT in_doubt").withColumn(
            DELETED, F.lit(False)
        )
        self._customers.upsert(
            batch_id, incremental_updates.unionByName(recomputed.filter("in_doubt"))
        )

    def result(self) -> DataFrame:
        return with_churn_label(self._customers.read())
