"""The order funnel, updated incrementally from order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.facts import RECEIVED_AT, SHIPPED_AT
from stallwise.functions.arithmetic import zero_if_null
from stallwise.reports.orders import funnel_stages, with_funnel_rates
from stallwise.streaming.export_table import DeduplicatedExportTable
from stallwise.streaming.job import IncrementalJob, read_export_stream
from stallwise.streaming.keyed_table import BatchId, KeyedTable


class OrderFunnel(IncrementalJob):
    """Order counts per funnel stage. Each batch adds its upserted orders and subtracts the rows they replace."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = DeduplicatedExportTable(
            spark, folder, "orders", ("order_status", SHIPPED_AT, RECEIVED_AT)
        )
        self._stages = KeyedTable(
            spark, f"{folder}/funnel", "stage", "stage string, orders long", buckets=1
        )

    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        return read_export_stream(self.spark, landing_dir, "orders", files_per_batch)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self._stages.has(batch_id):
            return
        self._orders.merge(batch_id, batch_df.dropna(subset="order_id"))
        changes = self._orders.changes(batch_id)
        additions = changes.drop("order_id", "replaced").withColumn("sign", F.lit(1))
        retractions = changes.dropna(subset="replaced").select(
            "replaced.*", F.lit(-1).alias("sign")
        )
        stages = funnel_stages()
        deltas = (
            additions.unionByName(retractions)
            .agg(
                *[
                    F.sum(F.when(condition, F.col("sign"))).alias(stage)
                    for stage, condition in stages.items()
                ]
            )
            .unpivot([], list(stages), "stage", "orders")
        )
        counts = (
            self._stages.read()
            .unionByName(deltas)
            .groupBy("stage")
            .agg(F.sum("orders").alias("orders"))
        )
        self._stages.upsert(batch_id, counts.fillna(0))

    def result(self) -> DataFrame:
        counts = [
            zero_if_null(F.sum(F.when(F.col("stage") == stage, F.col("orders")))).alias(
                stage
            )
            for stage in funnel_stages()
        ]
        return with_funnel_rates(self._stages.read().agg(*counts))
