"""The distribution of payment methods, updated incrementally from payment exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwise.cleaning.tables import clean_payments
from stallwise.operators.distributions import with_percentage
from stallwise.session import overriding
from stallwise.streaming.job import IncrementalJob, read_export_stream
from stallwise.streaming.keyed_table import BatchId, KeyedTable

# Kept small: only partial counts for a few methods are shuffled, and each partition writes a state file per batch.
STATE_PARTITIONS = 4


class PaymentMix(IncrementalJob):
    """Payment counts per method. Payments are never retracted, so a streaming aggregation maintains the counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = KeyedTable(
            spark,
            f"{folder}/payment_counts",
            "payment_type",
            "payment_type string, payment_count long",
            buckets=1,
        )

    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Return a stream of updated running totals for the payment methods in each batch."""
        payments = clean_payments(
            read_export_stream(self.spark, landing_dir, "payments", files_per_batch)
        )
        return (
            payments.dropna(subset="payment_type")
            .groupBy("payment_type")
            .agg(F.count("*").alias("payment_count"))
        )

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        with overriding(self.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS):
            return super().start(landing_dir, files_per_batch, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self._counts.has(batch_id):
            # Spark only commits aggregation state when the batch is evaluated, so a replay must still evaluate it.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._counts.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return with_percentage(self._counts.read(), "payment_count")
