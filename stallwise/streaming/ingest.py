"""Incremental ingestion of exports into warehouse tables, avoiding full reloads."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.streaming.export_table import DeduplicatedExportTable
from stallwise.streaming.job import IncrementalJob, read_export_stream
from stallwise.streaming.keyed_table import BatchId


class TableIngest(IncrementalJob):
    """Cleans and deduplicates an export, keeping the row with the lowest `source_row` per key even if it arrives late.

    The result includes the `source_row` column.
    """

    table: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rows = DeduplicatedExportTable(spark, folder, self.table)

    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        return read_export_stream(self.spark, landing_dir, self.table, files_per_batch)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._rows.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._rows.read().drop("replaced")


class OrdersIngest(TableIngest):
    """Ingests the warehouse's orders table."""

    table = "orders"


class CustomersIngest(TableIngest):
    """Ingests the warehouse's customers table."""

    table = "customers"
