"""The streaming export reader and base class shared by all incremental jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwise.sources.csv_files import stream_csv
from stallwise.sources.files import HadoopFileSystem
from stallwise.sources.schemas import EXPORTS
from stallwise.streaming.keyed_table import BatchId


def read_export_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an export's files from the landing directory as a stream, using its declared schema.

    CSV files land in a folder such as raw_orders.csv. If there is none, Parquet files are expected in raw_orders.
    """
    spec = EXPORTS[table]
    folder = f"{landing_dir}/{spec.file_stem}"
    # By default Spark ignores files over a week older than the newest one, which could skip a copied backfill.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopFileSystem(spark).exists(f"{folder}.csv"):
        return stream_csv(spark, reader, f"{folder}.csv", spec)
    return reader.schema(spec.schema).parquet(folder)


class IncrementalJob(ABC):
    """Base class for jobs that store a result in `folder` and update it one batch at a time.

    There is no watermark, as rows may arrive months late and must still be counted. A job with several tables commits
    them in a fixed order, and each skips batches it has already committed, so a replay after an interruption performs
    only the remaining writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read_stream(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one batch to the stored tables. Idempotent: reapplying a batch id changes nothing."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query on the landing directory.

        With a `trigger_interval` such as "5 minutes" it keeps running; otherwise it processes the available files and
        stops. The checkpoint is stored alongside the tables to keep batch ids and commits in sync.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.read_stream(landing_dir, files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"stream-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have landed since the last run, and return the result."""
        self.start(landing_dir, files_per_batch).awaitTermination()
        return self.result()
