"""A cleaned, deduplicated table built incrementally from export batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stallwise.cleaning.tables import clean_values
from stallwise.functions.text import null_safe_key
from stallwise.operators.dedup import first_per_key
from stallwise.session import computed_once, create_local_df
from stallwise.sources.schemas import EXPORTS, SOURCE_ROW
from stallwise.streaming.keyed_table import BatchId, KeyedTable


class DeduplicatedExportTable(KeyedTable):
    """Keeps the row with the lowest `source_row` per key, regardless of arrival order.

    Stores the given `columns`, or all columns by default. Each row also has a `replaced` struct with the `source_row`
    and given `columns` of the row it replaced, so that downstream results can be retracted. A merge reads no other
    stored columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, export: str, columns: Sequence[str] = ()
    ):
        self.export, key = export, EXPORTS[export].key
        self._columns = [
            key,
            SOURCE_ROW,
            *[name for name in columns or EXPORTS[export].columns if name != key],
        ]
        self._replaced = F.struct(SOURCE_ROW, *columns).alias("replaced")
        empty_df = self._clean(
            create_local_df(spark, [], EXPORTS[export].schema)
        ).select("*", self._replaced)
        super().__init__(spark, f"{folder}/{export}", key, empty_df.schema.toNullable())

    def merge(self, batch_id: BatchId, raw_df: DataFrame) -> None:
        """Clean a batch and upsert rows with a new key or a lower `source_row`. Committed batches are skipped."""
        if self.has(batch_id):
            return
        join_key = null_safe_key(F.col(self.key)).alias("_key")
        incoming_df = first_per_key(
            self._clean(raw_df).select("*", join_key), "_key", SOURCE_ROW
        )
        should_upsert = F.col("replaced").isNull() | (
            F.col(SOURCE_ROW) < F.col("replaced")[SOURCE_ROW]
        )
        with computed_once(incoming_df):
            existing_df = self.lookup(incoming_df, unique=True).select(
                join_key, self._replaced
            )
            self.upsert(
                batch_id,
                incoming_df.join(existing_df, "_key", "left").filter(should_upsert),
            )

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        if not isinstance(raw_df.schema[SOURCE_ROW].dataType, IntegralType):
            raise ValueError(
                f"the {self.export} export needs a numeric {SOURCE_ROW}, as batches may come in any order"
            )
        source_row = F.coalesce(
            SOURCE_ROW,
            F.raise_error(f"a row of the {self.export} export has no {SOURCE_ROW}"),
        )
        return (
            clean_values(raw_df, self.export)
            .withColumn(SOURCE_ROW, source_row)
            .select(self._columns)
        )
