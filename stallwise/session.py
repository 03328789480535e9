"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites adds several JVM calls to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "stallwise", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from `conf` or from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same SparkContext and configuration but isolated session state."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    original = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stallwise-"))
    return spark.sparkContext.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder inside the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    return HadoopFileSystem(spark).create_folder(folder, temporary=True)


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in a scratch folder, for jobs with no explicit output path."""
    return f"{create_scratch_folder(spark, prefix)}/run"


def materialise_to_parquet(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet in a scratch folder and read them back.

    Unlike a checkpoint, the result has size statistics and supports pruning.
    """
    path = new_run_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, so that downstream stages see the same partitions after any failure."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[None]:
    """Lazily persist `rows` to executor disk for reuse within a `with` block.

    Unlike a checkpoint, this preserves lineage and partitioning, and frees the storage when the block exits.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame. Using Arrow embeds the rows in the plan, so Spark knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Run one independent action per item concurrently, so that a small table does not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
