"""Tests for loading tables into the warehouse directory and a JDBC database."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallwise import Database, read_table
from stallwise.plans.pages import PAGES
from stallwise.sources.tables import replace_tables
from stallwise.warehouse import Load
from tests.comparison import get_executed_plan
from tests.samples import generate_dirty_exports, write_csv_exports


@pytest.fixture
def csv_folder(tmp_path):
    return write_csv_exports(tmp_path / "raw", generate_dirty_exports())


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory Derby database. Derby ships with Spark and runs in its JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    derby_db = Database(f"jdbc:derby:memory:{tmp_path.name};create=true")
    derby_db.count(spark, "SYS.SYSTABLES")
    return derby_db


def get_table_row_counts(spark, database: Database) -> dict[str, int]:
    table_names = database.read(
        spark, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed"
    ).collect()
    return {name.lower(): database.count(spark, name) for (name,) in table_names}


def test_database_tables_are_replaced_atomically(spark, database):
    for table in ("north", "south"):
        database.replace(table, spark.range(1))
    with pytest.raises(Exception, match="does not exist"), database.replacing(
        spark, ["north", "south"]
    ) as staging:
        database.replace(staging["north"], spark.range(2))
        assert database.count(spark, "north") == 1
    assert get_table_row_counts(spark, database) == {"north": 1, "south": 1}
    with database.replacing(spark, ["north", "west"]) as staging:
        for staging_table in staging.values():
            database.replace(staging_table, spark.range(2))
    assert get_table_row_counts(spark, database) == {"north": 2, "south": 1, "west": 2}


def test_replace_tables_is_atomic(spark, target):
    replace_tables({"first": spark.range(1), "second": spark.range(1)}, target)
    with pytest.raises(Exception, match="stopped on purpose"):
        failing_df = spark.range(2).filter(F.raise_error("stopped on purpose").isNull())
        replace_tables({"first": spark.range(2), "second": failing_df}, target)
    assert [
        read_table(spark, target, name).count() for name in ("first", "second")
    ] == [1, 1]
    assert len(list(Path(target).glob("[!_]*/*"))) == 2


@pytest.mark.parametrize("busy_order, shuffles", [("NULL", False), ("'huge'", True)])
@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_does_not_cause_bucket_skew(spark, target, busy_order, shuffles):
    reviews = spark.range(120_000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, {busy_order}, string(id)) AS order_id"
    )
    with Load.publishing(spark, target, buckets=8) as load:
        load.write_table(reviews, "reviews")
        load.write_table(
            spark.range(100).selectExpr("string(id) AS order_id"), "orders"
        )
    stored_df = load.read_table("reviews")
    assert (
        stored_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 9_000
    )
    assert stored_df.count() == 120_000 and stored_df.exceptAll(reviews).isEmpty()
    assert (
        "Exchange"
        in get_executed_plan(load.read_table("orders").join(stored_df, "order_id"))
    ) == shuffles
