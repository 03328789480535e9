"""Tests that incremental jobs converge to the batch result despite out-of-order data, restarts and replays."""

import os
import time
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stallwise import RawExports, open_warehouse
from stallwise.definitions import build_standalone_sql
from stallwise.operators.joins import union_by_name
from stallwise.session import create_local_df
from stallwise.sources.files import HadoopFileSystem
from stallwise.sources.schemas import EXPORTS
from stallwise.streaming.churn_labels import ChurnLabels
from stallwise.streaming.delivery_reviews import DeliveryReviews
from stallwise.streaming.ingest import OrdersIngest
from stallwise.streaming.keyed_table import KeyedTable
from stallwise.streaming.payment_mix import PaymentMix
from stallwise.streaming.sales import CustomerSpend, MonthlyRevenue
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import generate_dirty_exports, write_csv_file, write_parquet_file


def create_job(job_class, spark, target, folder):
    if job_class in (MonthlyRevenue, CustomerSpend):
        return job_class(
            spark,
            str(target),
            open_warehouse(spark, folder)["orders"],
            orders_version="only",
        )
    return job_class(spark, str(target))


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that is incremented on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.filter(
            F.udf(lambda: read_counter.add(1) is None, "boolean").asNondeterministic()()
        ),
        read_counter,
    )


def make_export_batch(spark, table: str, columns: str, *rows: tuple):
    """Build a test DataFrame with the export's schema, filling unspecified columns with null."""
    schema = EXPORTS[table].schema
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_local_df(
        spark, [tuple(map(record.get, schema.names)) for record in records], schema
    )


def get_cached_rdd_ids(spark) -> set:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_manually_applied_batches_are_idempotent(spark, odd_folder, tmp_path):
    job = create_job(CustomerSpend, spark, tmp_path, odd_folder)
    items = RawExports(spark, odd_folder)["items"]
    for item_id in ("2", "1", "2", None):
        job.apply(
            items.filter(F.col("order_item_id").eqNullSafe(item_id)), f"units-{item_id}"
        )
    assert_matches_sql(job.result(), odd_folder, build_standalone_sql("customer_spend"))


def test_items_and_ledger_changes_are_read_once(
    spark, six_orders_folder, tmp_path, monkeypatch
):
    def changes_spy(table, batch_id):
        changes_df, change_reads[batch_id] = with_read_counter(
            original_changes(table, batch_id)
        )
        return changes_df

    original_changes = KeyedTable.changes
    change_reads = {}
    monkeypatch.setattr(KeyedTable, "changes", changes_spy)
    items, item_reads = with_read_counter(RawExports(spark, six_orders_folder)["items"])
    create_job(CustomerSpend, spark, tmp_path, six_orders_folder).apply(items, "monday")
    assert (item_reads.value, change_reads["monday"].value) == (6, 5)


def test_customer_spend_reflects_order_updates_with_nulls_and_duplicates(
    spark, tmp_path
):
    def create_spend_job(*orders: tuple) -> CustomerSpend:
        orders_df = create_local_df(
            spark, orders, "order_id string, customer_id string, order_status string"
        )
        return CustomerSpend(spark, str(tmp_path), orders_df)

    def make_items(*rows: tuple):
        return make_export_batch(spark, "items", "order_id product_id price", *rows)

    cached_before = get_cached_rdd_ids(spark)
    job = create_spend_job(
        *[
            (*ids, "delivered")
            for ids in [("o1", "a"), ("o2", "b"), ("o3", None), (None, "a")]
        ]
    )
    job.apply(
        make_items(
            ("o1", "p", "5"),
            ("o1", "p", "5"),
            ("o2", "p", None),
            ("o3", "p", "7"),
            (None, "p", "9"),
        ),
        0,
    )
    job.apply(make_items(("o1", "p", "5"), ("o1", None, "8")), 1)
    assert_same_rows(job.result(), [("a", 3, 3, 15, 5.0), ("b", 1, 0, 0, 0.0)])

    job = create_spend_job(
        ("o1", "b", "delivered"), ("o3", "", "delivered"), ("o4", "c", "delivered")
    )
    with mock.patch.object(
        HadoopFileSystem, "write", side_effect=OSError("stopped on purpose")
    ), pytest.raises(OSError):
        job.apply(make_items(), 2)
    job.apply(make_items(), 2)
    assert_same_rows(job.result(), [("", 1, 1, 7, 7.0), ("b", 4, 3, 15, 5.0)])
    assert get_cached_rdd_ids(spark) <= cached_before


def make_orders_and_reviews_batch(spark, orders: list[tuple], reviews: list[tuple]):
    dfs_by_table = {
        "orders": make_export_batch(
            spark,
            "orders",
            "source_row order_id order_status order_delivered_customer_date",
            *orders,
        ),
        "reviews": make_export_batch(
            spark, "reviews", "source_row review_id order_id review_score", *reviews
        ),
    }
    return union_by_name(
        df.withColumn("export", F.lit(table)) for table, df in dfs_by_table.items()
    )


def test_orders_and_reviews_are_read_once(spark, tmp_path):
    job = DeliveryReviews(spark, str(tmp_path))
    cached_before = get_cached_rdd_ids(spark)
    for batch_id, order_id in enumerate(["o1", "o2"]):
        input_df = make_orders_and_reviews_batch(
            spark,
            [(batch_id, order_id, "delivered", "2024-01-05")],
            [(batch_id, "r", "o2", "4")],
        )
        batch_df, read_counter = with_read_counter(input_df)
        job.apply(batch_df, batch_id)
        assert read_counter.value == 2
    assert_same_rows(job.result(), [("r", "o2", 4, "Late")])
    assert get_cached_rdd_ids(spark) <= cached_before


def test_review_join_handles_null_duplicate_and_superseded_rows(spark, tmp_path):
    job = DeliveryReviews(spark, str(tmp_path))
    delivered = ("delivered", "2024-01-05")
    reviews = [
        (5, None, "o2", "1"),
        (6, "moves", "o1", "2"),
        (7, "waits", "o2", None),
        (8, "lost", None, "3"),
    ]
    job.apply(
        make_orders_and_reviews_batch(
            spark, [(5, "o1", *delivered), (6, None, *delivered)], reviews
        ),
        0,
    )
    assert_same_rows(job.result(), [("moves", "o1", 2, "Late")])

    reviews = [
        (1, None, "o2", "5"),
        (2, "moves", "unknown", "2"),
        (3, "", "o1", "4"),
        (9, "waits", "o1", "1"),
    ]
    job.apply(
        make_orders_and_reviews_batch(
            spark, [(7, "o2", *delivered), (8, "o2", "canceled", None)], reviews * 2
        ),
        1,
    )
    assert_same_rows(
        job.result(),
        [(None, "o2", 5, "Late"), ("waits", "o2", None, "Late"), ("", "o1", 4, "Late")],
    )

    job.apply(
        make_orders_and_reviews_batch(spark, [(1, "o2", "canceled", None)], []), 2
    )
    assert_same_rows(job.result(), [("", "o1", 4, "Late")])


def test_superseded_order_is_retracted_from_churn_labels(spark, tmp_path):
    columns = ["source_row", "order_id", "customer_id", "order_purchase_timestamp"]
    batches = [
        [
            (5, "o1", "gone", "2025-01-01"),
            (6, "o2", "earlier", "2024-12-01"),
            (7, "o3", "earlier", "2023-01-01"),
        ],
        [(1, "o1", None, "2023-07-01"), (2, "o2", "earlier", None)],
    ]
    for part, rows in enumerate(batches):
        path = tmp_path / "raw_orders" / f"{part}.parquet"
        write_parquet_file(path, "orders", [dict(zip(columns, row)) for row in rows])
        labels = ChurnLabels(spark, str(tmp_path / "job")).catch_up(str(tmp_path))
    assert_same_rows(labels.drop("last_purchase_date"), [("earlier", 181, 1)])


def test_csv_stream_ingests_files_and_fails_on_header_mismatch(spark, tmp_path):
    orders = generate_dirty_exports()["orders"]
    columns = EXPORTS["orders"].schema.names
    for part in range(2):
        write_csv_file(
            tmp_path / "raw_orders.csv" / f"{part}.csv", columns[::-1], orders[part::2]
        )
    ingested_df = OrdersIngest(spark, str(tmp_path / "job")).catch_up(
        str(tmp_path), files_per_batch=1
    )
    assert_same_rows(
        ingested_df.drop("source_row"), open_warehouse(spark, str(tmp_path))["orders"]
    )

    write_csv_file(tmp_path / "raw_orders.csv" / "2.csv", columns, orders)
    with pytest.raises(StreamingQueryException, match="header"):
        OrdersIngest(spark, str(tmp_path / "job")).catch_up(str(tmp_path))


def test_ingest_fails_on_null_source_row(spark, tmp_path):
    write_parquet_file(
        tmp_path / "raw_orders" / "0.parquet",
        "orders",
        [{"source_row": None, "order_id": "o1"}],
    )
    with pytest.raises(StreamingQueryException, match="has no source_row"):
        OrdersIngest(spark, str(tmp_path / "job")).catch_up(str(tmp_path))


@pytest.mark.parametrize(
    "job_class, definition",
    [(ChurnLabels, "churn_labels"), (DeliveryReviews, "delivery_reviews")],
)
def test_reversed_input_with_compaction_matches_sql(
    spark, odd_folder, tmp_path, monkeypatch, job_class, definition
):
    monkeypatch.setattr(KeyedTable, "compact_after", 2)
    for table in ("orders", "reviews"):
        rows = sorted(
            generate_dirty_exports()[table], key=lambda row: -row["source_row"]
        )
        for part in range(4):
            path = tmp_path / EXPORTS[table].file_stem / f"{part}.parquet"
            write_parquet_file(path, table, rows[part * 50 : part * 50 + 50])
            os.utime(path, (part, part))
    result = job_class(spark, str(tmp_path / "job")).catch_up(
        str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(result, odd_folder, build_standalone_sql(definition))
    assert list(tmp_path.glob("job/orders/data/1-*"))


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    for part, mtime in enumerate([time.time(), time.time() - 400 * 86_400]):
        path = tmp_path / "raw_payments" / f"{part}.parquet"
        write_parquet_file(
            path, "payments", [{"order_id": "o1", "payment_type": "voucher"}]
        )
        os.utime(path, (mtime, mtime))
        payment_mix = PaymentMix(spark, str(tmp_path / "job")).catch_up(str(tmp_path))
    assert_same_rows(payment_mix, [("voucher", 2, 100.0)])


def test_monthly_revenue_handles_late_arriving_orders_and_status_updates(
    spark, six_orders_folder, tmp_path
):
    orders = open_warehouse(spark, six_orders_folder)["orders"]
    items = RawExports(spark, six_orders_folder)["items"]
    job = MonthlyRevenue(spark, str(tmp_path), orders.filter("order_id = 'o1'"))
    job.apply(items, "monday")
    assert_same_rows(job.result(), [("2018-01", 150, 1)])

    updated_orders = orders.withColumn(
        "order_status", F.expr("if(order_id = 'o1', 'canceled', order_status)")
    )
    job = MonthlyRevenue(spark, str(tmp_path), updated_orders, "tuesday")
    job.apply(items.filter("order_id = 'o4'"), "tuesday")
    assert_same_rows(job.result(), [("2018-02", 110, 2), ("2018-04", 40, 1)])

    unreadable_orders = updated_orders.filter(
        F.raise_error("the same orders were read again").isNull()
    )
    job = MonthlyRevenue(spark, str(tmp_path), unreadable_orders, "tuesday")
    job.apply(items.filter("order_id = 'o4'"), "wednesday")
    assert_same_rows(job.result(), [("2018-02", 110, 2), ("2018-04", 60, 1)])


def test_customer_history_is_read_only_when_latest_purchase_is_retracted(
    spark, tmp_path, monkeypatch
):
    def apply_batch(batch_id: int, *orders: tuple) -> None:
        rows = [
            (source_row, order_id, "guest", None, day, None, None, None, None)
            for source_row, order_id, day in orders
        ]
        job.apply(create_local_df(spark, rows, EXPORTS["orders"].schema), batch_id)

    def related_to_spy(table, keys_df, column):
        lookup_key_counts.append(keys_df.count())
        return original_related_to(table, keys_df, column)

    job = ChurnLabels(spark, str(tmp_path))
    original_related_to = KeyedTable.related_to
    lookup_key_counts = []
    monkeypatch.setattr(KeyedTable, "related_to", related_to_spy)
    apply_batch(0, (5, "old", "2023-01-01"), (6, "last", "2024-01-01"))
    apply_batch(1, (1, "old", "2022-01-01"))
    apply_batch(2, (2, "last", None))
    assert (
        lookup_key_counts == [0, 0, 1]
        and job.result().first().last_purchase_date.year == 2022
    )
