"""End-to-end CLI tests, from raw exports to console output and persisted results."""

import pytest

from stallwise.catalog import QUERIES
from stallwise.cli import main
from stallwise.definitions import build_standalone_sql
from stallwise.sources.schemas import EXPORTS
from stallwise.sources.tables import read_table
from stallwise.streaming.ingest import CustomersIngest
from tests.comparison import assert_matches_sql
from tests.samples import (
    generate_dirty_exports,
    six_orders,
    write_csv_file,
    write_parquet_exports,
    write_parquet_file,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_quarantine_preserves_raw_values_and_is_overwritten_on_rerun(
    spark, odd_folder, tmp_path
):
    sellers = [
        {"seller_id": "s1", "seller_city": city} for city in ("town", "town", " TOWN")
    ]
    for raw_folder in (
        odd_folder,
        write_parquet_exports(tmp_path / "raw", {"sellers": sellers}),
    ):
        main(
            [
                "run",
                "rejected_rows_report",
                raw_folder,
                "--target",
                str(tmp_path / "quarantine"),
            ]
        )
    rejected = (
        read_table(spark, str(tmp_path / "quarantine"), "rejected_sellers")
        .toPandas()
        .sort_values("source_row")
    )
    assert rejected[["source_row", "seller_city", "reason"]].values.tolist() == [
        [1, "town", "exact_repeat"],
        [2, " TOWN", "conflicting_repeat"],
    ]


def test_stream_processes_available_files(spark, six_orders_folder, tmp_path, capsys):
    write_parquet_file(
        tmp_path / "raw_order_items" / "0.parquet", "items", six_orders()["items"]
    )
    main(
        [
            "stream",
            "monthly_revenue",
            str(tmp_path),
            str(tmp_path / "job"),
            "--orders",
            six_orders_folder,
        ]
    )
    assert "|2018-02|110.00 |2" in capsys.readouterr().out


def test_incremental_merges_match_full_clean_table(spark, odd_folder, tmp_path):
    for part in (1, 0):
        export_path = tmp_path / f"{part}.parquet"
        write_parquet_file(
            export_path, "customers", generate_dirty_exports()["customers"][part::2]
        )
        main(
            [
                "merge",
                "customers",
                str(export_path),
                str(tmp_path / "job"),
                "--batch",
                f"day-{part}",
            ]
        )
    merged_df = (
        CustomersIngest(spark, str(tmp_path / "job")).result().drop("source_row")
    )
    assert_matches_sql(merged_df, odd_folder, build_standalone_sql("clean_customers"))


def test_merge_is_idempotent(spark, six_orders_folder, tmp_path, capsys):
    write_csv_file(
        tmp_path / "units.csv", list(EXPORTS["items"].columns), six_orders()["items"]
    )
    command = [
        "merge",
        "monthly_revenue",
        str(tmp_path / "units.csv"),
        str(tmp_path / "job"),
        "--batch",
        "monday",
    ]
    for _ in range(2):
        main([*command, "--orders", six_orders_folder])
        assert "|2018-02|110.00 |2" in capsys.readouterr().out


def test_customer_merge_requires_source_row(spark, tmp_path):
    write_csv_file(
        tmp_path / "today.csv",
        list(EXPORTS["customers"].columns),
        [{"customer_id": "c1"}],
    )
    with pytest.raises(ValueError, match="source_row"):
        main(
            [
                "merge",
                "customers",
                str(tmp_path / "today.csv"),
                str(tmp_path / "job"),
                "--batch",
                "today",
            ]
        )
