"""Round-trip tests for CSV exports."""

import csv
import gzip
import random

import pytest

from stallwise import RawExports
from stallwise.cleaning.tables import clean_reviews, clean_sellers
from stallwise.session import overriding
from stallwise.sources.csv_files import MISSING_VALUE_TOKENS, _read_header_lines
from stallwise.sources.schemas import EXPORTS
from tests.comparison import assert_same_rows
from tests.samples import generate_csv_edge_case_reviews, write_csv_file

REVIEW_COLUMNS = EXPORTS["reviews"].schema.names
SELLER_HEADER = "seller_id,seller_city,seller_state\n"


@pytest.fixture(autouse=True)
def small_partitions(spark):
    """Lower the maximum partition size so test files exceed it, as production files do."""
    with overriding(spark, "spark.sql.files.maxPartitionBytes", 10_000):
        yield


def to_expected_rows(rows: list[dict]) -> list[tuple]:
    return [
        tuple(
            None if row[name] in MISSING_VALUE_TOKENS else row[name]
            for name in REVIEW_COLUMNS
        )
        for row in rows
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_free_text_round_trips(spark, tmp_path, line_end, quoting):
    rows = generate_csv_edge_case_reviews(2_000)
    write_csv_file(
        tmp_path / "raw_reviews.csv",
        REVIEW_COLUMNS,
        rows,
        lineterminator=line_end,
        quoting=quoting,
    )
    reviews = RawExports(spark, str(tmp_path))["reviews"]
    assert reviews.schema == EXPORTS["reviews"].schema
    assert_same_rows(reviews, to_expected_rows(rows))
    assert_same_rows(
        reviews.select(REVIEW_COLUMNS[0], REVIEW_COLUMNS[6]),
        [(row[0], row[6]) for row in to_expected_rows(rows)],
    )
    assert reviews.count() == len(rows)


def test_column_order_can_differ_between_files(spark, tmp_path):
    rows = generate_csv_edge_case_reviews(60)
    rng = random.Random(1)
    for part in range(4):
        columns = rng.sample(REVIEW_COLUMNS, len(REVIEW_COLUMNS))
        write_csv_file(
            tmp_path / "raw_reviews.csv" / f"part [{part}].csv",
            columns,
            rows[part * 20 : part * 20 + 20],
        )
    (tmp_path / "raw_reviews.csv" / "_SUCCESS").touch()
    assert_same_rows(
        RawExports(spark, str(tmp_path))["reviews"], to_expected_rows(rows)
    )


@pytest.mark.parametrize("single_line", [(), ("sellers",)])
def test_deduplication_uses_file_order_when_source_row_is_missing(
    spark, tmp_path, single_line
):
    folder = tmp_path / "sellers of today"
    folder.mkdir()
    (folder / "a.csv").write_text(
        SELLER_HEADER + "".join(f"s{row % 50},town {row},aa\n" for row in range(300))
    )
    (folder / "b.csv").write_text(
        SELLER_HEADER + "".join(f"s{row % 60},village {row},bb\n" for row in range(900))
    )
    with overriding(spark, "spark.sql.files.maxPartitionBytes", 2_000):
        raw_df = RawExports(
            spark, str(tmp_path), {"sellers": folder.name}, single_line
        )["sellers"]
        cities = dict(
            clean_sellers(raw_df).select("seller_id", "seller_city").collect()
        )
    assert cities == {
        f"s{row}": f"Town {row}" if row < 50 else f"Village {row}" for row in range(60)
    }


def test_reads_gzip_with_bom_extra_column_and_missing_comment_columns(spark, tmp_path):
    header = "\ufeffreview_id,app.version,order_id,review_score,review_creation_date,review_answer_timestamp\n"
    (tmp_path / "raw_reviews.csv.gz").write_bytes(
        gzip.compress(f"{header}r1,007,o1,5,,\n".encode())
    )
    reviews = clean_reviews(RawExports(spark, str(tmp_path))["reviews"])
    assert reviews.columns[-1] == "app.version"
    assert_same_rows(reviews, [("r1", "o1", 5, None, None, "007")])


def test_record_with_too_many_fields_fails_the_read(spark, tmp_path):
    (tmp_path / "raw_sellers.csv").write_text(
        f"{SELLER_HEADER}s1,town,with a comma,aa\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        RawExports(spark, str(tmp_path))["sellers"].collect()


@pytest.mark.parametrize("copies", [1, 5_000])
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, copies):
    (tmp_path / "raw_sellers.csv").write_text(
        SELLER_HEADER + 's1,5" town,aa\ns2,town,aa\ns3,7" town,aa\n' * copies
    )
    city_counts = (
        RawExports(spark, str(tmp_path))["sellers"].groupBy("seller_city").count()
    )
    assert dict(city_counts.collect()) == dict.fromkeys(
        ['5" town', "town", '7" town'], copies
    )


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_empty_files_are_skipped(spark, tmp_path, line_end):
    folder = tmp_path / "raw_sellers.csv" / "day=1"
    folder.mkdir(parents=True)
    (folder / "0.csv").touch()
    (folder / "1.csv.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(FileNotFoundError, match="header"):
        RawExports(spark, str(tmp_path))["sellers"]
    (folder / "2.csv").write_text(f"{SELLER_HEADER}s1,town,aa\n", newline=line_end)
    assert_same_rows(
        clean_sellers(RawExports(spark, str(tmp_path))["sellers"]),
        [("s1", None, "Town", "AA")],
    )
    (folder / "3.csv").write_text(SELLER_HEADER.strip())
    assert RawExports(spark, str(tmp_path))["sellers"].count() == 1


def test_missing_column_error_includes_file_name(spark, tmp_path):
    for part in range(12):
        write_csv_file(
            tmp_path / "raw_reviews.csv" / f"{part}.csv",
            REVIEW_COLUMNS[: -1 if part == 7 else None],
            [],
        )
    with pytest.raises(
        ValueError, match=r"7\.csv lacks the columns review_answer_timestamp"
    ):
        RawExports(spark, str(tmp_path))["reviews"]


def test_header_scan_sends_same_record_count_to_python_for_larger_files(
    spark, tmp_path
):
    transferred_counts = []
    for num_records in (20_000, 40_000):
        (folder := tmp_path / str(num_records)).mkdir()
        for name in ("a.csv", "b.csv"):
            (folder / name).write_text(SELLER_HEADER + "s,c,QV\n" * num_records)
        headers = _read_header_lines(spark, str(folder))
        assert headers.keys().collect() == [SELLER_HEADER] * 2
        transferred_counts.append(headers.prev.count())
    assert transferred_counts[0] == transferred_counts[1]
