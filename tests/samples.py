"""Small raw export datasets for tests. All values are synthetic, and some are intentionally malformed."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallwise.sources.csv_files import MISSING_VALUE_TOKENS
from stallwise.sources.schemas import (
    EXPORTS,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASUREMENT_COLUMNS,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
    SOURCE_ROW,
)

Exports = dict[str, list[dict]]


def add_source_row_numbers(rows: list[dict]) -> list[dict]:
    """Return the rows with `source_row` defaulting to each row's list index."""
    return [{SOURCE_ROW: index, **row} for index, row in enumerate(rows)]


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write one export's rows to Parquet, filling missing columns with null."""
    columns = EXPORTS[table].schema.names
    schema = pa.schema(
        [(name, pa.int64() if name == SOURCE_ROW else pa.string()) for name in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(add_source_row_numbers(rows), schema), path)


def write_parquet_exports(folder: Path, exports: Exports) -> str:
    """Write all eight exports as Parquet and return the folder path. Omitted tables are written empty."""
    for table, export in EXPORTS.items():
        write_parquet_file(
            folder / f"{export.file_stem}.parquet", table, exports.get(table, [])
        )
    return str(folder)


def write_csv_file(path: Path, columns: list[str], rows: list[dict], **dialect) -> None:
    """Write the given columns of each row using the standard library CSV writer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(rows)


def write_csv_exports(folder: Path, exports: Exports) -> str:
    """Write all eight exports as CSV and return the folder path. Omitted tables are written empty."""
    for table, export in EXPORTS.items():
        write_csv_file(
            folder / f"{export.file_stem}.csv",
            export.schema.names,
            add_source_row_numbers(exports.get(table, [])),
        )
    return str(folder)


def _rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def six_orders() -> Exports:
    """Return a hand-checkable dataset that distinguishes the three definitions of "late" and "average order value"."""
    return {
        "orders": _rows(
            "order_id customer_id order_status order_purchase_timestamp order_delivered_carrier_date"
            " order_delivered_customer_date order_estimated_delivery_date",
            (
                "o1",
                "c1",
                "delivered",
                "2018-01-01 10:00:00",
                "2018-01-02",
                "2018-01-05 09:00:00",
                "2018-01-10",
            ),
            (
                "o2",
                "c1",
                "delivered",
                "2018-02-01 09:00:00",
                "2018-02-02",
                "2018-02-10 15:00:00",
                "2018-02-10",
            ),
            (
                "o3",
                "c2",
                "delivered",
                "2018-02-02 12:00:00",
                "2018-02-03",
                "2018-02-20 12:00:00",
                "2018-02-15",
            ),
            ("o4", "c3", "delivered", "2018-04-01", "2018-04-02", None, "2018-04-15"),
            ("o5", "c4", "canceled", "2018-08-01 12:00:00", None, None, "2018-08-20"),
            ("o6", "c5", "shipped", "2018-07-01", "2018-07-02", None, "2018-07-20"),
        ),
        "items": _rows(
            "order_id product_id seller_id price",
            ("o1", "p1", "s1", "100"),
            ("o1", "p2", "s2", "50"),
            ("o2", "p1", "s1", "30"),
            ("o3", "p2", "s2", "80"),
            ("o4", "p3", "s1", "20"),
            ("o5", "p1", "s1", "999"),
        ),
        "payments": _rows(
            "order_id payment_type payment_installments payment_value",
            ("o1", "credit_card", "3", "120"),
            ("o1", "voucher", "1", "30"),
            ("o2", "credit_card", "1", "30"),
            ("o3", "credit_card", "8", "80"),
            ("o4", "bank_slip", "1", "20"),
            ("o5", "credit_card", "1", "999"),
        ),
        "reviews": _rows(
            "review_id order_id review_score",
            ("r1", "o1", "5"),
            ("r2", "o2", "4"),
            ("r3", "o3", "1"),
            ("r4", "o4", "3"),
            ("r5", "o5", "2"),
        ),
        "customers": _rows(
            "customer_id customer_unique_id customer_city customer_state",
            ("c1", "u1", " são paulo", "aa"),
            ("c2", "u1", "RIO", " AA"),
            ("c3", "u2", "vila-nova", "bb"),
            ("c4", "u3", None, "BB"),
            ("c6", "u4", "rio", None),
        ),
        "sellers": _rows(
            "seller_id seller_city seller_state",
            ("s1", " rio", "aa"),
            ("s2", "d'oeste", "BB"),
            ("s3", None, "cc"),
        ),
        "products": _rows(
            "product_id product_category_name product_weight_g",
            ("p1", "brinquedos", "100"),
            ("p2", "livros", "300"),
            ("p3", None, "heavy"),
        ),
        "translation": _rows(
            "product_category_name product_category_name_english",
            ("brinquedos", "toys"),
        ),
    }


def generate_dirty_exports(seed: int = 7) -> Exports:
    """Generate exports with nulls, malformed values, ties, duplicates, orphan keys and one hot key per ID type."""
    rng = random.Random(seed)

    def one_of(*values):
        return lambda: rng.choice(values)

    def with_edge_cases(generator, *edge_cases):
        return lambda: (
            generator() if rng.random() < 0.8 else rng.choice([None, *edge_cases])
        )

    def make_id_generator(prefix: str, count: int):
        return with_edge_cases(
            lambda: f"{prefix}{rng.randrange(count)}",
            *[f"{prefix}0"] * 3,
            f"{prefix.upper()}1",
            "",
        )

    def generate_timestamp() -> str:
        day = f"{rng.choice([2023, 2024])}-{rng.randint(1, 12):02}-{rng.choice([1, 2, 10, 28]):02}"
        return day + rng.choice(["", " 00:00:01", " 02:30:00", " 23:59:59"])

    timestamp = with_edge_cases(
        generate_timestamp,
        "",
        "NA",
        "2023-02-30",
        "01/02/2023",
        "2023-1-5",
        "2023-03-01 24:00:00",
        "\u00a02024-02-29\n",
    )
    money = with_edge_cases(
        one_of("10", "10.00", "49.9", "99.995", "250.005"),
        "0",
        "-5.005",
        "1e2",
        " .5\t",
        "4,5",
        "NaN",
    )
    integer = with_edge_cases(
        one_of("1", "1", "2", "3", "5", "5", "8"),
        "4.0",
        "2.5",
        "0",
        "-1",
        " 10 ",
        "3000000000",
        "two",
    )
    measurement = with_edge_cases(
        one_of("1", "2", "3", "10", "250.5"),
        "0",
        "8.28E+02",
        "1e999",
        "Infinity",
        "30 cm",
    )
    status = with_edge_cases(
        one_of("delivered", " Delivered", "DELIVERED\n"),
        "canceled",
        "cancelled",
        "shipped",
        " ",
    )
    city = with_edge_cases(
        one_of("são d'oeste", " VILA-NOVA 2a", "rio\t do  sul\u00a0", "ÉVORA"),
        "",
        " \n",
    )
    state = with_edge_cases(one_of("aa", " AA", "bb\t", "Cc"), "", "\u00a0")
    category = with_edge_cases(
        lambda: f"tipo_{rng.randrange(16)}", "TIPO_1", " tipo_1", ""
    )
    comment = with_edge_cases(
        one_of(None, 'said "fine", then\r\nleft', "C:\\new\\", "ótimo 😀\n"), "NA", " "
    )
    generators = {
        "order_id": make_id_generator("o", 90),
        "customer_id": make_id_generator("c", 45),
        "customer_unique_id": make_id_generator("u", 20),
        "product_id": make_id_generator("p", 30),
        "seller_id": make_id_generator("s", 16),
        "review_id": make_id_generator("r", 90),
        "order_status": status,
        "payment_type": with_edge_cases(
            one_of("credit_card", "voucher", "bank_slip"), "VOUCHER", " voucher", ""
        ),
        "product_category_name": category,
        "product_category_name_english": with_edge_cases(
            lambda: f"kind_{rng.randrange(12)}"
        ),
        **dict.fromkeys(
            [
                *ORDER_TIMESTAMP_COLUMNS,
                *REVIEW_TIMESTAMP_COLUMNS,
                "shipping_limit_date",
            ],
            timestamp,
        ),
        **dict.fromkeys(["price", "freight_value", "payment_value"], money),
        **dict.fromkeys(["payment_installments", "review_score"], integer),
        **dict.fromkeys(PRODUCT_MEASUREMENT_COLUMNS, measurement),
        **dict.fromkeys(REVIEW_COMMENT_COLUMNS, comment),
        **dict.fromkeys(["customer_city", "seller_city"], city),
        **dict.fromkeys(["customer_state", "seller_state"], state),
        **dict.fromkeys(
            ["customer_zip_code_prefix", "seller_zip_code_prefix"],
            one_of("01001", "99000", None),
        ),
        **dict.fromkeys(
            ["order_item_id", "payment_sequential"], one_of("1", "2", None)
        ),
    }
    row_counts = dict(
        orders=170,
        items=260,
        customers=70,
        products=70,
        sellers=35,
        payments=160,
        reviews=130,
        translation=14,
    )
    exports = {}
    for table, row_count in row_counts.items():
        rows = [
            {column: generators[column]() for column in EXPORTS[table].columns}
            for _ in range(row_count)
        ]
        rows = add_source_row_numbers(rows + rng.sample(rows, row_count // 8))
        exports[table] = rng.sample(rows, len(rows))
    return exports


def generate_csv_edge_case_reviews(count: int) -> list[dict]:
    """Generate reviews whose fields are random mixes of CSV parsing edge cases, including one very long comment."""
    rng = random.Random(count)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "😀",
        "word",
        *MISSING_VALUE_TOKENS,
    ]
    rows = [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in EXPORTS["reviews"].columns
        }
        for _ in range(count)
    ]
    rows[0]["review_comment_message"] = 'a "long" story,\r\n' * 10_000
    return add_source_row_numbers(rows)
