"""Sample corpora and helpers for testing the corpus operators. All texts are synthetic."""

import random
import re
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"id key row group page position bitmap digest fingerprint leader identity size copies repeat count".split(),
    *"language label score rule host coded turns conversation shard kept".split(),
    "a.b",
    "with space",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words",
    "  It's\tBOB'S\n\ncafé,  isn't it?  ",
    "12345 +++ 6.7",
    "no\u00a0break\u00a0 space\u2003 \u3000 wide\u0085 \x1c\x00end",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul ǅ ﬁ Å",
    "日本語のテキスト 한국어 단어 हिन्दी शब्द 🙂 👩‍👩‍👧 \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext </w>",
    "a" * 5_001,
    "!?" * 700 + "'ll've",
]


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_random_texts(count: int) -> list[str]:
    """Generate random strings mixing Unicode whitespace, characters from EDGE_CASE_TEXTS and arbitrary code points."""
    rng = random.Random(count)
    alphabets = [
        [char for char in map(chr, range(0x3001)) if char.isspace()],
        [" ", "\n", "'s", "'", "the", "<|endoftext|>"],
        sorted(set("".join(filter(None, EDGE_CASE_TEXTS)))),
        [
            chr(code_point)
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        ],
    ]
    return [
        "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id` and `text` columns."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def query_parquet_table(folder: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(folder, f"{table}.parquet")))
        return connection.execute(sql).fetchall()
