"""Bloom filters built on Spark's native bitmap aggregates, used to filter out irrelevant rows before a shuffle."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.session import pin

# A 512 MiB filter holding 500 million keys has a false positive rate of about 3%.
MAX_FILTER_BYTES = 512 << 20
_PAGE_BITS = 32_768
_NUM_HASHES = 3
_BITS_PER_KEY = 16
_COUNTERS_PER_ROW = 256


def _page_index(key: Column, num_pages: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_pages))


def _bit_positions(key: Column) -> list[Column]:
    """Return a key's bit positions. They all fall in one page, so a lookup needs only one join."""
    key_hash = F.xxhash64(F.lit("position"), key)
    return [
        F.pmod(F.shiftright(key_hash, 16 * probe), F.lit(_PAGE_BITS)).cast("int")
        for probe in range(_NUM_HASHES)
    ]


def _explode_bit_positions(df: DataFrame, key_col: str, num_pages: int) -> DataFrame:
    position = F.explode(F.array(*_bit_positions(F.col(key_col))))
    return df.select(
        _page_index(F.col(key_col), num_pages).alias("page"), position.alias("position")
    )


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(position, 3) + 1, 1)), 16, 10)
    return F.getbit(byte.cast("int"), position % 8) == 1


def _compute_page_count(num_keys: float, max_bytes: int) -> int:
    return max(
        1, min(ceil(num_keys * _BITS_PER_KEY / _PAGE_BITS), max_bytes * 8 // _PAGE_BITS)
    )


class BloomFilter:
    """Probabilistic set of keys, including null, with possible false positives but no false negatives.

    Its size scales with the key count up to `max_bytes`, which caps the broadcast. Beyond that, only the false positive
    rate grows.
    """

    def __init__(self, positions_df: DataFrame, num_pages: int):
        by_page = (
            positions_df.withColumn("page", F.col("page") % num_pages)
            .repartition("page")
            .groupBy("page")
        )
        self._bitmaps = pin(
            by_page.agg(F.bitmap_construct_agg("position").alias("bitmap"))
        )
        self._pages = num_pages

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter of all keys in `df`. Scans the input twice."""
        num_pages = _compute_page_count(df.count(), max_bytes)
        return cls(_explode_bit_positions(df, key_col, num_pages), num_pages)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter of the duplicate keys in `df`. Scans the input twice.

        Tasks add their keys to a sparse counting Bloom filter, whose counters are summed across the cluster. Positions
        with a count above one are folded into the much smaller filter that is broadcast.
        """
        row_count = df.count()
        num_pages = _compute_page_count(row_count / 2, max_bytes)
        fold_factor = max(
            1, ceil(row_count * _COUNTERS_PER_ROW / _PAGE_BITS / num_pages)
        )
        counts_df = (
            _explode_bit_positions(df, key_col, num_pages * fold_factor)
            .groupBy("page", "position")
            .count()
        )
        return cls(counts_df.filter(F.col("count") > 1), num_pages)

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into definite non-matches and possible matches, in that order, without a shuffle."""
        page = _page_index(F.col(key_col), self._pages)
        keyed_df = df.select(
            page.alias("page"), F.col(key_col).alias("key"), F.struct("*").alias("row")
        )
        joined_df = keyed_df.join(F.broadcast(self._bitmaps), "page", "left")
        might_contain = F.col("bitmap").isNotNull()
        for position in _bit_positions(F.col("key")):
            might_contain &= _is_bit_set(F.col("bitmap"), position)
        return joined_df.filter(~might_contain).select("row.*"), joined_df.filter(
            might_contain
        ).select("row.*")
