"""Near-duplicate detection by SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Documents whose fingerprints are within a small Hamming distance are grouped into connected components. Fingerprints
are deduplicated before the search, so exact duplicates add nothing to its cost.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.bloom import BloomFilter
from stallwise.llm.components import connected_components
from stallwise.llm.frames import (
    first_per_group,
    skew_join_groups,
    with_join_hint,
    text_or_empty,
)
from stallwise.llm.tasks import make_batch_udf
from stallwise.operators.joins import union_by_name
from stallwise.session import pin, materialise_to_parquet

MAX_HAMMING_DISTANCE = 5
_HASH_SEED = 42
# Chunks end on a word boundary and are small enough for the per-bit counts to fit in 16 bits.
_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)
_SEGMENT_WIDTHS = (32, 16, 8, 4, 2, 1)
_BUCKET_COLUMNS = ["free_from", "bucket"]


def _iter_shingles_by_chunk(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each chunk of a text, so its words are never all in memory at once."""
    words, has_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        has_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*[words[start:] for start in range(shingle_words)]))
    if words and not has_shingle:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long: the bitwise strict majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle counts as one
    shingle, and a null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_batch_udf(partial(_simhash_batch, shingle_words=shingle_words), "long")(
        text_or_empty(text_col).cast("binary")
    )


def _unsigned_less_than(left: str, right: str) -> Column:
    """Compare two long columns as unsigned integers."""
    return F.col(left).bitwiseXOR(-(2**63)) < F.col(right).bitwiseXOR(-(2**63))


def _bucket_key(value_col: str, width: int) -> Column:
    """Mask out the `width` free bits starting at `free_from`, in which values of the same bucket may differ."""
    return F.expr(f"{value_col} & ~shiftleft({2**width - 1}L, free_from)")


def _index_entries(entries: DataFrame, width: int) -> DataFrame:
    """Split each entry's free bits into two equal segments and index the entry by each of them."""
    exploded = entries.withColumn(
        "free_from", F.explode(F.array("free_from", F.col("free_from") + width))
    )
    return exploded.withColumn("bucket", _bucket_key("entry", width))


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Enumerate the buckets in which a probe can find a smaller fingerprint.

    Two values within d bits differ in at most d / 2 bits of the upper segment or at most (d - 1) / 2 of the lower one.
    A probe's `target` is its fingerprint with all bit flips so far applied; those flips count towards the distance.
    """
    segment_probes = []
    for search_offset, free_offset, penalty in ((width, 0, 0), (0, width, 1)):
        radii = range(max(max_distance - penalty, 0) // 2 + 1)
        flip_masks = [
            sum(1 << bit for bit in bits)
            for radius in radii
            for bits in combinations(range(width), radius)
        ]
        exploded = probes.withColumn(
            "flips", F.explode(F.lit(flip_masks).cast("array<long>"))
        )
        segment_probes.append(
            exploded.filter(
                f"bit_count(probe ^ target) + 2 * bit_count(flips) + {penalty} <= {max_distance}"
            ).select(
                "probe",
                F.expr(f"target ^ shiftleft(flips, free_from + {search_offset})").alias(
                    "target"
                ),
                (F.col("free_from") + free_offset).alias("free_from"),
            )
        )
    return (
        union_by_name(segment_probes)
        .withColumn("bucket", _bucket_key("target", width))
        .filter(_unsigned_less_than("bucket", "probe"))
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 64
) -> DataFrame:
    """Find all (`probe`, `entry`) pairs within `max_distance` bits in a materialized column of distinct longs.

    Pairs may appear twice. Probes are only joined to buckets of at most `bucket_limit` entries. Larger buckets are
    recursively reindexed on the two halves of their free bits, down to single bits, so the limit never drops a match.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE or bucket_limit < 2:
        raise ValueError(
            f"max_distance must be 0 to {MAX_HAMMING_DISTANCE}, and bucket_limit at least 2"
        )
    entries = fingerprints.toDF("entry").withColumn("free_from", F.lit(0))
    probes = entries.select(
        F.col("entry").alias("probe"), F.col("entry").alias("target"), "free_from"
    )
    candidates = []
    for width in _SEGMENT_WIDTHS:
        entries = _index_entries(entries, width)
        probes = _expand_probes(probes, width, max_distance)
        hot_buckets = pin(
            entries.groupBy(_BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > bucket_limit)
            .select(_BUCKET_COLUMNS)
        )
        if not (num_hot_buckets := hot_buckets.count()):
            candidates.append(probes.join(entries, _BUCKET_COLUMNS))
            break
        hot_buckets = with_join_hint(hot_buckets, num_hot_buckets)
        candidates.append(
            probes.join(hot_buckets, _BUCKET_COLUMNS, "anti").join(
                entries.join(hot_buckets, _BUCKET_COLUMNS, "anti"), _BUCKET_COLUMNS
            )
        )
        entries = pin(entries.join(hot_buckets, _BUCKET_COLUMNS, "semi"))
        probes = pin(probes.join(hot_buckets, _BUCKET_COLUMNS, "semi"))
    is_match = _unsigned_less_than("entry", "probe") & F.expr(
        f"bit_count(probe ^ entry) <= {max_distance}"
    )
    return union_by_name(candidates).filter(is_match).select("probe", "entry")


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    fingerprints = docs.select(
        F.col(id_col).alias("id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    return materialise_to_parquet(fingerprints, "fingerprints")


def _find_duplicate_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint in a multi-row component with its row count, `component_id` and `leader` fingerprint."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("rows")
    )
    groups = materialise_to_parquet(groups, "fingerprint-classes")
    roots = connected_components(
        find_hamming_pairs(groups.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    duplicates = groups.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR rows > 1"
    )
    duplicates = materialise_to_parquet(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint")),
        "linked-fingerprints",
    )
    components = duplicates.groupBy("root").agg(
        F.min("id").alias("component_id"),
        F.min_by("fingerprint", F.struct(F.isnull("id"), "id", "fingerprint")).alias(
            "leader"
        ),
        F.count("*").alias("members"),
    )
    labelled = skew_join_groups(duplicates, pin(components), "root", "members")
    return materialise_to_parquet(
        labelled.select("fingerprint", "rows", "component_id", "leader"), "components"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its component).

    Null and blank texts all have fingerprint zero, so they share a component. Rows with null or duplicate ids are
    matched like any others; `component_id` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    return skew_join_groups(
        fingerprints,
        _find_duplicate_components(fingerprints, max_distance),
        "fingerprint",
        "rows",
    ).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` component: the one with the smallest id, nulls last.

    A Bloom filter keeps documents without duplicates out of the shuffle.
    """
    fingerprints = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    components = _find_duplicate_components(fingerprints, max_distance)
    members = skew_join_groups(fingerprints, components, "fingerprint", "rows").filter(
        "leader IS NOT NULL"
    )
    unique_docs, candidates = BloomFilter.of(pin(members.select("id")), "id").split(
        docs, id_col
    )
    first_per_fingerprint = first_per_group(
        candidates, fingerprint(text_col, shingle_words), id_col
    )
    non_leaders = components.filter("fingerprint != leader").select(
        F.col("fingerprint").alias("group")
    )
    return unique_docs.union(
        first_per_fingerprint.join(non_leaders, "group", "anti").select("row.*")
    )
