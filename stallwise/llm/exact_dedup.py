"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass hashes every text and builds a filter of potentially duplicated hashes. The second shuffles only the rows
that match the filter and compares their full SHA-256; all other rows skip the shuffle. A false positive costs one extra
shuffled row and never changes the result.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from stallwise.llm.frames import first_per_group, skew_join_groups, text_or_empty
from stallwise.session import materialise_to_parquet

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _hash_normalised_text(text_col: str) -> Column:
    return F.unhex(
        F.sha2(
            F.regexp_replace(
                text_or_empty(text_col), _IRREGULAR_WHITESPACE_PATTERN, " "
            ),
            256,
        )
    )


def _split_duplicate_candidates(
    docs: DataFrame, id_col: str, text_col: str, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into definitely unique rows and duplicate candidates, each with `id` and `digest` columns."""
    digests = materialise_to_parquet(
        docs.select(
            F.col(id_col).alias("id"), _hash_normalised_text(text_col).alias("digest")
        ),
        "digests",
    )
    return BloomFilter.of_repeats(digests, "digest", max_filter_bytes).split(
        digests, "digest"
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each input row's id, `keep_id`, `group_size`, `kept` flag and the `text_sha256` of its normalised text.

    `keep_id` is the smallest id in a duplicate group, and is null only if all its ids are null. `kept` is true for rows
    with that id, so a row that appears twice counts twice in `group_size` and gets the same result both times.
    """
    unique_docs, candidates = _split_duplicate_candidates(
        docs, id_col, text_col, max_filter_bytes
    )
    groups = candidates.groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    candidate_results = skew_join_groups(
        candidates,
        materialise_to_parquet(groups, "copy-groups"),
        "digest",
        "group_size",
    )
    unique_results = unique_docs.withColumns(
        {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")}
    )
    return unique_results.unionByName(candidate_results).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep exactly one row per normalised text, even among identical rows: the one with the smallest id, nulls last.

    Duplicate candidates are selected from `docs` by id to avoid hashing the remaining texts a second time.
    """
    _, candidates = _split_duplicate_candidates(
        docs, id_col, text_col, max_filter_bytes
    )
    unique_docs, candidate_docs = BloomFilter.of(
        candidates, "id", max_filter_bytes
    ).split(docs, id_col)
    return unique_docs.union(
        first_per_group(candidate_docs, _hash_normalised_text(text_col), id_col).select(
            "row.*"
        )
    )
