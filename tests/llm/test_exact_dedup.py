"""Test exact deduplication against a Python reference, and the Bloom filter that avoids shuffling unique rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from stallwise.llm import frames, queries
from stallwise.llm.bloom import BloomFilter
from stallwise.llm.definitions import EXACT_DEDUP_SQL
from stallwise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    query_parquet_table,
    with_conflicting_columns,
)


def compute_expected_duplicates(ids: list, texts: list) -> list[tuple]:
    normalised_texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    groups = {}
    for doc_id, text in zip(ids, normalised_texts):
        groups.setdefault(text, []).append(doc_id)
    min_ids = {
        text: min(set(group) - {None}, default=None) for text, group in groups.items()
    }
    return [
        (
            doc_id,
            min_ids[text],
            len(groups[text]),
            doc_id == min_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in zip(ids, normalised_texts)
    ]


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\n\twords",
        " Two words",
        "two words",
        "no break",
        long_text,
        long_text + "!",
    ]
    ids = [*range(len(texts), 0, -1), 100, 100, 100, None, None, None]
    texts += [
        "listed twice",
        "listed twice",
        "same id, other text",
        "one",
        "no id",
        "no id",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    expected = compute_expected_duplicates(ids, texts)
    assert_same_rows(find_exact_duplicates(docs_df), expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {(row[0], text) for row, text in zip(expected, texts) if row[3]},
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_saturated_bloom_filter_and_hot_key_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    texts = ["hot" if i % 3 == 0 else f"text {i % 35_000}" for i in range(60_000)]
    result_df = find_exact_duplicates(documents(spark, texts), max_filter_bytes=4_096)
    assert_same_rows(
        result_df, compute_expected_duplicates(list(range(len(texts))), texts)
    )
    assert "LeftAnti" in get_executed_plan(result_df)


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    df = spark.range(50_000).select((F.col("id") % 45_000).alias("value"))
    unique_df, candidates_df = BloomFilter.of_repeats(df, "value").split(df, "value")
    assert candidates_df.where("value < 5000").count() == 10_000
    assert (
        unique_df.count() + candidates_df.count() == 50_000
        and candidates_df.count() < 10_050
    )
    assert "hashpartitioning" not in get_executed_plan(unique_df)


@pytest.mark.usefixtures("without_broadcasts")
def test_skew_join_keeps_hot_key_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(0, 9_000, 1, 6).select(F.expr("IF(id % 3 = 0, -1, id) AS key"))
    joined_df = frames.skew_join_groups(df, df.groupBy("key").count(), "key", "count")
    assert joined_df.count() == 9_000
    hot_key_counts_df = (
        joined_df.where("count = 3000").groupBy(F.spark_partition_id()).count()
    )
    assert [count for _, count in hot_key_counts_df.collect()] == [500] * 6


def test_query_matches_sql_without_python_udfs(spark, medium_folder):
    result_df = queries.exact_dedup(spark, medium_folder)
    assert_same_rows(
        result_df, query_parquet_table(medium_folder, "documents", EXACT_DEDUP_SQL)
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
