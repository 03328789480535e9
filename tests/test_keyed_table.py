"""Test that upserts apply exactly once despite failures, and that their cost scales with batch size, not table size."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallwise.session import create_local_df
from stallwise.streaming import keyed_table
from stallwise.streaming.keyed_table import KeyedTable
from tests.comparison import assert_same_rows, get_executed_plan

SCHEMA = "name string, amount int"


def make_range_df(spark, *bounds: int):
    return spark.range(*bounds).selectExpr("string(id) AS name", "int(id) AS amount")


def get_operators_above_scan(plan: str) -> list[str]:
    """Return the operators on the path from the plan root to the first file scan, inclusive."""
    stack = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        stack = [*[entry for entry in stack if entry[0] < depth], (depth, line)]
        if "FileScan" in line:
            return [operator for _, operator in stack]
    raise AssertionError("the plan scans no file")


def test_table_matches_reference_dict_across_reopens_and_compaction(spark, tmp_path):
    rng, keys, expected = random.Random(2), [None, "", "a", "b", "c", "=a"], {}
    for batch in range(9):
        table = KeyedTable(spark, str(tmp_path), "name", SCHEMA, buckets=2 + batch)
        table.compact_after = 2
        rows = [
            (key, rng.choice([None, batch]), rng.random() < 0.3)
            for key in rng.sample(keys, 3)
        ]
        table.upsert(
            f"day-{batch}", create_local_df(spark, rows, f"{SCHEMA}, _deleted boolean")
        )
        upserted = {key: amount for key, amount, deleted in rows if not deleted}
        expected = {
            key: expected[key] for key in expected.keys() - {row[0] for row in rows}
        } | upserted
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.changes(f"day-{batch}"), upserted.items())
        lookup_df = create_local_df(spark, zip(keys[:3] * 2), "name string")
        assert_same_rows(
            table.lookup(lookup_df),
            [item for item in expected.items() if item[0] in keys[:3]],
        )

    table.upsert("day-0", create_local_df(spark, [("replayed", 1)], SCHEMA))
    assert_same_rows(table.read(), expected.items())
    active_runs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_runs = {Path(folder).name for folder in table.superseded()}
    assert active_runs.isdisjoint(
        superseded_runs
    ) and active_runs | superseded_runs == {
        path.name for path in tmp_path.glob("data/*")
    }
    assert (
        sorted(run.partition("-")[0] for run in active_runs) == ["0", "3"]
        and len(active_runs | superseded_runs) == 9 + 4
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_stored_rows_are_not_shuffled_and_point_lookup_prunes_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "name", SCHEMA, buckets=8)
    table.upsert(0, make_range_df(spark, 2_000))
    table.upsert(1, make_range_df(spark, 1_000, 3_000))
    point_lookup_df = table.lookup(make_range_df(spark, 1_500, 1_501))
    for result, expected_count in [
        (table.read(), 3_000),
        (table.lookup(make_range_df(spark, 500, 1_500)), 1_000),
        (point_lookup_df, 1),
    ]:
        assert not any(
            "Exchange" in operator
            for operator in get_operators_above_scan(get_executed_plan(result))
        )
        assert len(result.collect()) == expected_count
    assert "SelectedBucketsCount: 1 out of 8" in get_executed_plan(point_lookup_df)
    assert spark.catalog.listTables(pattern="stallwise_*") == []


@pytest.mark.parametrize("broadcast_values", [100, 0])
def test_lookup_by_non_key_column(spark, tmp_path, monkeypatch, broadcast_values):
    monkeypatch.setattr(keyed_table, "_MAX_BROADCAST_VALUES", broadcast_values)
    table = KeyedTable(spark, str(tmp_path), "name", "name string, team string")
    table.upsert(
        0,
        create_local_df(
            spark, [("a", "x"), ("b", None), ("c", "y"), ("d", "x")], table.schema
        ),
    )
    table.upsert(1, create_local_df(spark, [("d", "moved")], table.schema))
    related_df = table.related_to(
        create_local_df(spark, [("x",), (None,)], "team string"), "team"
    )
    assert_same_rows(related_df, [("a", "x"), ("b", None), ("d", "moved")])


@pytest.mark.parametrize("broadcast_values", [100, 0])
def test_non_key_lookup_can_exclude_a_batch(
    spark, tmp_path, monkeypatch, broadcast_values
):
    monkeypatch.setattr(keyed_table, "_MAX_BROADCAST_VALUES", broadcast_values)
    table = KeyedTable(spark, str(tmp_path), "name", "name string, team string")
    table.compact_after, lookup_df = 2, create_local_df(spark, [("x",)], "team string")
    table.upsert(0, create_local_df(spark, [("a", "x"), ("b", "x")], table.schema))
    assert_same_rows(table.related_to(lookup_df, "team", apart_from=0), [])
    table.upsert(1, create_local_df(spark, [(None, "x")], table.schema))
    table.upsert(2, create_local_df(spark, [("b", "moved"), ("c", "x")], table.schema))
    assert_same_rows(
        table.related_to(lookup_df, "team", apart_from=2), [("a", "x"), (None, "x")]
    )


def test_writer_deletes_only_its_own_compacted_runs(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), "name", SCHEMA).upsert(
        "earlier", make_range_df(spark, 1)
    )
    (existing_run,) = tmp_path.glob("data/*")
    table = KeyedTable(spark, str(tmp_path), "name", SCHEMA)
    table.compact_after = 2
    for batch in range(1, 5):
        table.upsert(batch, make_range_df(spark, batch, batch + 1))
    assert existing_run.exists() and len(list(tmp_path.glob("data/0-*"))) == 4
    assert_same_rows(table.read(), make_range_df(spark, 5))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "name", SCHEMA)
    df = create_local_df(spark, [("a", 1), ("b", 2)], SCHEMA)
    table.upsert(0, df)
    failing_expr = F.when(
        F.col("name") == "b", F.raise_error("executor lost")
    ).otherwise(5)
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(1, df.withColumn("amount", failing_expr))
    reopened = KeyedTable(spark, str(tmp_path), "name", SCHEMA)
    assert not reopened.has(1)
    assert_same_rows(reopened.read(), df)


def test_rejects_stale_writer(spark, tmp_path):
    first_writer, stale_writer = (
        KeyedTable(spark, str(tmp_path), "name", SCHEMA) for _ in range(2)
    )
    first_writer.upsert(0, create_local_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.upsert(1, create_local_df(spark, [("a", 2)], SCHEMA))
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), "name", SCHEMA).read(), [("a", 1)]
    )


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        KeyedTable(spark, str(tmp_path), "name", SCHEMA).upsert(
            "../up", create_local_df(spark, [], SCHEMA)
        )
