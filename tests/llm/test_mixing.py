"""Source mixing tests: hand-computed targets, and the cube method's balance and inclusion probabilities."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwise.llm import frames, queries
from stallwise.llm.mixing import (
    LANDING_UNITS,
    Mixture,
    run_flight_phase,
    run_landing_phase,
)
from stallwise.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    read_parquet_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def group_by_source(plan: list) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


@pytest.mark.parametrize(
    "sizes",
    [[5_000, *range(400, 10, -10)], [7] * 40, [900, *[7] * 39], [0] * 40],
    ids=["tail", "equal", "two", "zero"],
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    constraints = np.array([sizes, [1] * 40], float)
    probs = np.full(40, 0.3)
    rng = np.random.default_rng(1)
    flight_probs = np.array(
        [run_flight_phase(probs, constraints, rng) for _ in range(600)]
    )
    assert np.allclose(flight_probs @ constraints.T, constraints @ probs)
    assert ((flight_probs > 0) & (flight_probs < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert (
        flight_probs.min() >= 0
        and flight_probs.max() <= 1
        and np.abs(flight_probs.mean(axis=0) - 0.3).max() < 0.075
    )


def test_landing_phase_approximates_totals_without_size_bias():
    rng = np.random.default_rng(2)
    sizes = np.sort(rng.lognormal(5, 1, 200).round())[::-1]
    constraints = np.array([sizes, np.ones(200)])
    probs = np.full(200, 0.4)
    samples = np.array(
        [
            run_landing_phase(
                run_flight_phase(probs, constraints, rng), constraints, rng
            )
            for _ in range(100)
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert (
        np.abs(samples @ constraints.T - constraints @ probs).max(axis=0)
        <= [0.003 * sizes.sum(), 2]
    ).all()
    assert np.abs(samples.mean(axis=0).reshape(4, 50).mean(axis=1) - 0.4).max() < 0.03


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    """`B` is capped first and its excess pushes `a` to its cap. `b` and null split the remaining 420 words 1:5."""
    sizes = {"B": 10, "a": 40, "b": 300, None: 220}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs = create_local_df(
        spark,
        [(doc_id, source, "word " * 10) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )
    plan = group_by_source(Mixture((5, 2, 1)).plan(docs).collect())
    actual = {
        source: (rows[0].source_size, rows[0].target, sum(row.taken for row in rows))
        for source, rows in plan.items()
    }
    assert actual == {
        "B": (10, 30, 30),
        "a": (40, 120, 120),
        "b": (300, 70, 70),
        None: (220, 350, 350),
    }


def test_skewed_source_is_sampled_in_blocks_deterministically(spark):
    sizes = np.random.default_rng(3).integers(1, 60, 900)
    rows = [
        (n, "hot" if n % 3 else ("cold", "unnamed")[n % 2], "w " * size)
        for n, size in enumerate(sizes.tolist())
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    mixture = Mixture({"hot": 0.3, "cold": 0.2}, share=0.5, block_rows=60)
    plan = mixture.plan(docs).collect()
    for source, share in {"hot": 0.3, "cold": 0.2, "unnamed": 0}.items():
        source_plan = group_by_source(plan)[source]
        assert source_plan[0].target == pytest.approx(share * sizes.sum())
        assert sum(row.taken for row in source_plan) == pytest.approx(
            source_plan[0].target, abs=10
        )
        expected_copies = (
            len(source_plan) * source_plan[0].target / source_plan[0].source_size
        )
        assert sum(row.copies for row in source_plan) == pytest.approx(
            expected_copies, abs=2
        )
    assert_same_rows(mixture.plan(docs.repartition(5)), plan)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        (doc_id, (None, "", "x")[doc_id % 3], text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, "a", "listed twice")] * 2 + [
        (50, "a", "same id too"),
        (None, "a", "no id"),
        (None, None, None),
    ]
    rows += [(60, "wordless", " "), (70, "y", "long " * 300_000)]
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    plan = queries.DEFAULT_MIXTURE.plan(docs).collect()
    mixed_df = queries.DEFAULT_MIXTURE.apply(docs)
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(split_on_ascii_whitespace(row[2]))) for row in rows],
    )
    assert [(row.target, row.copies) for row in group_by_source(plan)["wordless"]] == [
        (0, 0)
    ]
    assert [row.copies for row in group_by_source(plan)["a"]] == [3] * 4
    assert mixed_df.dtypes == docs.dtypes
    planned_counts = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, len(split_on_ascii_whitespace(row.text)))
            for row in mixed_df.collect()
        )
        == planned_counts
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_heavily_duplicated_row_preserves_balance_without_partition_skew(
    spark, monkeypatch
):
    """Source `a` targets 1.35x its word count, which is unreachable if all 300 duplicates get the same copy count."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    rows = [(None, "a", "same " * 5, n) for n in range(300)]
    rows += [(n % 500, "ab"[n % 2], "word " * 5, n) for n in range(300, 900)]
    docs = create_local_df(spark, rows, f"{SCHEMA}, position long").repartition(3)
    mixture = Mixture({"a": 9, "b": 1})
    plan = mixture.plan(docs).collect()
    mixed_rows = (
        mixture.apply(docs).withColumn("task", F.spark_partition_id()).collect()
    )
    assert_same_rows(
        [(row.doc_id, row.source) for row in plan], [row[:2] for row in rows]
    )
    assert {
        source: sum(row.taken for row in source_plan)
        for source, source_plan in group_by_source(plan).items()
    } == {"a": 4_050, "b": 450}
    assert Counter(row.copies for row in plan if row.doc_id is None) == {1: 195, 2: 105}
    copy_counts = Counter(row.position for row in mixed_rows)
    assert_same_rows(
        [(row[0], copy_counts[row[3]]) for row in rows],
        [(row.doc_id, row.copies) for row in plan],
    )
    assert (
        max(Counter(row.task for row in mixed_rows if row.doc_id is None).values())
        < 0.75 * 405
    )
    assert_same_rows(
        mixture.apply(docs.repartition(5)), [row[:4] for row in mixed_rows]
    )


def test_empty_table(spark):
    assert (
        queries.DEFAULT_MIXTURE.plan(create_local_df(spark, [], SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    "recipe",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "block_rows": 5}],
)
def test_rejects_invalid_mixture_config(recipe):
    with pytest.raises(ValueError):
        Mixture(**recipe)


def test_source_mix_meets_targets_within_tolerance(spark, medium_folder):
    plan = queries.source_mix(spark, medium_folder).collect()
    sizes = {
        row["doc_id"]: len(split_on_ascii_whitespace(row["text"]))
        for row in read_parquet_rows(medium_folder, "documents")
    }
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes.items())
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in plan
    )
    source_plans = group_by_source(plan).values()
    assert sum(rows[0].target for rows in source_plans) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.01)
        for rows in source_plans
    )
