"""Test each stage of the corpus pipeline on synthetic documents."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallwise.session import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)


def run(spark, folder, rows: list[tuple]) -> dict[str, list]:
    """Run the pipeline and return each stage's output doc IDs. Assert that all but the last keep the input columns."""
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, str(folder), target=f"{folder}/stages")
    stage_outputs = {
        name: pq.read_table(folder / "stages" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    }
    assert [table.column_names for table in stage_outputs.values()] == [
        docs.columns
    ] * 4 + [result.columns]
    return {name: table["doc_id"].to_pylist() for name, table in stage_outputs.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 2_000), "aa", f"source {doc_id % 3}")
        for doc_id in range(24)
    ]
    dirty_rows = [
        (100, "123 456", "aa", "source 0"),
        (101, None, None, None),
        (102, clean_rows[0][1].replace(" ", "\n"), None, "source 1"),
        (103, clean_rows[1][1].upper(), "aa", "source 1"),
    ]
    ids_by_stage = run(spark, tmp_path, dirty_rows + clean_rows)
    assert sorted(ids_by_stage["language_id"]) == [*range(24), 102, 103]
    assert sorted(ids_by_stage["exact_dedup"]) == [*range(24), 103]
    assert sorted(ids_by_stage["simhash_near_dedup"]) == [*range(24)]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage["source_mixing"]) == {
        0: 15,
        1: 6,
        2: 3,
    }
    assert Counter(ids_by_stage["bpe_encoding"]) == Counter(
        ids_by_stage["source_mixing"]
    )


def test_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None if i % 4 == 3 else i // 2, text, "aa", None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    num_with_letters = sum(
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    )
    assert [len(ids) for ids in run(spark, tmp_path, rows * 2).values()] == [
        2 * num_with_letters
    ] + [num_with_letters] * 4


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.PIPELINE_STAGES],
    ids=lambda stage: stage.__name__,
)
def test_empty_input_produces_empty_output(spark, tmp_path, stage):
    assert (
        stage(
            spark, create_local_df(spark, [], DOCUMENT_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
