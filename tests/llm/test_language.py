"""Test cross-parsing against a naive substring search, and language identification on held-out documents."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallwise.llm import queries
from stallwise.llm.language import (
    UNUSED,
    LanguageModel,
    fit_language_model,
    filter_by_language,
    with_language,
)
from stallwise.session import create_local_df
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_conflicting_columns,
)

# Syllables for three synthetic test languages.
SYLLABLES = {"aa": "ka lo mi nu re", "bb": "ak ol im un er", "cc": "ра но ми 語 文"}


def count_reference_phrases(sample: bytes, text: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        phrase_count, start = phrase_count + 1, stop
    return phrase_count


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on an imbalanced corpus in which one language has far less text than the others."""
    doc_counts = {"aa": 40, "bb": 40, "cc": 1}
    rows = [
        (generate_prose(seed, 50, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for seed in range(doc_counts[lang])
    ]
    rows += [
        (None, "dd"),
        ("123", "dd"),
        ("unlabelled words", None),
        ("unknown words", "und"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_local_df(spark, rows * 2, "text string, lang string")
        )
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.integers(1, 32),
)
def test_automaton_finds_longest_phrases(sample, texts, repetitions):
    texts = [text * repetitions for text in texts]
    phrase_counts = LanguageModel({"x": sample.encode()}).count_phrases(pa.array(texts))
    assert phrase_counts[0].tolist() == [
        count_reference_phrases(sample.encode(), text.encode()) for text in texts
    ]


@pytest.mark.parametrize(
    "sample, text",
    [
        (generate_prose(1, 600), generate_prose(1, 600)),
        ("a" * 7, "a" * 40 * UNUSED),
        (
            generate_prose(1, 600),
            generate_prose(2, 900) + generate_prose(1, 300) + generate_prose(3, 900),
        ),
    ],
    ids=[
        "one phrase over many lanes",
        "never in step",
        "in step again after a long phrase",
    ],
)
def test_phrases_span_lane_boundaries_but_not_text_boundaries(sample, text):
    texts = [text, text[:UNUSED], "", text[: UNUSED - 1], text]
    phrase_counts = LanguageModel({"x": sample.encode()}).count_phrases(pa.array(texts))
    assert phrase_counts[0].tolist() == [
        count_reference_phrases(sample.encode(), text.encode()) for text in texts
    ]


def test_predicts_language_for_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    expected = [
        (generate_prose(99, 30, SYLLABLES[lang]).upper(), lang) for lang in SYLLABLES
    ] * 2
    expected += [
        (
            generate_prose(1, 20_000, SYLLABLES["aa"])
            + " "
            + generate_prose(2, 200_000, SYLLABLES["bb"]),
            "bb",
        )
    ]
    expected += [(text, "und") for text in (None, "", " \n", "12 + 3 🙂", "\u0301")]
    docs_df = with_conflicting_columns(documents(spark, [text for text, _ in expected]))
    predictions = with_language(docs_df, model).collect()
    assert_same_rows([(row.text, row.lang_pred) for row in predictions], expected)
    assert all(
        row.score > 0.99 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )
    assert filter_by_language(docs_df, model).count() == 7
    assert_same_rows(
        filter_by_language(docs_df, model, languages=["cc"]),
        docs_df.filter("doc_id IN (2, 5)"),
    )


def test_scores_are_bounded_and_computed_without_shuffle(spark, model):
    result_df = with_language(
        create_local_df(spark, zip(EDGE_CASE_TEXTS), "text string"), model
    )
    assert all(0 <= row.score <= 1 for row in result_df.collect())
    assert "Exchange" not in get_executed_plan(result_df)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    tied_model = LanguageModel(dict.fromkeys("zyx", b" same words "))
    docs_df = documents(spark, ["same"])
    assert with_language(docs_df, tied_model).select("lang_pred", "score").first() == (
        "x",
        pytest.approx(1 / 3),
    )
    assert filter_by_language(docs_df, tied_model).collect() == []


def test_model_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, ["some words", "123"]).withColumn("lang", F.lit(None))
    empty_model = fit_language_model(docs_df)
    assert (
        with_language(docs_df, empty_model).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert [row.text for row in filter_by_language(docs_df, empty_model).collect()] == [
        "some words"
    ]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            documents(spark, ["a", "b", "c"]).withColumn("lang", F.col("text")),
            max_languages=2,
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_folder, tmp_path
):
    predictions = queries.language_id(spark, medium_folder).collect()
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_folder, "documents")
    }
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
    corrupted_label = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), "xx"
    ).otherwise(F.col("lang"))
    docs_df = spark.read.parquet(f"{medium_folder}/documents.parquet").withColumn(
        "lang", corrupted_label
    )
    docs_df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.language_id(spark, str(tmp_path)), predictions)
