"""Test the backtracking BPE encoder against a naive merge implementation and the tokenizers library."""

import hashlib
import json
import random
import struct
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallwise.llm import bpe, queries, words
from stallwise.llm.bpe import BacktrackingEncoder, BytePairCodec
from stallwise.llm.words import can_split_on_whitespace, resolve_tokenizer_path
from stallwise.session import overriding, create_local_df
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    measure_peak_memory,
    generate_prose,
    generate_random_texts,
    read_parquet_rows,
    with_conflicting_columns,
)

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)


def apply_reference_merges(text: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(text)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = ["".join(tokens[index : index + 2])]
    return tokens


def write_modified_tokenizer(folder, **overrides) -> str:
    with open(resolve_tokenizer_path(queries.BYTE_TOKENIZER), encoding="utf-8") as file:
        base_config = json.load(file)
    config = base_config | {
        section: (base_config[section] or {}) | values
        for section, values in overrides.items()
    }
    (folder / "changed.json").write_text(json.dumps(config))
    return str(folder / "changed.json")


def assert_matches_reference_tokenizer(spark, path: str, texts: list) -> None:
    reference = Tokenizer.from_file(path)
    codec = BytePairCodec(spark, path)
    reference.no_truncation()
    encoded_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", codec.encode("text")
    )
    rows = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.text("abc", min_size=1, max_size=40))
def test_backtracking_matches_reference_for_random_merges(seed, text):
    rng = random.Random(seed)
    vocab = list("abc")
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(vocab, [1 / len(token) ** 2 for token in vocab], k=2))
        if "".join(pair) not in vocab:
            vocab.append("".join(pair))
            merges.append(pair)
    ids = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    ).encode(text)
    assert [vocab[token_id] for token_id in ids] == apply_reference_merges(text, merges)


def test_peak_memory_for_long_word_does_not_scale_with_token_matches():
    merges = [("a" * length, "a" * length) for length in (1, 2, 4, 8, 16)]
    encoder = BacktrackingEncoder({"a" * 2**power: power for power in range(6)}, merges)
    text = "a" * 32_003
    assert encoder.encode(text) == [5] * 1_000 + [1, 0]
    assert measure_peak_memory(lambda: encoder.encode(text)) < 20 * len(text)


def test_rejects_out_of_vocabulary_symbol():
    with pytest.raises(ValueError, match="lacks"):
        BacktrackingEncoder({"a": 0}, []).encode("aba")


@PARAMETRIZE_TOKENIZERS
def test_codec_matches_reference_on_edge_case_texts(spark, monkeypatch, name):
    monkeypatch.setattr(words, "MAX_REMEMBERED_BYTES", 5_000)
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_PAIRS", 500)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *generate_random_texts(1_500),
        generate_prose(1, 100_000),
        generate_prose(2, 40_000).replace(" ", ""),
    ]
    assert can_split_on_whitespace(Tokenizer.from_file(resolve_tokenizer_path(name)))
    with overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        assert_matches_reference_tokenizer(spark, resolve_tokenizer_path(name), texts)


@PARAMETRIZE_TOKENIZERS
def test_codec_output_is_independent_of_batch_boundaries(spark, monkeypatch, name):
    monkeypatch.setattr(words, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(bpe, "IDS_AT_ONCE", 5)
    assert_matches_reference_tokenizer(
        spark,
        resolve_tokenizer_path(name),
        [*EDGE_CASE_TEXTS, *generate_random_texts(200), generate_prose(1, 500)],
    )


def test_non_splittable_tokenizer_encodes_full_text_without_truncation(spark, tmp_path):
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    path = write_modified_tokenizer(
        tmp_path, pre_tokenizer={"add_prefix_space": True}, truncation=truncation
    )
    assert not can_split_on_whitespace(Tokenizer.from_file(path))
    assert_matches_reference_tokenizer(spark, path, EDGE_CASE_TEXTS)


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(spark, write_modified_tokenizer(tmp_path, model={"dropout": 0.1}))


@PARAMETRIZE_TOKENIZERS
def test_decode_matches_reference_for_arbitrary_ids(spark, name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [None, -1, 5, 99_999],
        list(range(reference.get_vocab_size())),
    ]
    id_lists += [rng.choices(range(300), k=8) for _ in range(300)]
    df = create_local_df(spark, zip(id_lists), "ids array<int>")
    codec = BytePairCodec(spark, resolve_tokenizer_path(name))
    for ids, decoded in df.select("ids", codec.decode("ids")).collect():
        assert decoded == reference.decode(
            [n for n in ids or [] if n not in (None, -1)], skip_special_tokens=False
        )


def test_handles_empty_input_and_null_text(spark):
    assert queries.tokenize_documents(documents(spark, [])).collect() == []
    empty_digest = hashlib.sha256().hexdigest()
    assert queries.tokenize_documents(documents(spark, [None], [None])).collect() == [
        (None, 0, empty_digest, empty_digest, b"")
    ]


def test_query_matches_reference_in_single_pass(spark, small_folder):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in read_parquet_rows(small_folder, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    result_df = queries.bpe_round_trip(spark, small_folder)
    assert_same_rows(result_df, expected)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("by_slice(") == 1
