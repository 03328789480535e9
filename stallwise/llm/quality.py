"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words and their character n-grams are hashed into the buckets of an embedding table. A document is represented by the
mean of its embeddings, which a softmax layer maps to probabilities for labels 0 and 1. Case and punctuation are
preserved because they are quality signals.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import text_or_empty
from stallwise.llm.tasks import (
    make_batch_udf,
    broadcast_model,
    to_byte_buffer,
    lengths_to_offsets,
)
from stallwise.session import pin, create_local_df

CHUNK_CHARS = 1 << 18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Two buckets are reserved. _END occurs once per text, so its weight in the mean encodes the text length.
# _REPEAT occurs once per repeated word occurrence, since mean pooling alone cannot capture repetition.
_END, _REPEAT, _RESERVED = 0, 1, 2


class QualityModelConfig(NamedTuple):
    """Model and training hyperparameters. The embedding table has 2 ** `bucket_bits` hash buckets.

    Training runs extra epochs if the sample is too small to reach `min_steps` within `epochs`.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 8
    min_steps: int = 3_000
    learning_rate: float = 0.1
    seed: int = 42


class _BatchVocabulary(NamedTuple):
    """A batch's distinct words, the text and word index of each occurrence, and the repeat count per text."""

    distinct: pa.Array
    used_in: np.ndarray
    used_word: np.ndarray
    repeats: np.ndarray


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return (values ^ (values >> 32)) * _GOLDEN_RATIO


def _iter_subword_buckets(
    words: pa.Array, settings: QualityModelConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, buckets) arrays, with one entry per word and one per n-gram of the space-padded word.

    Works in chunks, so the n-grams of a long text without spaces are never all in memory at once.
    """
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        str(to_byte_buffer(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    word_ids = np.arange(len(words))
    word_hashes = np.zeros(len(words), np.uint64)
    max_ngram_length = max(settings.ngram_lengths)

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - settings.bucket_bits)).astype(np.int32) + _RESERVED

    # Each chunk overlaps the next by enough characters to complete the n-grams that start in it.
    non_overlap = slice(CHUNK_CHARS)
    for start in range(0, len(code_points), CHUNK_CHARS):
        chunk = code_points[start : start + CHUNK_CHARS + max_ngram_length - 1].astype(
            np.uint64
        )
        char_word_ids = word_ids.repeat(
            np.diff(offsets.clip(start, start + len(chunk)))
        )
        positions = (start + np.arange(len(chunk)) - offsets[char_word_ids]).astype(
            np.uint64
        )
        np.add.at(
            word_hashes,
            char_word_ids[non_overlap],
            _mix_hash(chunk + (positions << 21))[non_overlap],
        )
        hashes = _mix_hash(chunk)
        for length in range(1, max_ngram_length + 1):
            if length in settings.ngram_lengths:
                within_word = np.flatnonzero(
                    (char_word_ids[: len(hashes)] == char_word_ids[length - 1 :])[
                        non_overlap
                    ]
                )
                yield char_word_ids[within_word], to_buckets(hashes[within_word])
            hashes = (hashes[:-1] ^ chunk[length:]) * _GOLDEN_RATIO
    yield word_ids, to_buckets(word_hashes)


def _words(texts: pa.Array) -> _BatchVocabulary:
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = words.indices.to_numpy()
    occurrences = np.sort(text_ids.astype(np.int64) << 32 | word_ids)
    repeat_counts = np.bincount(
        occurrences[1:][occurrences[1:] == occurrences[:-1]] >> 32, minlength=len(texts)
    )
    return _BatchVocabulary(words.dictionary, text_ids, word_ids, repeat_counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class QualityModel:
    """An embedding table and a linear output layer. An untrained model scores every text 0.5."""

    def __init__(self, settings: QualityModelConfig = QualityModelConfig()):
        self.settings = settings
        shape = (2**settings.bucket_bits + _RESERVED, settings.dimensions)
        self.vectors = (
            np.random.default_rng(settings.seed).random(shape, np.float32) - 0.5
        ) / settings.dimensions
        self.output = np.zeros((2, settings.dimensions), np.float32)

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of a text and their weights in its mean embedding."""
        vocab = _words(pa.array([text]))
        word_ids, buckets = map(
            np.concatenate, zip(*_iter_subword_buckets(vocab.distinct, self.settings))
        )
        unique_buckets, inverse = np.unique(
            np.append(buckets, [_END, _REPEAT]), return_inverse=True
        )
        counts = np.bincount(
            inverse,
            np.append(np.bincount(vocab.used_word)[word_ids], [1, vocab.repeats[0]]),
        )
        return unique_buckets.astype(np.int32), (counts / counts.sum()).astype(
            np.float32
        )

    def train(self, texts: Sequence[str], labels: Sequence[int]) -> None:
        """Minimize cross-entropy with SGD, using one text per step and linear learning rate decay."""
        bags = [self.bag(text) for text in texts]
        rng = np.random.default_rng(self.settings.seed)
        epochs = max(self.settings.epochs, self.settings.min_steps // max(len(bags), 1))
        order = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
        for step, index in enumerate(order):
            buckets, weights = bags[index]
            vectors = self.vectors.take(buckets, axis=0)
            mean = weights @ vectors
            gradient = _softmax(self.output @ mean)
            gradient[labels[index]] -= 1
            gradient *= self.settings.learning_rate * (1 - step / len(order))
            # Normalize the update so the mean embedding moves equally far for long and short texts.
            self.vectors[buckets] = vectors - np.outer(
                weights / (weights @ weights), gradient @ self.output
            )
            self.output -= np.outer(gradient, mean)

    def row_logits(self) -> np.ndarray:
        """Return the logits of every embedding row. The output layer is linear, so it commutes with mean pooling."""
        return self.output @ self.vectors.T


def _scores(
    texts: pa.Array, row_logits: np.ndarray, settings: QualityModelConfig
) -> pa.Array:
    """Return each text's probability of label 1. Logits are summed only once per distinct word in the batch."""
    vocab = _words(texts)
    # Stack a row of ones under the two logit rows to accumulate the denominator of the mean.
    by_bucket = np.vstack([row_logits, np.ones_like(row_logits[0])])
    by_word = np.zeros((len(by_bucket), len(vocab.distinct)))
    for word_ids, buckets in _iter_subword_buckets(vocab.distinct, settings):
        by_word += [
            np.bincount(word_ids, values.take(buckets), len(vocab.distinct))
            for values in by_bucket
        ]
    by_text = np.array(
        [
            np.bincount(vocab.used_in, values.take(vocab.used_word), len(texts))
            for values in by_word
        ]
    )
    by_text += by_bucket[:, [_END]] + by_bucket[:, [_REPEAT]] * vocab.repeats
    return pa.array(_softmax(by_text[:-1] / by_text[-1])[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5_000,
    sample_bytes: int = 16 << 20,
    settings: QualityModelConfig = QualityModelConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the full text of up to `sample_rows` labelled documents, totalling at most `sample_bytes`.

    Sampling is by id hash, so it is deterministic. Labels other than 0 and 1, null ids and ids with no matching
    document are skipped. Repeated ids are deduplicated, keeping the lowest label and the first text in code point
    order.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    parsed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    valid_labels = (
        parsed_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(sample_rows)
    )
    sample = texts.join(F.broadcast(sampled_labels), "id").groupBy(
        F.xxhash64("id").alias("draw"), "label"
    )
    sample = pin(sample.agg(F.min("text").alias("text")))
    selected_hashes = []
    for id_hash, text_bytes in sorted(
        sample.select("draw", F.octet_length("text")).collect()
    ):
        if text_bytes <= sample_bytes:
            selected_hashes.append((id_hash,))
            sample_bytes -= text_bytes
    within_budget = F.broadcast(
        create_local_df(docs.sparkSession, selected_hashes, "draw long")
    )
    examples = sorted(sample.join(within_budget, "draw", "semi").collect())
    model = QualityModel(settings)
    model.train([row["text"] for row in examples], [row["label"] for row in examples])
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `score` (the probability of label 1 for the full text) and `predicted` (1 if `score` >= 0.5).

    Null and blank texts are scored as empty strings. No shuffle is needed, and only two logits per embedding row are
    broadcast.
    """
    logits = broadcast_model(docs.sparkSession, model.row_logits())
    settings = model.settings
    score = make_batch_udf(
        lambda texts: _scores(texts, logits.value, settings), "double"
    )(text_or_empty(text_col))
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
