"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A folder holds one `.dac` file per range of document ids and a Parquet manifest, `segments`, with the location and
token range of each segment. Every task attempt writes to a unique file name, and a file only becomes visible once
Spark commits the manifest, so failed or retried tasks neither drop nor duplicate tokens.

A segment is a sequence of little-endian 64-bit words:

    the magic bytes TOKENDAC; the document count; the non-null id count (documents with null ids come last)
    the document ids; each document's token offset within the segment, followed by the final end offset
    the token ids, encoded by `addressable_codes`

Tasks open the files through PyArrow, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stallwise.llm.addressable_codes import WORD_DTYPE, DirectlyAddressableCodes, encode
from stallwise.llm.frames import text_or_empty, with_source_partition
from stallwise.llm.tasks import (
    broadcast_model,
    from_byte_buffer,
    lengths_to_offsets,
    slices,
)
from stallwise.llm.words import (
    TOKEN_ID_DTYPE,
    WordwiseEncoder,
    can_split_on_whitespace,
    load_tokenizer,
)
from stallwise.operators.ranking import with_running_totals
from stallwise.session import materialise_to_parquet, get_shuffle_partitions
from stallwise.sources.files import HadoopFileSystem

SEGMENT_TOKENS = 1 << 20
_MAGIC = int.from_bytes(b"TOKENDAC", "little")
_SEGMENT_SCHEMA = "file string, offset long, length long, n_docs long, n_tokens long"
_CHARS_PER_CALL = 500

_TokenizedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class _LibraryEncoder:
    """Encodes words to token ids with the tokenizers library.

    Each library call has a fixed overhead. For lossless byte-level tokenizers, words are therefore concatenated where
    that preserves their boundaries, and the resulting tokens are split back into words by byte offset.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._token_bytes = None
        if _is_lossless_byte_level(tokenizer) and can_split_on_whitespace(tokenizer):
            vocab = tokenizer.get_vocab()
            added_tokens = tokenizer.get_added_tokens_decoder()
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
            for token, token_id in vocab.items():
                self._token_bytes[token_id] = len(
                    token.encode() if token_id in added_tokens else token
                )

    def __call__(self, words: list[str]) -> pa.Array:
        texts = words if self._token_bytes is None else list(_concat_words(words))
        # A batch size of one keeps the library from using more than the task's single core.
        ids_by_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(ids_by_text), TOKEN_ID_DTYPE)
        if self._token_bytes is None:
            return from_byte_buffer(
                ids, lengths_to_offsets(list(map(len, ids_by_text)))
            )
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        return from_byte_buffer(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _is_lossless_byte_level(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    is_byte_level = isinstance(tokenizer.pre_tokenizer, ByteLevel)
    is_plain_bpe = (
        isinstance(model, BPE)
        and not model.end_of_word_suffix
        and not model.continuing_subword_prefix
    )
    has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    return (
        tokenizer.normalizer is None
        and is_byte_level
        and is_plain_bpe
        and has_all_bytes
    )


def _concat_words(words: list[str]) -> Iterator[str]:
    text = words[0]
    for word in words[1:]:
        if (
            len(text) < _CHARS_PER_CALL
            and word[0] in string.whitespace
            and not text[-1].isspace()
        ):
            text += word
        else:
            yield text
            text = word
    yield text


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow. Local files are memory-mapped, so only accessed pages are read."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )


def _group_into_segments(
    batches: Iterable[_TokenizedBatch], segment_tokens: int
) -> Iterator[list[_TokenizedBatch]]:
    pending, num_tokens = [], 0
    for batch in batches:
        pending.append(batch)
        if (num_tokens := num_tokens + len(batch[2])) >= segment_tokens:
            yield pending
            pending, num_tokens = [], 0
    if pending:
        yield pending


def _write_file(
    folder: str, segments: Iterator[list[_TokenizedBatch]]
) -> Iterator[pa.RecordBatch]:
    """Write a task's segments, if any, and yield their manifest rows once the file is complete."""
    if (first_segment := next(segments, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.dac"
    manifest_rows = []
    fs, path = _locate(f"{folder}/{file_name}")
    with fs.open_output_stream(path) as file:
        for batches in chain([first_segment], segments):
            doc_ids, lengths, tokens = zip(*batches)
            doc_ids, offsets = pa.concat_arrays(doc_ids), lengths_to_offsets(
                np.concatenate(lengths)
            )
            header = np.array(
                [_MAGIC, len(doc_ids), len(doc_ids) - doc_ids.null_count], WORD_DTYPE
            )
            offset = file.tell()
            for section in (
                header,
                doc_ids.drop_null().to_numpy(),
                offsets,
                *encode(np.concatenate(tokens)),
            ):
                file.write(section.astype(WORD_DTYPE, copy=False))
            sizes = {
                "length": file.tell() - offset,
                "n_docs": len(doc_ids),
                "n_tokens": int(offsets[-1]),
            }
            manifest_rows.append({"file": file_name, "offset": offset, **sizes})
    yield pa.RecordBatch.from_pylist(manifest_rows)


def _open_segment(
    folder: str, file: str, offset: int, length: int
) -> tuple[pa.Array, np.ndarray, DirectlyAddressableCodes]:
    """Return a segment's document ids, their token offsets and the encoded tokens."""
    fs, path = _locate(f"{folder}/{file}")
    with fs.open_input_file(path) as source:
        source.seek(offset)
        content = source.read_buffer(length)
    if (
        len(content) < length
        or (words := np.frombuffer(content, WORD_DTYPE))[0] != _MAGIC
    ):
        raise ValueError(f"{path} has no whole segment at byte {offset}")
    num_docs, num_ids = words[1:3].tolist()
    _, doc_ids, offsets, codes = np.split(words, np.cumsum([3, num_ids, num_docs + 1]))
    doc_ids = pa.concat_arrays(
        [pa.array(doc_ids.astype(np.int64)), pa.nulls(num_docs - num_ids, pa.int64())]
    )
    return doc_ids, offsets.astype(np.int64), DirectlyAddressableCodes(codes)


class TokenFiles:
    """Reader for a folder written by `write_token_files`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, start long").parquet(
            f"{folder}/segments"
        )
        self._open = partial(_open_segment, HadoopFileSystem(spark).qualified(folder))

    def documents(self) -> DataFrame:
        """Return one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `token_ids`.

        Token ids are packed as little-endian unsigned 32-bit integers. Only the small segment manifest is shuffled.
        """
        open_segment = self._open

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
                doc_ids, offsets, codes = open_segment(
                    segment["file"], segment["offset"], segment["length"]
                )
                tokens = from_byte_buffer(
                    codes.read(0, len(codes)).astype(TOKEN_ID_DTYPE, copy=False),
                    offsets,
                ).cast(pa.binary())
                columns = [
                    doc_ids,
                    segment["start"] + offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

        num_partitions = min(
            get_shuffle_partitions(self.segments.sparkSession), self.segments.count()
        )
        repartitioned = self.segments.repartition(max(1, num_partitions))
        return repartitioned.mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each global `position`. Null and out-of-range positions are dropped."""
        open_segment = self._open

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (*location, start), group in batch.to_pandas().groupby(
                    ["file", "offset", "length", "start"]
                ):
                    global_positions = group["position"].to_numpy()
                    tokens = open_segment(*location)[2].take(global_positions - start)
                    yield pa.record_batch(
                        [global_positions, tokens.astype(np.int64)],
                        ["position", "token_id"],
                    )

        segment_bins = f"sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS})"
        lookups = positions.select(F.col("position").cast("long"))
        lookups = lookups.withColumn(
            "stretch", F.expr(f"position DIV {SEGMENT_TOKENS}")
        )
        candidates = lookups.join(
            self.segments.withColumn("stretch", F.explode(F.expr(segment_bins))),
            "stretch",
        )
        matches = candidates.where(
            "position >= start AND position < start + n_tokens"
        ).sortWithinPartitions("position")
        return matches.mapInArrow(read_tokens, "position long, token_id long")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenFiles:
    """Encode each full text with the tokenizers library, append `end_id`, and write the token ids to a new `folder`.

    Documents are sorted by ascending integer id, nulls last, with ties broken by text hash. Duplicate rows are kept.
    A null or empty text is stored as just `end_id`. Each task buffers one segment at a time and flushes it after the
    slice of texts that brings it to `segment_tokens`.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    encoder = broadcast_model(
        spark, WordwiseEncoder(tokenizer, _LibraryEncoder(tokenizer))
    )
    target = HadoopFileSystem(spark).create_folder(folder)

    def tokenize_batch(batch: pa.RecordBatch) -> _TokenizedBatch:
        ids, offsets = encoder.value.encode(batch["text"])
        return batch["id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_batches = map(
            tokenize_batch, chain.from_iterable(map(slices, batches))
        )
        return _write_file(
            target, _group_into_segments(tokenized_batches, segment_tokens)
        )

    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    sorted_texts = (
        with_source_partition(texts)
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_texts.mapInArrow(write_partition, _SEGMENT_SCHEMA)
    totals = with_running_totals(
        materialise_to_parquet(manifest, "segments"),
        ["n_tokens"],
        [F.col("file"), F.col("offset")],
    )
    start = F.col("running_n_tokens") - F.col("n_tokens")
    totals.select(*manifest.columns, start.alias("start")).write.parquet(
        f"{target}/segments"
    )
    return TokenFiles(spark, target)
