"""Byte-pair encoding in linear time, by backtracking over longest matches (van Antwerpen and Neubeck, 2024).

The BPE tokenization of a text is the only one in which all adjacent tokens are compatible, meaning that their
concatenated text encodes to exactly those two tokens. The encoder therefore picks the longest token compatible with the
previous one and backtracks when there is none. It backtracks from each position at most once.

The tokenizers library loads the vocabulary file and applies its Unicode normalisation and split pattern. This module
implements merging and decoding. Null texts and lists are treated as empty, and no operation triggers a shuffle.
"""

import json
import re
import struct
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stallwise.llm.frames import text_or_empty
from stallwise.llm.tasks import (
    make_batch_udf,
    broadcast_model,
    from_byte_buffer,
    concat_byte_buffers,
    lengths_to_offsets,
)
from stallwise.llm.words import PreTokenizer, WordwiseEncoder, load_tokenizer

MAX_REMEMBERED_PAIRS = 500_000
IDS_AT_ONCE = 1 << 18
# Code point offset applied to word-final symbols when the vocabulary uses an end-of-word suffix.
_END_OF_WORD = 0x1000


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map byte-level symbols from U+0100 onwards to the non-printable bytes. Printable bytes represent themselves."""
    symbols = {ord(symbol) for symbol in ByteLevel.alphabet()}
    return dict(enumerate(sorted(set(range(256)) - symbols), start=256))


def _get_validated_settings(tokenizer: Tokenizer) -> dict:
    settings = json.loads(tokenizer.to_str())
    model = settings["model"]
    unsupported_flags = ("normalized", "single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
        or (
            settings["decoder"] is not None
            and settings["decoder"]["type"] != "ByteLevel"
        )
        or any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, with or without marks for word ends"
        )
    return settings


class BacktrackingEncoder:
    """BPE encoder for pre-tokenized pieces. Tokens are indexed internally by rank: base symbols, then merges."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str | None = None,
    ):
        symbols = {name: name for name in vocabulary if len(name) == 1}
        if end_of_word_suffix:
            symbols |= {
                name + end_of_word_suffix: chr(ord(name) + _END_OF_WORD)
                for name in symbols
            }
        ranks = {name: rank for rank, name in enumerate(symbols)}
        token_texts = list(symbols.values())
        self._halves: list[tuple[int, int] | None] = [None] * len(symbols)
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token from earlier ones"
                )
            ranks[left + right] = len(ranks)
            self._halves.append((ranks[left], ranks[right]))
            token_texts.append(token_texts[ranks[left]] + token_texts[ranks[right]])
        self._merged = {pair: token for token, pair in enumerate(self._halves) if pair}
        self._ids = [vocabulary[name] for name in ranks]
        self._lengths = [len(text) for text in token_texts]
        self._end_shift = _END_OF_WORD if end_of_word_suffix else 0
        self._compatible: dict[int, bool] = {}
        self._index(token_texts)

    def _index(self, token_texts: list[str]) -> None:
        """Index the tokens reachable by merging, reversed so that the automaton reports matches by start position."""
        reachable: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        for token, pair in enumerate(self._halves):
            if not pair or (
                all(token_texts[child] in reachable for child in pair)
                and self._stay_apart(*pair, token)
            ):
                reachable[token_texts[token]] = token
                self._automaton.add_word(token_texts[token][::-1], token)
        self._automaton.make_automaton()
        self._next_shorter = [
            next(
                (
                    reachable[text[:-i]]
                    for i in range(1, len(text))
                    if text[:-i] in reachable
                ),
                None,
            )
            for text in token_texts
        ]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary when encoding the two tokens' text.

        Their merges are undone in reverse order. At each step, the two boundary tokens must not merge with each other
        before one of them is consumed by another merge. Among merges of equal rank, the leftmost applies first.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _learn_pair(self, pair_key: int) -> bool:
        """Compute and cache whether a token pair is compatible. The full table is too large to precompute."""
        if len(self._compatible) >= MAX_REMEMBERED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[pair_key] = self._stay_apart(
            *divmod(pair_key, len(self._ids)), len(self._ids)
        )
        return is_compatible

    def _longest_matches(self, piece: str) -> list[int | None]:
        """Return the longest token starting at each position, followed by a None sentinel.

        Relies on the automaton reporting the longest match first.
        """
        reversed_piece = chr(ord(piece[-1]) + self._end_shift) + piece[-2::-1]
        matches, last_position = [None], -1
        for position, token in self._automaton.iter(reversed_piece):
            if position > last_position:
                matches.append(token)
                last_position = position
        matches.reverse()
        return matches

    def encode(self, piece: str) -> list[int]:
        """Encode a non-empty piece as token ids, using a few bytes of memory per symbol regardless of match count."""
        piece_length = len(piece)
        vocab_size = len(self._ids)
        matches = self._longest_matches(piece)
        if len(matches) <= piece_length:
            raise ValueError("the text holds a symbol that the vocabulary lacks")
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        tokens, dead_ends, position, token = (
            [],
            bytearray(piece_length + 1),
            0,
            matches[0],
        )
        while position < piece_length:
            end = position + lengths[token]
            is_valid = not dead_ends[end]
            if (
                is_valid
                and tokens
                and (
                    is_valid := pair_cache.get(
                        pair_key := tokens[-1] * vocab_size + token
                    )
                )
                is None
            ):
                is_valid = self._learn_pair(pair_key)
            if is_valid:
                tokens.append(token)
                position, token = end, matches[end]
            elif (token := next_shorter[token]) is None:
                dead_ends[position] = True
                token = tokens.pop()
                position -= lengths[token]
        return [self._ids[token] for token in tokens]


class _TextEncoder:
    """Text encoder that splits on special tokens, then pre-tokenizes and encodes the segments between them."""

    def __init__(self, tokenizer: Tokenizer, settings: dict):
        model = settings["model"]
        self._pieces = PreTokenizer(tokenizer)
        self._backtracker = BacktrackingEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")

    def __call__(self, texts: list[str]) -> pa.Array:
        encoded = []
        for text in texts:
            ids = []
            for segment in self._around_special.split(text):
                if segment in self._special:
                    ids.append(self._special[segment])
                else:
                    for piece in self._pieces(segment):
                        ids += self._backtracker.encode(piece)
            encoded.append(struct.pack(f"<{len(ids)}I", *ids))
        return pa.array(encoded, pa.large_binary())


class _Decoder:
    """Token decoder backed by a single byte buffer and an offset table. Unknown ids are skipped.

    If the tokenizer file specifies no decoder, the raw vocabulary strings are joined with spaces.
    """

    def __init__(self, tokenizer: Tokenizer, settings: dict):
        token_texts = [
            tokenizer.id_to_token(token) or ""
            for token in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        alphabet = set(ByteLevel.alphabet() if settings["decoder"] else "")
        symbol_to_byte = _build_symbol_to_byte_map()
        token_bytes = [
            (
                text.translate(symbol_to_byte).encode("latin-1")
                if set(text) <= alphabet
                else text.encode()
            )
            for text in token_texts
        ]
        self._separator = b"" if settings["decoder"] else b" "
        # Out-of-vocabulary ids all map to a trailing empty entry.
        entries = [token and token + self._separator for token in [*token_bytes, b""]]
        self._content = np.frombuffer(b"".join(entries), np.uint8)
        self._offsets = lengths_to_offsets([len(entry) for entry in entries])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        table = from_byte_buffer(self._content, self._offsets)
        id_batches = (
            ids[i : i + IDS_AT_ONCE].astype(np.uint64)
            for i in range(0, len(ids), IDS_AT_ONCE)
        )
        content, byte_offsets = concat_byte_buffers(
            (table.take(np.minimum(batch, len(table) - 1)) for batch in id_batches),
            offsets,
        )
        texts = (
            content[start : max(start, end - len(self._separator))]
            for start, end in pairwise(byte_offsets.tolist())
        )
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


class BytePairCodec:
    """Column functions for BPE encoding and decoding that match the tokenizers library, without adding special tokens.

    The lookup tables are built once and broadcast; they take about 200 bytes per vocabulary token.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        settings = _get_validated_settings(tokenizer)
        self._encoder = broadcast_model(
            spark, WordwiseEncoder(tokenizer, _TextEncoder(tokenizer, settings))
        )
        self._decoder = broadcast_model(spark, _Decoder(tokenizer, settings))

    def encode(self, text_col: str) -> Column:
        """Encode each text as an array of token ids, without truncation."""
        encoder = self._encoder

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder.value.encode(texts)
            return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

        return make_batch_udf(encode, "array<int>")(text_or_empty(text_col))

    def decode(self, ids_col: str) -> Column:
        """Decode each array of token ids to text, including special tokens."""
        decoder = self._decoder

        def decode(id_lists: pa.ListArray) -> pa.Array:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return decoder.value.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )

        return make_batch_udf(decode, "string")(F.col(ids_col))

    def round_trip(self, text_col: str) -> Column:
        """Encode and decode in one step, returning a struct of `token_ids` (little-endian uint32) and `decoded`."""
        encoder, decoder = self._encoder, self._decoder

        def round_trip(texts: pa.Array) -> pa.Array:
            encoded = encoder.value.encode(texts)
            fields = [
                from_byte_buffer(*encoded).cast(pa.binary()),
                decoder.value.decode(*encoded),
            ]
            return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        return make_batch_udf(round_trip, "token_ids binary, decoded string")(
            text_or_empty(text_col)
        )
