"""Word-level tokenisation with a cache, so repeated words are encoded only once."""

import os
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallwise.llm.tasks import from_byte_buffer, to_byte_buffer, concat_byte_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")
# Size limit of the word-to-token-ID cache in each Python worker (about 700,000 words).
MAX_REMEMBERED_BYTES = 32 << 20
WORDS_AT_ONCE = 1 << 19


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PreTokenizer:
    """Applies a tokenizer's normalizer and pre-tokenizer to split text into pre-tokens, which merges never cross."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def can_split_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether splitting text wherever whitespace follows a visible character leaves its tokens unchanged."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    pre_tokenize = PreTokenizer(tokenizer)
    sample_words = ["a", "É", "7", ".", "'", "'s"]
    boundary_cases = product(
        sample_words, [" ", "  ", "\n", "\r\n ", "\t", "\v", "\f"], [*sample_words, ""]
    )
    return all(
        pre_tokenize(left + sep + right)
        == pre_tokenize(left) + pre_tokenize(sep + right)
        for left, sep, right in boundary_cases
    )


def _find_word_offsets(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows a known non-whitespace character."""
    is_visible = (text_bytes > 0x20) & (text_bytes < 0x7F)
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_visible[1:] |= (text_bytes[:-1] > 0xC2) & (text_bytes[:-1] < 0xE0)
    is_visible[2:] |= (text_bytes[:-2] == 0xE0) | (text_bytes[:-2] > 0xE3)
    is_start = np.zeros(len(text_bytes) + 1, bool)
    is_start[1:-1] = (
        is_visible[:-1]
        & ((text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D)))[1:]
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


class WordwiseEncoder:
    """Encodes batches of texts using `encode_words`, which returns each word's token IDs as TOKEN_ID_DTYPE bytes.

    A word includes its leading whitespace. If tokenisation crosses word boundaries, each text is treated as one word.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_words: Callable[[list[str]], pa.Array]
    ):
        self._by_word = can_split_on_whitespace(tokenizer)
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct `words`, encoding and caching any cache misses.

        Cached words are looked up in `words` rather than the reverse, because `words` has far fewer entries to hash.
        """
        if (
            capacity_ratio := MAX_REMEMBERED_BYTES
            / (self._words.nbytes + self._ids.nbytes + 1)
        ) < 1:
            # Evict the newest entries, since frequent words tend to be cached first.
            num_retained = int(0.75 * capacity_ratio * len(self._words))
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(new_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            new_ids = self._encode_words(
                new_words.cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offset into it."""
        text_bytes, text_offsets = to_byte_buffer(texts)
        word_offsets = (
            _find_word_offsets(text_bytes, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )

        def encode_chunk(start: int) -> pa.Array:
            words = from_byte_buffer(
                text_bytes, word_offsets[start : start + WORDS_AT_ONCE + 1]
            ).dictionary_encode()
            return self._ids_of(words.dictionary).take(words.indices)

        encoded_chunks = map(
            encode_chunk, range(0, len(word_offsets) - 1, WORDS_AT_ONCE)
        )
        ids, id_offsets = concat_byte_buffers(
            encoded_chunks, np.searchsorted(word_offsets, text_offsets)
        )
        return ids.view(TOKEN_ID_DTYPE), id_offsets // TOKEN_ID_DTYPE.itemsize
