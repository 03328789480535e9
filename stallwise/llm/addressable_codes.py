"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, level 1 the
second chunk of those that need one, and so on. A bitmap flags the chunks that continue, and a chunk's rank (the number
of set bits before it) is the index of its continuation in the next level. A rank directory makes that lookup O(1).

The binary layout consists entirely of little-endian 64-bit words:

    number of levels; for each level, its chunk width and chunk count
    for each level: the chunks, bit-packed and padded to a multiple of 64, then one padding word
        and, except for the last level: the bitmap, in 512-bit blocks; the number of set bits before each block
"""

from typing import NamedTuple

import numpy as np

WORD_DTYPE = np.dtype("<u8")
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_BITS_PER_CONTINUATION_FLAG = 1 + 64 / _BLOCK_BITS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise encoded size, using dynamic programming over each level's start bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 1 << start) if start else len(values)
        best[start] = min(
            (
                num_chunks
                * (stop - start + _BITS_PER_CONTINUATION_FLAG * (stop < max_bits))
                + best[stop][0],
                [stop - start, *best[stop][1]],
            )
            for stop in range(start + 1, max_bits + 1)
        )
    return best[0][1]


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each value, vectorised across groups of 64 chunks since each is word-aligned."""
    groups = np.pad(values & ((1 << width) - 1), (0, -len(values) % 64)).reshape(-1, 64)
    words = np.zeros((width, len(groups)), WORD_DTYPE)
    for i in range(64):
        chunks, (word_index, shift) = groups[:, i].astype(WORD_DTYPE), divmod(
            i * width, 64
        )
        words[word_index] |= chunks << shift
        if shift + width > 64:
            words[word_index + 1] |= chunks >> (64 - shift)
    return np.append(words.T, WORD_DTYPE.type(0))


def encode(values: np.ndarray, widths: list[int] | None = None) -> list[np.ndarray]:
    """Encode uint32 values as consecutive sections. `widths` must sum to at least the maximum bit length."""
    widths = widths or find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width))
        continuation_mask = values >= 1 << width
        values = values.compress(continuation_mask) >> width
        if level < len(widths):
            padded_mask = np.pad(
                continuation_mask,
                (0, _BLOCK_BITS - len(continuation_mask) % _BLOCK_BITS),
            )
            bitmap = np.packbits(padded_mask, bitorder="little").view(WORD_DTYPE)
            block_counts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            sections += [bitmap, block_counts.cumsum() - block_counts]
    if len(values):
        raise ValueError(f"some values need more than {sum(widths)} bits")
    return [np.array(header, WORD_DTYPE), *sections]


class _Level(NamedTuple):
    width: int
    words: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.words.nbytes - 7, "<i8", self.words, strides=(1,)
        )
        bit_offsets = indices * self.width
        return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
            np.uint32
        ) & ((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8).take(indices >> 3)
            >> (indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(WORD_DTYPE)
        prefix_bits = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] << (
            64 - prefix_lengths
        )
        return (
            self.directory[blocks]
            + np.bitwise_count(prefix_bits).sum(axis=1, dtype=WORD_DTYPE)
        ).astype(np.int64)


class DirectlyAddressableCodes:
    """Random-access view of encoded values. Only the header is read eagerly, so `words` can be memory-mapped."""

    def __init__(self, words: np.ndarray):
        shapes = words[1 : 1 + 2 * int(words[0])].reshape(-1, 2).tolist()
        self._count = shapes[0][1]
        self._levels = []
        rest = words[1 + 2 * len(shapes) :]
        for level, (width, count) in enumerate(shapes, start=1):
            num_blocks = count // _BLOCK_BITS + 1 if level < len(shapes) else 0
            *sections, rest = np.split(
                rest,
                np.cumsum(
                    [-(-count // 64) * width + 1, num_blocks * _BLOCK_WORDS, num_blocks]
                ),
            )
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at `indices`. Each costs one chunk read and one rank query per level it spans."""
        return self._values(np.asarray(indices, np.int64), consecutive=False)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode a range of values. Their chunks are contiguous, so only one rank query per level is needed."""
        return self._values(np.arange(start, stop), consecutive=True)

    def _values(
        self, indices: np.ndarray, consecutive: bool, depth: int = 0
    ) -> np.ndarray:
        if (
            depth == 0
            and len(indices)
            and not 0 <= indices.min() <= indices.max() < self._count
        ):
            raise IndexError(f"places must lie between 0 and {self._count - 1}")
        level = self._levels[depth]
        values = level.chunks(indices)
        if depth + 1 < len(self._levels) and len(
            continued := np.flatnonzero(level.continues(indices))
        ):
            next_indices = (
                level.rank(indices[:1]) + np.arange(len(continued))
                if consecutive
                else level.rank(indices[continued])
            )
            values[continued] |= (
                self._values(next_indices, consecutive, depth + 1) << level.width
            )
        return values
