"""Vectorized tokenization and word hashing over the UTF-8 bytes of a batch of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    positions_in_lists,
    prefix_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Kana and ideographs, which are written without spaces.
_UNSPACED_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


class Words:
    """Tokenized texts, stored as byte ranges `starts[i]:ends[i]` of `data` and word `hashes`."""

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, mask: np.ndarray, splits: np.ndarray
    ):
        """Find words as runs of bytes selected by `mask`, broken at text `bounds` and `splits`."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = mask[1:] & mask[:-1]
        continues_word[bounds] = continues_word[splits] = False
        self.data, self.bounds = data, bounds
        self.starts = np.flatnonzero(mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(mask & ~continues_word[1:]) + 1
        self.lengths = self.ends - self.starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))
        self._heads = self._bytes(self.starts, self.lengths)
        self.hashes = Ragged(self._hash_words(), np.searchsorted(self.starts, bounds))

    def stems(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes (at most 8) of each word; shorter words yield 0."""
        return mix64(self._heads & _LOW_BYTE_MASKS[length], length) * (
            self.lengths >= length
        )

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert batch byte `offsets` to code point offsets in the texts at `text_indices`."""
        trailing = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds[text_indices]
        num_trailing = np.searchsorted(trailing, offsets) - np.searchsorted(
            trailing, text_starts
        )
        return offsets - text_starts - num_trailing

    def _bytes(self, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[offsets] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]

    def _hash_words(self) -> np.ndarray:
        """Hash each word in 8-byte blocks, mixing in each block's offset."""
        hashes = mix64(self._heads) + self.lengths.astype(np.uint64)
        long_idx = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, counts)
        offsets = 8 * (positions_in_lists(counts) + 1)
        blocks = self._bytes(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        block_hashes = mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_GAMMA
        hashes[long_idx] += Ragged(block_hashes, prefix_sums(counts)).digests()
        return mix64(hashes)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, keeping punctuation and lowercasing only A-Z."""
    data, bounds = _get_utf8_buffers(pc.ascii_lower(texts))
    return Words(data, bounds, (data != 0x20) & ~_between(data, "\t", "\r"), bounds)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase runs of Unicode letters, marks and digits. Each ideograph is a word."""
    data, bounds = _get_utf8_buffers(pc.utf8_lower(texts))
    mask = _between(data, "a", "z") | _between(data, "0", "9")

    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    widths = 2 + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    is_word_char = [
        unicodedata.category(chr(code))[0] in "LMN" for code in unique_codes.tolist()
    ]
    mask[non_ascii] = np.repeat(np.array(is_word_char, bool)[inverse], widths)

    unspaced = np.any(
        [(low <= codes) & (codes <= high) for low, high in _UNSPACED_RANGES], axis=0
    )
    starts = non_ascii[prefix_sums(widths)[:-1][unspaced]]
    return Words(
        data, bounds, mask, np.concatenate([starts, starts + widths[unspaced]])
    )


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
