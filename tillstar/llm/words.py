"""Vectorised word tokenisation for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tillstar.llm.batches import slice_bytes, portions, flatten_bytes

# Regular expression equivalent to the default tokenisation in ``Words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# UTF-8 sequence length by lead byte for U+0080 to U+00BF and U+2000 to U+2FFF, the ranges that
# contain non-ASCII punctuation, spaces and symbols.
SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return ~(_in_byte_range(data, "\t", "\r") | (data == ord(" ")))


def _is_lowercase_or_digit(data: np.ndarray) -> np.ndarray:
    mask = (
        _in_byte_range(data, "a", "z") | _in_byte_range(data, "0", "9") | (data >= 0x80)
    )
    for lead_byte, length in SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


class Words:
    """The words in a batch of texts, in order. Splits on ASCII whitespace by default.

    Attributes:
        data, text_offsets: The texts as a ragged array of bytes.
        starts, ends: The byte range of each word in ``data``.
        offsets: The word index boundaries of each text.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable = _is_non_whitespace
    ) -> None:
        self.data, self.text_offsets = flatten_bytes(texts)
        word_mask = is_word_byte(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer codes."""
        return (
            slice_bytes(self.data, self.starts, self.ends)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        return self._hashes(self.starts, self.ends - self.starts)

    def prefix_hashes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of the selected words, in the same way as ``hashes``.

        Each selected word must be at least ``length`` bytes long.
        """
        return self._hashes(
            self.starts[word_indices], np.full(len(word_indices), length)
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = np.empty(len(lengths), np.uint64)
        for lo, hi in portions(lengths, 1 << 17):
            hashes[lo:hi] = _hash_spans(byte_windows, starts[lo:hi], lengths[lo:hi])
        return hashes


def _hash_spans(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks, given the 8-byte sliding window at every position."""

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(byte_windows[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def extract_normalised_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase alphanumeric words, ignoring case and punctuation."""
    return Words(pc.utf8_lower(texts), _is_lowercase_or_digit)
