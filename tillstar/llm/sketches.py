"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tillstar.llm.words import Words

EMPTY_BIN = np.iinfo(np.uint64).max
MIN_SKETCH_BATCH_SIZE = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle,
    or none if it has no words. The result is a ragged array of ``(hashes, offsets)``.
    """
    words = Words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(
        ngram_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        is_run_start(shingles, offsets_to_parent_indices(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` bins for each set.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.

    Each of the first ``num_bins`` rounds hashes every element to a random bin. Round
    ``num_bins + i`` assigns all elements to bin ``i``, so even a small set fills every bin. A bin
    keeps the minimum hash from the earliest round that hit it, and a set is finished once all its
    bins are filled. The fraction of matching bins satisfies the same Chernoff bounds as independent
    MinHashes, at a cost of about ``num_bins * ln(num_bins)`` hashes plus one per element.
    """
    sketches = np.full((len(offsets) - 1, num_bins), EMPTY_BIN)
    set_indices = offsets_to_parent_indices(offsets)
    has_empty_bins = np.diff(offsets) > 0
    next_round = 0
    while len(elements):
        rounds = np.arange(next_round, 2 * num_bins, dtype=np.uint64)[:, None]
        rounds = rounds[: max(1, MIN_SKETCH_BATCH_SIZE // len(elements))]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bins = np.where(
            rounds < num_bins, (hashes >> 32) * num_bins >> 32, rounds - num_bins
        ).view(np.int64)
        bin_values = rounds << 32 | hashes & 0xFFFFFFFF
        np.minimum.at(
            sketches.ravel(),
            (set_indices * num_bins + bins).ravel(),
            bin_values.ravel(),
        )
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == EMPTY_BIN
        )
        is_active = has_empty_bins[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        next_round = next_round + len(rounds)
    return sketches


def compute_lsh_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into equal LSH bands and hash each band together with its position."""
    bin_hashes = mix64(sketches + mix64(np.arange(sketches.shape[1])))
    return bin_hashes.reshape(len(sketches), num_bands, -1).sum(axis=2).view(np.int64)
