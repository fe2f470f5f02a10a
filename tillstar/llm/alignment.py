"""Batched local alignment of word sequences (Smith and Waterman, J. Mol. Biol. 1981)."""

from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets, run_offsets

MATCH, MISMATCH, GAP = 2, -1, -1
# Target number of passage words per vectorised batch. Each step processes one word of each item.
WORDS_PER_BATCH = 1 << 14


class Sequences(NamedTuple):
    """Word sequences stored as half-open ranges into an array of word hashes."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each sequence."""
        return self.ends - self.starts

    def take(self, indices: np.ndarray) -> "Sequences":
        """Select the sequences at the given indices."""
        return Sequences(self.words, self.starts[indices], self.ends[indices])

    def backwards(self) -> "Sequences":
        """Return each sequence with its word order reversed."""
        size = len(self.words)
        return Sequences(self.words[::-1], size - self.ends, size - self.starts)

    def padded(self, pad_value: int) -> np.ndarray:
        """Return the sequences as matrix rows, right-padded to the same length."""
        positions = self.starts[:, None] + np.arange(self.lengths().max())
        in_bounds = positions < self.ends[:, None]
        return np.where(in_bounds, self.words[positions * in_bounds], pad_value)


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its earliest end position in the passage.

    The arguments are either single sequences or matrices whose rows are aligned pairwise.
    """
    gap_costs = -GAP * np.arange(passages.shape[-1] + 1, dtype=np.int32)
    row, best_scores = np.zeros((2, *passages.shape[:-1], len(gap_costs)), np.int32)
    for words in items.T:
        match_scores = np.where(
            passages == words[..., None], np.int32(MATCH), np.int32(MISMATCH)
        )
        row[..., 1:] = np.maximum(
            np.maximum(row[..., :-1] + match_scores, row[..., 1:] + GAP), 0
        )
        # With a linear gap penalty, a cumulative maximum computes all horizontal moves in one pass.
        row = np.maximum.accumulate(row + gap_costs, axis=-1) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=-1), best_scores.argmax(axis=-1)


def align_pairs(items: Sequences, passages: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Run ``smith_waterman`` on each item-passage pair, in bounded batches bucketed by length."""
    _, length_buckets = np.frexp([items.lengths(), passages.lengths()])
    order = np.lexsort(length_buckets)
    chunk_ids = lengths_to_offsets(passages.lengths()[order])[:-1] // WORDS_PER_BATCH
    scores, ends = np.zeros((2, len(order)), np.int64)
    for batch in np.split(order, run_offsets(chunk_ids, *length_buckets[:, order]))[
        1:-1
    ]:
        # Padding values never match, so the best alignment cannot extend into the padding.
        padded_inputs = items.take(batch).padded(0), passages.take(batch).padded(1)
        scores[batch], ends[batch] = smith_waterman(*padded_inputs)
    return scores, ends
