"""NumPy building blocks for the work inside a task: hashing, runs, ragged lists and suffixes.

A ragged list is one flat array with ``offsets``: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble integers one to one into 64-bit hashes; each seed gives another function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(GOLDEN_GAMMA) % 2**64
    )
    for shift, scrambler in zip((30, 27), SPLITMIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= scrambler
    mixed ^= mixed >> 31
    return mixed


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Fold every ``width`` neighbours by doubling. The two halves of a step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of one hash followed by another."""
    chained = left * SPLITMIX_MULTIPLIERS[0]
    chained ^= chained >> 32
    chained += right
    chained *= SPLITMIX_MULTIPLIERS[1]
    return chained


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, by the position of the first."""
    return _sliding_reduce(values.astype(np.uint64, copy=False), width, chain)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by the position of the first."""
    return _sliding_reduce(values, width, np.minimum)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a ragged list, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class HashIndex:
    """Sorted 64-bit ``hashes`` that many others are looked up in."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        # A table of the low bits turns most strangers away before the far slower binary search.
        self._is_taken = np.zeros(16 << len(hashes).bit_length(), bool)
        self._is_taken[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._is_taken) - 1)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``wanted`` hashes are here, and where they first are."""
        likely = np.flatnonzero(self._is_taken[self._slots(wanted)])
        places = np.searchsorted(self.hashes[:-1], wanted[likely])
        is_known = self.hashes[places] == wanted[likely]
        return likely[is_known], places[is_known]


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite each owner's half-open spans where they overlap or touch; the result is sorted."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    starts = starts[order]
    ends = ends[order]
    shift = owners.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (starts + shift)[1:] > np.maximum.accumulate(ends + shift)[:-1]
    firsts = np.flatnonzero(is_first)
    return owners[firsts], starts[firsts], np.maximum.reduceat(ends, firsts)


def max_key_bits(length: int) -> int:
    """How wide the keys of so many rows may be for ``sort_stably`` to be fast."""
    return 63 - length.bit_length()


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys in rising order, and where each came from.

    Sorting keys with their positions packed in is several times faster than an indirect sort.
    """
    if int(keys.max(initial=0)).bit_length() > max_key_bits(len(keys)):
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    shift = len(keys).bit_length()
    packed = keys << shift
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> shift, packed & ((1 << shift) - 1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of positive integers, in sorted order.

    This is prefix doubling that only revisits suffixes which are still tied.
    """
    size = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    depth = max(1, max_key_bits(size) // bits)
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for ahead in range(depth):
        keys <<= bits
        keys |= padded[ahead : ahead + size]

    order = np.arange(size)
    slots = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        keys, moved = stable_sort(keys)
        tied = order[slots] = tied[moved]
        is_first = is_run_start(keys)
        rank[tied] = np.maximum.accumulate(slots * is_first) + 1
        unsettled = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        slots, tied = slots[unsettled], tied[unsettled]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + depth, size)]
        depth *= 2
    return order
