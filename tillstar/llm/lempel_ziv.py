"""Word-level substring deduplication using relative Lempel-Ziv parsing.

``passages`` partitions the corpus into reference blocks and routes each passage to every block
that shares an anchor with it; no other block can yield a long factor. Each block is indexed with
a suffix array. Each passage is factored greedily against the block's earlier text (Kuruppu, Puglisi
and Zobel, SPIRE 2010), and factors at least one window long become spans to remove. A greedy parse
can split a repeated window, so windows that cross a factor boundary are checked as well.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    suffix_array,
)
from tillstar.llm.batches import columns_to_numpy, flatten_lists
from tillstar.llm.passages import (
    CHUNK_BYTES,
    SPAN_ARRAY_TYPE,
    RepeatRule,
    Spans,
    Units,
    remove_repeats,
    remove_byte_ranges,
)
from tillstar.llm.words import Words

BLOCK_BYTES = 2 << 20


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each position, or -1 if none."""
    minima = [np.concatenate([[-1], values])]
    while (step := 1 << (len(minima) - 1)) < len(values):
        previous = minima[-1]
        minima.append(
            np.append(previous[:step], np.minimum(previous[step:], previous[:-step]))
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices[minima[level][indices] >= values] -= 1 << level
    return indices - 1


class ReferenceBlock:
    """A suffix array index for finding the longest match with earlier text at any position.

    Args:
        symbols: Positive integers. The last symbol must be unique, as must any separator that
            matches may not cross.
        ranks: A non-negative ordering key for each position, smaller for earlier text.
    """

    def __init__(self, symbols: np.ndarray, ranks: np.ndarray) -> None:
        self._symbols = symbols
        suffixes = suffix_array(symbols)
        # The longest earlier match is the nearest earlier suffix on either side in suffix order.
        self._sources = np.empty((2, len(symbols)), np.int64)
        for side, order in enumerate((suffixes, suffixes[::-1])):
            nearest = _previous_smaller(ranks[order])
            self._sources[side, order] = np.append(order, len(symbols) - 1)[nearest]

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match with earlier text at each position."""
        targets = np.tile(positions, 2)
        sources = self._sources[:, positions].ravel()
        lengths = np.zeros_like(targets)
        active = np.arange(len(targets))
        width = 4
        while len(active):
            offsets = lengths[active, None] + np.arange(width)
            expected = self._symbols.take(targets[active, None] + offsets, mode="clip")
            is_equal = expected == self._symbols.take(
                sources[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lengths[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
            active, width = active[all_equal], 4 * width
        return lengths.reshape(2, -1).max(axis=0)

    def parse(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factor a batch of passages in lockstep and return the factor starts and ends.

        A symbol with no earlier match becomes a factor of length 1.
        """
        lengths = np.zeros(len(self._symbols), np.int64)
        while len(starts):
            lengths[starts] = np.maximum(self.longest_matches(starts), 1)
            starts = starts + lengths[starts]
            starts, ends = starts[starts < ends], ends[starts < ends]
        factor_starts = np.flatnonzero(lengths)
        return factor_starts, factor_starts + lengths[factor_starts]


def _first_word_positions(passages: pa.Table) -> np.ndarray:
    """Return an ordering key for each passage's first word: by document, then by word offset."""
    doc_ids, versions = columns_to_numpy(passages, "doc_id", "version")
    order = np.lexsort((versions, doc_ids))
    doc_ranks = np.empty(len(doc_ids), np.int64)
    doc_ranks[order] = offsets_to_parent_indices(
        run_offsets(doc_ids[order], versions[order])
    )
    starts, offsets = flatten_lists(passages["starts"])
    return (doc_ranks << 32) + starts[offsets[:-1]]


def _find_repeated_words(passages: pa.Table, window: int) -> Spans:
    """Find the word spans in each passage covered by a window that also occurs earlier."""
    words = Words(passages["body"])
    codes = words.codes() + np.int64(1)
    separators = codes.max() + 1 + np.arange(len(passages))
    offsets = words.offsets + np.arange(len(passages) + 1)
    block = ReferenceBlock(
        np.insert(codes, words.offsets[1:], separators),
        concat_ranges(_first_word_positions(passages), np.diff(offsets)),
    )
    starts, ends = block.parse(offsets[:-1], offsets[1:] - 1)
    is_long = ends - starts >= window

    # Factors are maximal, so a repeated window that starts in one can't extend past the next.
    lower_bounds = np.maximum(starts[:-1] + 1, ends[:-1] - window + 1)
    upper_bounds = np.minimum(ends[:-1], ends[1:] - window + 1)
    crossing_starts = concat_ranges(
        lower_bounds, np.maximum(upper_bounds - lower_bounds, 0)
    )
    crossing_starts = crossing_starts[block.longest_matches(crossing_starts) >= window]

    starts = np.append(starts[is_long], crossing_starts)
    ends = np.append(ends[is_long], crossing_starts + window)
    passage_idx = np.searchsorted(offsets, starts, side="right") - 1
    return Spans(
        passage_idx, starts - offsets[passage_idx], ends - offsets[passage_idx]
    )


def _read_words(texts: pa.Array) -> Units:
    words = Words(texts)

    def to_byte_ranges(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return words.starts[starts], words.ends[ends - 1]

    return Units(words.hashes(), words.offsets, words.data, to_byte_ranges)


def _remove_word_spans(texts: pa.Array, spans: Spans) -> dict[str, pa.Array]:
    words = Words(texts)
    offsets = words.offsets[spans.owners]
    bounds = np.append(words.starts, len(words.data))
    ends = np.minimum(
        bounds[offsets + spans.ends], words.text_offsets[spans.owners + 1]
    )
    return {
        "text": remove_byte_ranges(texts, bounds[offsets + spans.starts], ends).view(
            pa.string()
        ),
        "n_words": np.diff(words.offsets),
        "spans": spans.as_column(len(texts)),
    }


def remove_repeated_words(
    documents: DataFrame, window: int = 20, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalisation. An earlier occurrence
    has a smaller ``doc_id`` or starts earlier in the same text; windows are matched against the
    original input. Duplicate rows count as one document and get the same result, and different
    texts with the same id are ordered by hash. Rows with a null id are neither trimmed nor matched
    against. A null text stays null and has zero words.

    Returns:
        Every input row, with ``n_words`` before trimming and the maximal half-open ``spans`` of
        removed words. Those words and their trailing whitespace are removed from ``text``. Other
        columns pass through, unless they share a name with one of these output columns.
    """
    rule = RepeatRule(
        window=window,
        within_document=True,
        read=_read_words,
        match=_find_repeated_words,
        block_bytes=BLOCK_BYTES,
        trim=_remove_word_spans,
        results=f"text string, n_words long, spans {SPAN_ARRAY_TYPE}",
    )
    return remove_repeats(documents, rule, chunk_bytes)
