"""Suffix-array deduplication: merge shard BWTs to remove bytes repeated from earlier documents.

``passages`` co-locates all occurrences of each potentially repeated byte string in one block. Each
block is split into shards, and suffixes are sorted only within a shard. The shards' Burrows-Wheeler
transforms (BWTs) are then merged by interleave refinement (Holt and McMillan, Bioinformatics 2014),
which also yields the longest common prefix (LCP) of adjacent suffixes (Egidi and Manzini, SPIRE
2017). A run of suffixes with a sufficiently long LCP is a repeated interval.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    suffix_array,
)
from tillstar.llm.batches import flatten_bytes
from tillstar.llm.passages import (
    CHUNK_BYTES,
    SPAN_ARRAY_TYPE,
    RepeatRule,
    Spans,
    Units,
    remove_repeats,
    remove_byte_ranges,
)

SHARD_BYTES = 24 << 10
BLOCK_BYTES = 64 << 10


class MergedBwt(NamedTuple):
    """The rows of several BWTs, indexed globally and sorted in suffix order.

    Attributes:
        interleave: The global row index at each rank.
        common: The LCP length of each suffix and its predecessor. Each pass resolves two symbols,
            so a value below the merge depth may be one less than the true length.
    """

    interleave: np.ndarray
    common: np.ndarray


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each row to that of the suffix starting one symbol earlier."""
    lf_map = np.empty(len(bwt), np.int32)
    lf_map[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_map


def merge_transforms(bwts: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Sort the suffixes of several texts by their first ``depth`` symbols, using only their BWTs.

    Rows start in shard order. Each pass counting-sorts them by their preceding symbols, extending
    the sorted prefixes two symbols to the left. Once established, a boundary between adjacent
    ranks persists through later passes.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts]).tolist()
    last_column = np.concatenate(bwts)
    lf_map = np.concatenate(
        [_last_to_first(bwt) + start for bwt, start in zip(bwts, offsets[:-1])]
    )
    radix = int(last_column.max()) + 1
    bigrams = (
        last_column[lf_map].astype(np.min_scalar_type(radix**2 - 1)) * radix
        + last_column
    )
    passes = [(1, last_column, lf_map)] * (depth % 2) + [
        (2, bigrams, lf_map[lf_map])
    ] * (depth // 2)
    bucket_starts = [
        is_run_start(np.sort(keys, kind="stable")) for keys in (last_column, bigrams)
    ]

    interleave = np.arange(len(last_column), dtype=np.int32)
    interval_ids = np.zeros(len(last_column), np.int32)
    lcp = np.zeros(len(last_column), np.min_scalar_type(depth))
    for stride, preceding_symbols, preceding_rows in passes:
        permutation = np.argsort(preceding_symbols.take(interleave), kind="stable")
        interleave = preceding_rows.take(interleave).take(permutation)
        is_boundary = bucket_starts[stride - 1] | is_run_start(
            interval_ids.take(permutation)
        )
        interval_ids = np.cumsum(is_boundary, dtype=np.int32)
        lcp += ~is_boundary * np.uint8(stride)
    return MergedBwt(interleave, lcp)


def _find_repeated_bytes(passages: pa.Table, window: int) -> Spans:
    """Find each passage's byte spans covered by windows that also occur in a smaller ``doc_id``."""
    data, offsets = flatten_bytes(passages["body"])
    codes = np.cumsum(np.bincount(data) > 0)
    symbols = np.append(codes[data], 0)
    passage_idx = offsets_to_parent_indices(offsets)

    # Adjacent passages are similar, so round-robin sharding leaves few ties in each sort.
    num_shards = min(len(passages), max(2, math.ceil(len(data) / SHARD_BYTES)))
    shard_ids = (np.arange(len(passages)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )[passage_idx]
    shard_order = np.argsort(shard_ids, kind="stable")
    bwts, suffix_positions = [], []
    for positions in np.split(shard_order, run_offsets(shard_ids[shard_order])[1:-1]):
        positions = np.append(positions, len(data))
        text = symbols[positions]
        suffixes = suffix_array(text + 1)
        bwts.append(text[suffixes - 1].astype(np.min_scalar_type(codes[-1])))
        suffix_positions.append(positions[suffixes])
    merged = merge_transforms(bwts, window)

    has_full_window = np.append(
        np.arange(len(data)) + window <= offsets[1:][passage_idx], False
    )
    starts = np.concatenate(suffix_positions)[merged.interleave]
    full_window_ranks = np.flatnonzero(has_full_window[starts])
    starts = starts[full_window_ranks]
    intervals = run_offsets(np.cumsum(merged.common < window)[full_window_ranks])
    doc_ids = passages["doc_id"].to_numpy()[passage_idx[starts]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, intervals[:-1]), np.diff(intervals)
    )

    is_repeat = np.zeros(len(data), bool)
    is_repeat[starts] = doc_ids > min_doc_ids
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    )
    base_offsets = offsets[passage_idx[run_starts]]
    return Spans(
        passage_idx[run_starts],
        run_starts - base_offsets,
        run_ends - base_offsets + window - 1,
    )


def _read_bytes(texts: pa.Array) -> Units:
    data, offsets = flatten_bytes(texts)
    return Units(data, offsets, data, lambda starts, ends: (starts, ends))


def _remove_byte_spans(texts: pa.Array, spans: Spans) -> dict[str, pa.Array]:
    _, offsets = flatten_bytes(texts)
    base_offsets = offsets[spans.owners]
    return {
        "n_bytes": np.diff(offsets),
        "spans": spans.as_column(len(texts)),
        "kept_bytes": remove_byte_ranges(
            texts, base_offsets + spans.starts, base_offsets + spans.ends
        ),
    }


def _remove_character_spans(texts: pa.Array, spans: Spans) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(texts)
    starts = offsets[spans.owners] + spans.starts
    ends = offsets[spans.owners] + spans.ends
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts + (is_continuation_byte[starts] & (starts < ends))
        ends = ends - (is_continuation_byte[ends] & (starts < ends))
    return {"text": remove_byte_ranges(texts, starts, ends).view(pa.string())}


def _build_repeat_rule(
    window: int, trim_fn: Callable, result_schema: str
) -> RepeatRule:
    return RepeatRule(
        window=window,
        within_document=False,
        read=_read_bytes,
        match=_find_repeated_bytes,
        block_bytes=BLOCK_BYTES,
        trim=trim_fn,
        results=result_schema,
    )


def remove_repeated_bytes(
    documents: DataFrame, window: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a row with a smaller ``doc_id``.

    Matches are found in the original input, never cross document boundaries, and may overlap.
    Repeats within a ``doc_id`` are kept, so rows that share an ID don't affect each other. Rows
    with a null ID are not trimmed and never cause other rows to be trimmed. Null text counts as
    zero bytes and yields null ``kept_bytes``.

    Returns:
        Every input row, with ``text`` replaced by its length ``n_bytes``, the maximal half-open
        ``spans`` of removed bytes, and the remaining ``kept_bytes``. Other columns pass through
        unless they have one of these names.
    """
    rule = _build_repeat_rule(
        window,
        _remove_byte_spans,
        f"n_bytes long, spans {SPAN_ARRAY_TYPE}, kept_bytes binary",
    )
    return remove_repeats(documents, rule, chunk_bytes)


def trim_repeated_bytes(
    documents: DataFrame, window: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Deduplicate like ``remove_repeated_bytes``, but only trim ``text`` and add no columns.

    Characters only partially covered by a span are kept intact, so the text remains valid UTF-8.
    """
    return remove_repeats(
        documents,
        _build_repeat_rule(window, _remove_character_spans, "text string"),
        chunk_bytes,
    )
