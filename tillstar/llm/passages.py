"""Co-locate candidate duplicate passages in the same task for exact substring deduplication.

A *window* is a fixed number of consecutive units (bytes or words). Its *anchor*, or minimiser, is
the shorter n-gram in it with the minimum hash, so equal windows have equal anchors. The steps are:

1. Partition the documents into chunks of a few megabytes and count the anchors in each chunk.
2. Aggregate the counts by anchor. If an anchor occurs once, its windows are unique. Every other
   anchor gets a *route*, a shuffle key derived from one of its locations. The anchors of a
   duplicated passage therefore share a route, and the passage is shuffled intact. A hot anchor is
   salted across as many routes as it needs, using the hash of the whole window.
3. Extract the routed passages from each chunk and deduplicate identical ones.
4. Shuffle the passages by route and run a matcher on each size-bounded block of routes.
5. Shuffle the repeated spans back to their chunks and remove them from the texts.

Equal windows always share a route, so no repeat is missed. Hashes only drive routing: the matchers
compare the actual text. The documents are shuffled once, and steps 1, 3 and 5 reuse that shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.arrays import (
    HashIndex,
    is_run_start,
    ngram_hashes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    sliding_minima,
    stable_sort,
)
from tillstar.llm.batches import (
    binary_array,
    slice_bytes,
    list_array,
    columns_to_numpy,
    portions,
    flatten_lists,
    flatten_bytes,
    struct_array,
    text_sizes,
    whole,
    rebatch_by_group,
)
from tillstar.operators.frames import column_named
from tillstar.session import get_shuffle_partitions
from tillstar.storage.scratch import materialise

CHUNK_BYTES = 8 << 20
# Task limit, unless the shuffle partition count is higher. Beyond it, tasks process several chunks.
MOST_TASKS = 20_000
UNITS_PER_BATCH = 1 << 15
PASSAGES_AT_A_TIME = 1 << 17
# Section size in window lengths. Sections delimit passages and the locations used as route keys.
WINDOWS_PER_SECTION = 32
# An anchor with more than FREQUENT_ANCHOR occurrences gets dedicated routes. Each is limited to
# PASSAGES_PER_ROUTE passages, and to ROUTE_SHARE times the number of distinct anchors in a task.
FREQUENT_ANCHOR = 512
PASSAGES_PER_ROUTE = 16_384
ROUTE_SHARE = 1 / 8

SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"

# Columns that identify a document row; ``version`` is a hash of its text.
_DOCUMENT_KEY = ["chunk", "doc_id", "version"]
_COUNTS_SCHEMA = (
    "bucket int, chunk int, anchors array<int>, counts array<int>, places array<int>"
)
_ROUTES_SCHEMA = "chunk int, bucket int, anchors array<int>, routes array<int>"
_PASSAGES_SCHEMA = "route long, chunk int, doc_id long, version long, starts array<int>, length int, body binary"
_SPANS_SCHEMA = "chunk int, doc_id long, version long, start int, end int"


class Spans(NamedTuple):
    """Half-open ranges of units; ``owners`` holds the index of each range's text or passage."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def as_column(self, rows: int) -> pa.Array:
        """Convert the spans to a ``SPAN_ARRAY_TYPE`` column. They must be sorted by owner."""
        offsets = np.searchsorted(self.owners, np.arange(rows + 1))
        return list_array(offsets, struct_array(start=self.starts, end=self.ends))


class Units(NamedTuple):
    """Texts as a ragged array of unit hashes, with a mapping from unit ranges to byte ranges."""

    values: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    locate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RepeatRule:
    """Settings and callbacks for detecting and removing repeated substrings.

    Attributes:
        window: Minimum length of a repeat, in units.
        within_document: Whether an earlier occurrence in the same document counts as a match.
        read: Tokenises texts into units.
        match: Finds the repeats in a block of passages, each with ``doc_id``, ``version``,
            ``starts`` and ``body``.
        block_bytes: Preferred block size for ``match``.
        trim: Builds the columns in ``results`` from texts and their sorted, disjoint repeats.
    """

    window: int
    within_document: bool
    read: Callable[[pa.Array], Units]
    match: Callable[[pa.Table, int], Spans]
    block_bytes: int
    trim: Callable[[pa.Array, Spans], dict[str, pa.Array]]
    results: str

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("A window needs at least two bytes or words.")


class _Stretches(NamedTuple):
    """Runs of consecutive window start positions in a chunk, with one label per run."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Stretches":
        return _Stretches(*(column[indexer] for column in self))


def _concat_window_runs(parts: list[_Stretches]) -> _Stretches:
    empty_columns = [np.zeros(0, np.int64)] * 3
    return _Stretches(*map(np.concatenate, zip(empty_columns, *parts, strict=True)))


def _positions_to_text_indices(units: Units, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position. Positions must be ascending."""
    return offsets_to_parent_indices(np.searchsorted(positions, units.offsets))


def _anchor_occurrences(units: Units, window: int, n_buckets: int) -> _Stretches:
    """Return the run of windows for each anchor occurrence, labelled ``bucket << 31 | hash``."""
    anchor_width, parts = (window + 1) // 2, []
    for batch_start in range(0, len(units.values) - window + 1, UNITS_PER_BATCH):
        ngrams = ngram_hashes(
            units.values[batch_start : batch_start + UNITS_PER_BATCH + window - 1],
            anchor_width,
        )
        minima = sliding_minima(ngrams, window - anchor_width + 1)
        is_new_anchor = is_run_start(minima)
        is_new_anchor[1:] |= ngrams[: len(minima) - 1] == minima[:-1]
        low, high = np.searchsorted(
            units.offsets, [batch_start, batch_start + len(minima)]
        )
        is_new_anchor[units.offsets[low:high] - batch_start] = True
        run_starts = np.flatnonzero(is_new_anchor)
        hashes = mix64(minima[run_starts])
        labels = (
            (hashes >> 32) * n_buckets >> 32 << 31 | hashes & (2**31 - 1)
        ).astype(np.int64)
        parts.append(
            _Stretches(
                run_starts + batch_start,
                np.append(run_starts[1:], len(minima)) + batch_start,
                labels,
            )
        )
    occurrences = _concat_window_runs(parts)
    text_ends = units.offsets[_positions_to_text_indices(units, occurrences.starts) + 1]
    ends = np.minimum(occurrences.ends, text_ends - window + 1)
    return occurrences._replace(ends=ends).take(occurrences.starts < ends)


def _drop_null_documents(documents: pa.Table) -> pa.Table:
    return documents.select([*_DOCUMENT_KEY, "text"]).drop_null()


def _count_anchors(documents: pa.Table, rule: RepeatRule, n_buckets: int) -> pa.Table:
    """Step 1: compute each anchor's count and minimum location hash in a chunk, by bucket."""
    documents = _drop_null_documents(documents)
    units = rule.read(documents["text"])
    occurrences = _anchor_occurrences(units, rule.window, n_buckets)
    text_indices = _positions_to_text_indices(units, occurrences.starts)
    sections = (occurrences.starts - units.offsets[text_indices]) // (
        WINDOWS_PER_SECTION * rule.window
    )
    location_hashes = (
        mix64(documents["version"].to_numpy()[text_indices] + sections) >> 33
    ).astype(np.int32)

    labels, order = stable_sort(occurrences.labels)
    anchor_offsets = run_offsets(labels)
    anchors = labels[anchor_offsets[:-1]]
    bucket_offsets = run_offsets(anchors >> 31)
    return pa.table(
        {
            "bucket": (anchors[bucket_offsets[:-1]] >> 31).astype(np.int32),
            "chunk": np.repeat(
                documents["chunk"].to_numpy()[:1], len(bucket_offsets) - 1
            ),
            "anchors": list_array(
                bucket_offsets, (anchors & (2**31 - 1)).astype(np.int32)
            ),
            "counts": list_array(
                bucket_offsets, np.diff(anchor_offsets).astype(np.int32)
            ),
            "places": list_array(
                bucket_offsets,
                np.minimum.reduceat(location_hashes[order], anchor_offsets[:-1]),
            ),
        }
    )


def _route_anchors(counts: pa.Table, window: int) -> pa.Table:
    """Step 2: assign a route to each repeated anchor in a bucket, grouped by chunk.

    A frequent anchor gets a negative value whose magnitude is the number of routes to salt it over.
    """
    anchors, offsets = flatten_lists(counts["anchors"])
    sorted_anchors, order = stable_sort(anchors.astype(np.int64))
    anchor_offsets = run_offsets(sorted_anchors)
    totals = np.add.reduceat(
        flatten_lists(counts["counts"])[0][order], anchor_offsets[:-1], dtype=np.int64
    )
    location_hashes = np.minimum.reduceat(
        flatten_lists(counts["places"])[0][order], anchor_offsets[:-1]
    )
    route_capacity = np.clip(
        int(ROUTE_SHARE * len(totals)), FREQUENT_ANCHOR, PASSAGES_PER_ROUTE
    )
    # Once an anchor is salted, every window of each occurrence becomes a separate passage.
    n_salts = np.where(
        totals > route_capacity, totals * (window // 2 + 1) // route_capacity, 1
    )
    routes = np.where(totals > FREQUENT_ANCHOR, -n_salts, location_hashes)

    anchor_indices = np.empty(len(order), np.int64)
    anchor_indices[order] = offsets_to_parent_indices(anchor_offsets)
    repeated = np.flatnonzero((totals > 1)[anchor_indices])
    row_offsets = np.searchsorted(repeated, offsets)
    anchor_routes = {
        "chunk": counts["chunk"],
        "bucket": counts["bucket"],
        "anchors": list_array(row_offsets, anchors[repeated]),
        "routes": list_array(
            row_offsets, routes[anchor_indices[repeated]].astype(np.int32)
        ),
    }
    return pa.table(anchor_routes).filter(np.diff(row_offsets) > 0)


def _salt_hot_anchors(
    units: Units, window: int, runs: _Stretches, n_salts: np.ndarray
) -> _Stretches:
    """Assign each window of a hot anchor to one of that anchor's salted routes by window hash."""
    counts, parts = runs.ends - runs.starts, []
    for low, high in portions(counts + window, UNITS_PER_BATCH):
        lengths = counts[low:high] + window - 1
        hashes = ngram_hashes(
            units.values[concat_ranges(runs.starts[low:high], lengths)], window
        )
        hashes = mix64(
            hashes[concat_ranges(np.cumsum(lengths) - lengths, counts[low:high])]
        ).view(np.int64)
        run_indices = np.repeat(np.arange(low, high), counts[low:high])
        starts = concat_ranges(runs.starts[low:high], counts[low:high])
        parts.append(
            _Stretches(
                starts,
                starts + 1,
                runs.labels[run_indices] + hashes % n_salts[run_indices],
            )
        )
    return _concat_window_runs(parts)


def _routed_windows(
    units: Units, window: int, n_buckets: int, anchor_routes: pa.Table
) -> Iterator[_Stretches]:
    """Yield one or more batches of windows with repeated anchors, ordered and labelled by route."""
    anchors, offsets = flatten_lists(anchor_routes["anchors"])
    buckets = np.repeat(
        anchor_routes["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    anchor_keys, order = stable_sort(buckets << 31 | anchors)
    runs = _anchor_occurrences(units, window, n_buckets)
    repeated, key_indices = HashIndex(anchor_keys).find(runs.labels)
    runs = runs.take(repeated)
    routes = flatten_lists(anchor_routes["routes"])[0][order[key_indices]]
    runs = runs._replace(
        labels=np.where(routes < 0, mix64(runs.labels).view(np.int64), routes)
    )
    passage_counts = np.where(routes < -1, runs.ends - runs.starts, 1)
    for low, high in list(portions(passage_counts, PASSAGES_AT_A_TIME)) or [(0, 0)]:
        batch = runs.take(slice(low, high))
        n_salts = -routes[low:high]
        salted_runs = _salt_hot_anchors(
            units, window, batch.take(n_salts > 1), n_salts[n_salts > 1]
        )
        routed_runs = _concat_window_runs([batch.take(n_salts <= 1), salted_runs])
        yield routed_runs.take(np.argsort(routed_runs.starts, kind="stable"))


def _replace_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    arrays = [columns.get(name, table[name]) for name in table.schema.names]
    return pa.table(arrays, schema=table.schema)


def _deduplicate_passages(rows: pa.Table, within_document: bool) -> pa.Table:
    """Keep one row per passage body and first containing document. Later ones are full repeats.

    Overlapping or adjacent repeats are merged and emitted with a null ``body``.
    """
    passages = rows.filter(rows["body"].is_valid())
    starts, offsets = flatten_lists(passages["starts"])
    doc_ids, versions, chunks, lengths = columns_to_numpy(
        passages, "doc_id", "version", "chunk", "length"
    )
    doc_order = np.lexsort((chunks, versions, doc_ids))
    doc_offsets = run_offsets(
        doc_ids[doc_order], versions[doc_order], chunks[doc_order]
    )
    doc_ranks = np.empty(len(doc_order), np.int64)
    doc_ranks[doc_order] = offsets_to_parent_indices(doc_offsets)

    body_codes = (
        whole(passages["body"]).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    row_indices = offsets_to_parent_indices(offsets)
    order = np.lexsort(
        (starts, (body_codes * len(doc_offsets) + doc_ranks)[row_indices])
    )
    row_indices = row_indices[order]
    starts = starts[order]
    body_offsets = run_offsets(body_codes[row_indices])
    first_indices = np.repeat(body_offsets[:-1], np.diff(body_offsets))
    is_duplicate = doc_ids[row_indices] != doc_ids[row_indices[first_indices]]
    if within_document:
        is_duplicate |= (
            versions[row_indices] != versions[row_indices[first_indices]]
        ) | (starts != starts[first_indices])

    is_original = ~is_duplicate & is_run_start(
        body_codes[row_indices], doc_ranks[row_indices], starts
    )
    original_rows = row_indices[is_original]
    duplicate_rows = row_indices[is_duplicate]
    list_offsets = run_offsets(body_codes[original_rows], doc_ranks[original_rows])
    originals = passages.take(original_rows[list_offsets[:-1]])
    originals = _replace_columns(
        originals, starts=list_array(list_offsets, starts[is_original])
    )
    spans = Spans(
        *merge_spans(
            doc_ranks[duplicate_rows],
            starts[is_duplicate],
            starts[is_duplicate] + lengths[duplicate_rows],
        )
    )
    duplicates = _replace_columns(
        passages.take(doc_order[doc_offsets[spans.owners]]),
        starts=list_array(np.arange(len(spans.starts) + 1), spans.starts),
        length=spans.ends - spans.starts,
        body=pa.nulls(len(spans.starts), pa.binary()),
    )
    return pa.concat_tables(
        [rows.filter(rows["body"].is_null()), originals, duplicates]
    )


def _build_passages(
    documents: pa.Table, units: Units, runs: _Stretches, rule: RepeatRule
) -> pa.Table:
    text_indices = _positions_to_text_indices(units, runs.starts)
    offsets = (runs.starts - units.offsets[text_indices]).astype(np.int32)
    is_passage_start = is_run_start(
        runs.labels, text_indices, offsets // (WINDOWS_PER_SECTION * rule.window)
    )
    is_passage_start[1:] |= runs.starts[1:] != runs.ends[:-1]
    first_indices = np.flatnonzero(is_passage_start)
    starts = runs.starts[first_indices]
    ends = np.maximum.reduceat(runs.ends, first_indices) + rule.window - 1
    passages = {
        "route": runs.labels[first_indices],
        **{
            key: documents[key].to_numpy()[text_indices[first_indices]]
            for key in _DOCUMENT_KEY
        },
        "starts": list_array(np.arange(len(first_indices) + 1), offsets[first_indices]),
        "length": (ends - starts).astype(np.int32),
        "body": slice_bytes(units.data, *units.locate(starts, ends)),
    }
    return _deduplicate_passages(pa.table(passages), rule.within_document)


def _extract_passages(
    documents: pa.Table, anchor_routes: pa.Table, rule: RepeatRule, n_buckets: int
) -> pa.Table:
    """Step 3: extract a chunk's maximal runs of windows that share a route, with their text.

    In very common text every window is a passage, so each batch is deduplicated as it is built.
    """
    documents = _drop_null_documents(documents)
    units = rule.read(documents["text"])
    batches = _routed_windows(units, rule.window, n_buckets, anchor_routes)
    first, *rest = (_build_passages(documents, units, runs, rule) for runs in batches)
    return (
        _deduplicate_passages(pa.concat_tables([first, *rest]), rule.within_document)
        if rest
        else first
    )


def _to_document_spans(passages: pa.Table, spans: Spans) -> pa.Table:
    """Convert passage-relative spans to document-relative spans, one per passage occurrence."""
    starts, offsets = flatten_lists(passages["starts"].take(spans.owners))
    span_indices = offsets_to_parent_indices(offsets)
    doc_spans = passages.select(_DOCUMENT_KEY).take(spans.owners[span_indices])
    for name, bounds in (("start", spans.starts), ("end", spans.ends)):
        doc_spans = doc_spans.append_column(
            name, pa.array(starts + bounds[span_indices], pa.int32())
        )
    return doc_spans


def _find_block_repeats(block: pa.Table, rule: RepeatRule) -> pa.Table:
    duplicates = block.filter(block["body"].is_null())
    passages = block.drop_null()
    lengths = duplicates["length"].to_numpy()
    repeats = [
        _to_document_spans(
            duplicates,
            Spans(np.arange(len(duplicates)), np.zeros_like(lengths), lengths),
        )
    ]
    if len(passages):
        spans = Spans(*merge_spans(*rule.match(passages, rule.window)))
        repeats.append(_to_document_spans(passages, spans))
    return pa.concat_tables(repeats).combine_chunks()


def _match_blocks(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[pa.RecordBatch]:
    """Step 4: find the repeats among passages, which must be sorted by route."""
    deduplicated = (
        _deduplicate_passages(pa.table(batch), rule.within_document).sort_by("route")
        for batch in batches
    )
    for block in rebatch_by_group(
        deduplicated,
        ["route"],
        lambda table: text_sizes(table["body"]),
        rule.block_bytes,
    ):
        yield from _find_block_repeats(block, rule).to_batches()


def _trim_chunk(documents: pa.Table, repeats: pa.Table, rule: RepeatRule) -> pa.Table:
    """Step 5: merge the repeated spans of each document in a chunk and apply ``rule.trim``."""
    keys = documents.select(_DOCUMENT_KEY).append_column(
        "row", pa.array(np.arange(len(documents)))
    )
    indexed_repeats = repeats.join(
        keys, _DOCUMENT_KEY, join_type="inner", use_threads=False
    )
    spans = Spans(
        *merge_spans(*columns_to_numpy(indexed_repeats, "row", "start", "end"))
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            **{
                name: documents[name]
                for name in documents.schema.names
                if name.isdigit()
            },
            **rule.trim(documents["text"], spans),
        }
    )


def _assign_chunks(rows: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a hash-assigned ``chunk`` column, and the number of chunks."""
    partition_hash = F.xxhash64("doc_id", "version")
    sizes = rows.groupBy(partition_hash).agg(
        F.count("*").alias("rows"),
        F.max(F.zeroifnull(F.octet_length("text")) + 64).alias("size"),
    )
    total_bytes, max_duplicate_bytes = sizes.agg(
        F.zeroifnull(F.sum(F.col("rows") * F.col("size"))),
        F.zeroifnull(F.max((F.col("rows") - 1) * F.col("size"))),
    ).first()
    if max_duplicate_bytes > chunk_bytes:
        # Identical rows hash to one chunk. Use unique ids, materialised to stay stable on retries.
        rows = materialise(rows.withColumn("ticket", F.monotonically_increasing_id()))
        partition_hash = F.xxhash64("ticket")
    n_chunks = max(
        math.ceil(total_bytes / chunk_bytes), get_shuffle_partitions(rows.sparkSession)
    )
    chunked_rows = rows.withColumn(
        "chunk", F.pmod(partition_hash, F.lit(n_chunks)).cast("int")
    ).drop("ticket")
    return chunked_rows, n_chunks


def remove_repeats(
    documents: DataFrame, rule: RepeatRule, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return all ``documents`` with the rule's result columns, replacing any of the same name."""
    result_schema = StructType.fromDDL(rule.results)
    passthrough_columns = documents.drop("doc_id", *result_schema.names).columns
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[
            column_named(name).alias(str(index))
            for index, name in enumerate(passthrough_columns)
        ],
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"),
    )
    chunked_rows, n_chunks = _assign_chunks(rows, chunk_bytes)
    n_partitions = min(
        n_chunks, max(MOST_TASKS, get_shuffle_partitions(rows.sparkSession))
    )
    chunks = chunked_rows.repartitionById(n_partitions, "chunk")

    def cogroup_with_chunks(
        other: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        other = other.repartitionById(n_partitions, "chunk").groupBy("chunk")
        return chunks.groupBy("chunk").cogroup(other).applyInArrow(func, schema)

    routes = (
        chunks.groupBy("chunk")
        .applyInArrow(
            lambda chunk: _count_anchors(chunk, rule, n_chunks), _COUNTS_SCHEMA
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _route_anchors(bucket, rule.window), _ROUTES_SCHEMA
        )
    )
    fallback_route = F.xxhash64(*_DOCUMENT_KEY, "starts")
    repeats = (
        cogroup_with_chunks(
            routes,
            lambda chunk, chunk_routes: _extract_passages(
                chunk, chunk_routes, rule, n_chunks
            ),
            _PASSAGES_SCHEMA,
        )
        .withColumn(
            "route", F.when(F.isnull("body"), fallback_route).otherwise(F.col("route"))
        )
        .repartition(n_partitions, "route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_match_blocks, rule=rule), _SPANS_SCHEMA)
    )
    schema = StructType([*rows.drop("version", "text").schema, *result_schema])
    arrow_schema = to_arrow_schema(schema)
    trimmed = cogroup_with_chunks(
        repeats,
        lambda chunk, spans: _trim_chunk(chunk, spans, rule).cast(arrow_schema),
        schema,
    ).toDF("doc_id", *passthrough_columns, *result_schema.names)
    column_order = [name for name in documents.columns if name in trimmed.columns]
    return trimmed.select(
        *map(column_named, dict.fromkeys([*column_order, *trimmed.columns]))
    )


def remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint ranges of the texts' ``flatten_bytes`` buffer, preserving nulls."""
    data, offsets = flatten_bytes(texts)
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_bytes = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    trimmed = binary_array(data[keep_mask], offsets - removed_bytes)
    return pc.if_else(whole(texts.is_valid()), trimmed, None)
