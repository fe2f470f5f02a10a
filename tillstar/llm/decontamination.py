"""Benchmark decontamination: detect exact and edited copies of test items in training text.

Texts are normalised to lower-case words without punctuation. A *seed* starts at each word of an
item: the shortest n-gram whose words are rare enough in the corpus that it is unlikely to occur by
chance. Seeds act as join keys between passages and items, and each matched passage is scored by
Smith-Waterman alignment. Rarity is estimated from word frequencies rather than the n-gram's own
count, so a frequently leaked item keeps its seeds.

The benchmark is broadcast in size-bounded blocks. Each block requires two scans of the corpus, one
to count its words and one to align, and no corpus text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.alignment import GAP, MATCH, Sequences, align_pairs
from tillstar.llm.arrays import (
    HashIndex,
    chain,
    merge_spans,
    concat_ranges,
    run_offsets,
)
from tillstar.llm.batches import (
    broadcast,
    list_array,
    columns_to_numpy,
    portions,
    row_key,
    temp_column_name,
    struct_array,
    make_text_udf,
    text_sizes,
    whole,
    expand_struct,
)
from tillstar.llm.words import Words, extract_normalised_words
from tillstar.operators.frames import union_by_name
from tillstar.storage.scratch import materialise

MAX_SEED_LENGTH = 8
# Maximum passage words per item word: one match plus the gaps that cancel out its score.
MAX_SPAN_FACTOR = 1 - MATCH // GAP
HITS_PER_BATCH = 1 << 18
# Smoothing term added to the corpus size so that a tiny corpus doesn't make every word look common.
PRIOR_WORDS = 100_000
BENCHMARK_BLOCK_BYTES = 8 << 20

_LEAKS_SCHEMA = "array<struct<item_id: long, score: long, similarity: double, start: long, end: long>>"


@dataclass(frozen=True)
class LeakRule:
    """Score thresholds for classifying an alignment as a leak, in exactly matching words.

    Attributes:
        share: Required score as a fraction of the item's word count.
        fewest_words: Lower bound on the threshold. Shorter items must match in full.
        ample_words: Upper bound on the threshold.
        seed_chance: Maximum probability that a seed occurs by chance at a given position.
    """

    share: float = 0.4
    fewest_words: int = 8
    ample_words: int = 13
    seed_chance: float = 1e-9

    def least_scores(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment scores for items with the given word counts."""
        required_words = np.clip(
            self.share * lengths, self.fewest_words, self.ample_words
        )
        return MATCH * np.minimum(lengths, required_words)


def _iter_ngram_hashes(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    ngrams = hashes
    for length in range(2, MAX_SEED_LENGTH + 1):
        ngrams = chain(ngrams[:-1], hashes[length - 1 :])
        yield length, ngrams


class _Seeds:
    """Seeds of one length, with their items and the word counts ``before`` and ``after`` them.

    Both counts are measured from the start of the seed. Seeds repeated within an item are
    deduplicated, keeping the maximum extent in each direction.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        item_idx: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
    ):
        order = np.lexsort((item_idx, ngrams))
        run_starts = run_offsets(ngrams[order], item_idx[order])[:-1]
        self._index = HashIndex(ngrams[order][run_starts])
        self._items = item_idx[order][run_starts]
        self._before = MAX_SPAN_FACTOR * np.maximum.reduceat(before[order], run_starts)
        self._after = MAX_SPAN_FACTOR * np.maximum.reduceat(after[order], run_starts)

    def hits(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of seed hits: text index, item index and candidate span."""
        matches, first_seeds = self._index.find(ngrams)
        counts = (
            np.searchsorted(self._index.hashes, ngrams[matches], side="right")
            - first_seeds
        )
        for lo, hi in portions(counts, HITS_PER_BATCH):
            positions = np.repeat(matches[lo:hi], counts[lo:hi])
            seeds = concat_ranges(first_seeds[lo:hi], counts[lo:hi])
            text_idx = np.searchsorted(offsets, positions, side="right") - 1
            starts = np.maximum(positions - self._before[seeds], offsets[text_idx])
            ends = np.minimum(positions + self._after[seeds], offsets[text_idx + 1])
            yield text_idx, self._items[seeds], starts, ends


class _SeedIndex:
    """A seed index over a block of benchmark items, built from their words' corpus frequencies."""

    def __init__(
        self, ids: pa.Array, words: Words, frequencies: np.ndarray, rule: LeakRule
    ):
        self._ids = ids
        self._items = Sequences(words.hashes(), words.offsets[:-1], words.offsets[1:])
        self._least_scores = rule.least_scores(self._items.lengths())
        item_idx = words.owners()
        pending = np.arange(len(frequencies))
        before = pending - self._items.starts[item_idx]
        after = self._items.ends[item_idx] - pending
        surprisal = np.cumulative_sum(-np.log(frequencies), include_initial=True)
        self._seeds = {}
        for length, ngrams in _iter_ngram_hashes(self._items.words):
            pending = pending[after[pending] >= length]
            is_rare = surprisal[pending + length] - surprisal[pending] >= -np.log(
                rule.seed_chance
            )
            is_rare |= length == MAX_SEED_LENGTH
            starts = pending[is_rare]
            pending = pending[~is_rare]
            self._seeds[length] = _Seeds(
                ngrams[starts], item_idx[starts], before[starts], after[starts]
            )

    def _passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, Sequences]:
        """Return text indices, item indices and the merged passages around their shared seeds."""
        hashes = words.hashes()
        spans = [np.zeros((3, 0), np.int64)]
        for length, ngrams in _iter_ngram_hashes(hashes):
            for text_idx, item_idx, starts, ends in self._seeds[length].hits(
                ngrams, words.offsets
            ):
                spans.append(
                    merge_spans(text_idx * len(self._ids) + item_idx, starts, ends)
                )
        pair_keys, starts, ends = merge_spans(*np.hstack(spans))
        return *np.divmod(pair_keys, max(len(self._ids), 1)), Sequences(
            hashes, starts, ends
        )

    def alignments(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, with the word range that each leak covers."""
        words = extract_normalised_words(texts)
        text_idx, item_idx, passages = self._passages(words)
        scores, end_offsets = align_pairs(self._items.take(item_idx), passages)
        is_leak = scores >= self._least_scores[item_idx]
        text_idx = text_idx[is_leak]
        item_idx = item_idx[is_leak]
        scores = scores[is_leak]
        leaked_items = self._items.take(item_idx)
        matched_passages = passages._replace(ends=passages.starts + end_offsets).take(
            is_leak
        )
        _, lengths = align_pairs(leaked_items.backwards(), matched_passages.backwards())
        ends = matched_passages.ends - words.offsets[text_idx]
        leaks = struct_array(
            item_id=self._ids.take(item_idx),
            score=scores,
            similarity=scores / (MATCH * leaked_items.lengths()),
            start=ends - lengths,
            end=ends,
        )
        return list_array(np.searchsorted(text_idx, np.arange(len(texts) + 1)), leaks)


def _compute_word_frequencies(documents: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the smoothed relative frequency in the corpus of each word in ``hashes``."""
    vocabulary, vocabulary_idx = np.unique(hashes, return_inverse=True)
    broadcast_index = broadcast(documents.sparkSession, HashIndex(vocabulary))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_index.value.hashes) + 1, np.int64)
        for batch in batches:
            for lo, hi in portions(text_sizes(batch[0])):
                word_hashes = extract_normalised_words(batch[0][lo:hi]).hashes()
                np.add.at(counts, broadcast_index.value.find(word_hashes)[1], 1)
                counts[-1] += len(word_hashes)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    df = documents.select(F.make_valid_utf8("text").alias("text"))
    df = df.mapInArrow(count_words, "word long, count long")
    totals = df.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        *columns_to_numpy(totals, "word", "count"), minlength=len(vocabulary) + 1
    )
    return (counts[vocabulary_idx] + 1) / (counts[-1] + PRIOR_WORDS)


def _find_block_leaks(
    documents: DataFrame, items: pa.Table, rule: LeakRule
) -> DataFrame:
    words = extract_normalised_words(items["text"])
    frequencies = _compute_word_frequencies(documents, words.hashes())
    index = _SeedIndex(whole(items["item_id"]), words, frequencies, rule)
    broadcast_index = broadcast(documents.sparkSession, index)
    align = make_text_udf(
        lambda texts: broadcast_index.value.alignments(texts), _LEAKS_SCHEMA
    )
    aligned = documents.select(
        "doc_id", row_key().alias("row_key"), align("text").alias("leaks")
    )
    return materialise(aligned.select("doc_id", "row_key", F.inline("leaks")))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find every passage in ``documents`` that aligns closely with a ``benchmark`` item.

    Null and empty texts never match. Neither do single-word items, or items with fewer than eight
    words that are all common. Duplicate items count once; duplicate documents yield duplicate rows.

    Returns:
        The document's ``doc_id`` and ``row_key``, the ``item_id``, the alignment ``score``, the
        ``similarity`` (score relative to a verbatim copy), and ``start`` and ``end`` word offsets.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.make_valid_utf8("text").alias("text"),
    ).distinct()
    (num_bytes,) = items.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + 8))
    ).first()
    num_blocks = max(1, math.ceil(num_bytes / block_bytes))
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return union_by_name(
        _find_block_leaks(
            documents, items.filter(block_col == block_id).toArrow(), rule
        )
        for block_id in range(num_blocks)
    )


def flag_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Annotate every row of ``documents`` with the ``find_leaks`` results for its text.

    Adds a ``contaminated`` flag, the passage count ``n_leaks``, and the ``item_id`` and
    ``similarity`` of the best match, breaking ties by smallest ID. Clean rows get a null item and a
    similarity of 0. Existing columns with these names are replaced.
    """
    join_key = temp_column_name()
    summary_col = temp_column_name()
    best_id = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    summary = F.struct(
        F.count("*").alias("n_leaks"),
        best_id.alias("item_id"),
        F.max("similarity").alias("best"),
    )
    row_summaries = (
        leaks.distinct()
        .groupBy(F.col("row_key").alias(join_key))
        .agg(summary.alias(summary_col))
    )
    annotations = F.struct(
        F.isnotnull(summary_col).alias("contaminated"),
        F.zeroifnull(F.col(summary_col)["n_leaks"]).alias("n_leaks"),
        F.col(summary_col)["item_id"].alias("item_id"),
        F.zeroifnull(F.col(summary_col)["best"]).alias("similarity"),
    )
    joined = documents.withColumn(join_key, row_key()).join(
        row_summaries, join_key, "left"
    )
    return expand_struct(joined, annotations).drop(join_key, summary_col)


def drop_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` in which ``find_leaks`` detected a leak."""
    join_key = temp_column_name()
    leak_keys = leaks.select(F.col("row_key").alias(join_key)).distinct()
    return (
        documents.withColumn(join_key, row_key())
        .join(leak_keys, join_key, "left_anti")
        .drop(join_key)
    )
