"""Tests for MinHash deduplication against an all-pairs reference, and for sketch accuracy."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    reference_components,
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tillstar.llm import near_duplicates
from tillstar.llm.arrays import mix64, lengths_to_offsets
from tillstar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillstar.llm.sketches import EMPTY_BIN, compute_similarity_sketches
from tillstar.llm.tiles import TILE_KEY_COLUMNS, replicate_to_tiles
from tillstar.llm.words import WORD_PATTERN
from tillstar.operators.frames import create_literal_df

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, (text or "").translate(LOWER_CASE))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    components = reference_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in components.items()
    ]


def make_corpus_with_duplicates():
    rng = random.Random(0)
    base, mutated, long_doc = (
        random_words(rng, 120),
        random_words(rng, 150),
        random_words(rng, 60_000),
    )
    texts = [None, "", " \n", " ", "one", "ONE", "one two", "one\ttwo ", "É", "é"]
    texts += ["a a a", "a " * 99, *[" ".join(base)] * 20, " ".join(base).upper()]
    texts += [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 7))) for _ in range(150)
    ]
    texts += [
        " ".join(mutated := apply_random_edits(rng, mutated, 2)) for _ in range(25)
    ]
    texts += [" ".join(random_words(rng, rng.randint(3, 200))) for _ in range(40)]
    texts += [
        " ".join(words)
        for words in (
            long_doc,
            apply_random_edits(rng, long_doc, 300),
            long_doc[:30_000],
        )
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("width", "block_bytes"), [(5, 1 << 20), (4, 40_000)])
def test_groups_match_brute_force_including_tiled_buckets(
    shuffling_spark, width, block_bytes
):
    rows = make_corpus_with_duplicates()
    documents_df = make_documents_df(shuffling_spark, rows)
    groups_df = near_duplicate_groups(
        documents_df, SimilarityConfig(width), block_bytes
    )
    assert_same_rows(groups_df, brute_force_groups(rows, width))


def make_templated_pages(unique_word_counts):
    """Build pages that share 96 five-word shingles, plus one distinct shingle per unique word."""
    rng = random.Random(3)
    template = random_words(rng, 100)
    return [
        (page_id, " ".join([*template, *(f"{page_id}-{i}" for i in range(n_words))]))
        for page_id, n_words in enumerate(unique_word_counts)
    ]


def test_pruning_large_buckets_keeps_matches_at_both_bounds(shuffling_spark):
    for unique_word_counts in (
        [0, *[24, 25, 30] * 60],
        [12, 12, 12, *[13, 14, 30] * 60],
    ):
        rows = make_templated_pages(unique_word_counts)
        rows += [(1000 + page_id, f"{text} again") for page_id, text in rows[-20:]]
        groups_df = near_duplicate_groups(
            make_documents_df(shuffling_spark, rows), block_bytes=8000
        )
        assert_same_rows(groups_df, brute_force_groups(rows, 5))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_compare_tiles = near_duplicates.compare_tiles

    def spy_compare_tiles(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_compare_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_tiles", spy_compare_tiles)
    rows = make_templated_pages([15, 30] * 1500)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), block_bytes=40_000
    )
    assert groups_df.filter("kept").count() == len(rows)
    slice_row_count, tile_row_count = row_counts
    assert tile_row_count < slice_row_count < SimilarityConfig().bands * len(rows)


def test_eighty_percent_jaccard_threshold_is_inclusive(spark):
    spans = {1: (0, 103), 2: (0, 83), 3: (200, 303), 4: (200, 282)}
    rows = [
        (doc_id, " ".join(map(str, range(*span)))) for doc_id, span in spans.items()
    ]
    expected = [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 100, 3, True),
        (4, 79, 4, True),
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows), SimilarityConfig(4)),
        expected,
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_are_dense_unbiased_and_within_independent_minhash_variance(size):
    n_pairs, n_bins = 200, 128
    starts = np.arange(n_pairs)[:, None] * 10_000 + [0, size // 3]
    elements = mix64(starts.reshape(-1, 1) + np.arange(size)).ravel()
    sketches = compute_similarity_sketches(
        elements, lengths_to_offsets(np.full(2 * n_pairs, size)), n_bins
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / n_bins) ** 0.5


def test_cross_clique_pairs_are_compared_in_exactly_one_bounded_tile(spark):
    cliques = {
        item: 7 if item < 300 else 8 if item < 310 else None for item in range(340)
    }
    rows = [(1, item, clique, 1) for item, clique in cliques.items()]
    members_df = create_literal_df(
        spark, rows, "group long, item long, clique long, weight int"
    )
    compared_pairs = []
    for (_, low_block, high_block), tile in (
        replicate_to_tiles(members_df, 20).toPandas().groupby(TILE_KEY_COLUMNS)
    ):
        assert len(tile) < 70
        for (a, a_block), (b, b_block) in combinations(
            sorted(zip(tile["item"], tile["block"])), 2
        ):
            if low_block == high_block or a_block != b_block:
                compared_pairs.append((a, b))
    assert sorted(compared_pairs) == [
        (a, b) for a, b in combinations(cliques, 2) if b >= 300
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text, other_text = (
        " ".join(random_words(random.Random(seed), 60)) for seed in (1, 2)
    )
    rows = [
        (None, text),
        (1, None),
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, other_text),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    groups_df = near_duplicate_groups(documents_df).select(
        "doc_id", "component_id", "kept"
    )
    expected = [
        (None, None, True),
        (1, 1, True),
        *[(2, 2, True)] * 2,
        (3, 2, False),
        (4, 4, True),
    ]
    assert_same_rows(groups_df, expected)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df, documents_df.filter("doc_id IS DISTINCT FROM 3").distinct()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
