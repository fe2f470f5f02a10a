"""Tests for benchmark decontamination against brute-force alignment of all document-item pairs."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import as_dict, assert_same_rows
from tests.llm.corpora import (
    COMMON_WORDS,
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tillstar.llm.alignment import Sequences, align_pairs, smith_waterman
from tillstar.llm.decontamination import (
    LeakRule,
    _SeedIndex,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tillstar.llm.words import extract_normalised_words
from tillstar.operators.frames import create_literal_df


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def reference_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(0, 4, rng.integers(0, 25)) for _ in range(2))
        assert smith_waterman(item, passage)[0] == reference_alignment_score(
            item, passage
        )


def test_batched_alignment_matches_per_pair_alignment_for_mixed_lengths():
    rng = np.random.default_rng(1)
    words = rng.integers(2, 6, 300).astype(np.uint64)
    starts = rng.integers(0, 150, (2, 600))
    ends = starts + rng.integers(0, [[30], [150]], starts.shape)
    expected = [
        smith_waterman(words[a:c], words[b:d]) for a, b, c, d in zip(*starts, *ends)
    ]
    batched = align_pairs(*map(Sequences, [words, words], starts, ends))
    assert list(zip(*batched)) == expected


@pytest.mark.parametrize(("items", "item_words"), [(1, 200), (100, 8)])
def test_memory_is_bounded_when_seed_repeats_in_document_and_benchmark(
    items, item_words
):
    words = extract_normalised_words(pa.array(["na " * item_words] * items))
    index = _SeedIndex(
        pa.array(range(items)), words, np.full(len(words.starts), 1e-4), LeakRule()
    )
    tracemalloc.start()
    try:
        (leaks,) = index.alignments(pa.array(["na " * 100_000])).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [leak["similarity"] for leak in leaks] == [1.0] * items
    assert peak_bytes < 100 << 20


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_seeded_search_finds_same_leaks_as_full_alignment(spark, block_bytes):
    rng = random.Random(1)
    items = [random_words(rng, length) for length in (15, 20, 30, 45, 60, 60)]
    texts = [random_words(rng, 80) for _ in range(20)]
    for item in items:
        variants = [
            apply_random_edits(rng, item, len(item) * percent // 100)
            for percent in (0, 10, 20, 35)
        ]
        for passage in (*variants, item[:6], item[1:15]):
            texts.append([*random_words(rng, 30), *passage, *random_words(rng, 9)])
    expected_scores = {
        (doc_id, item_id): score
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text))
        >= LeakRule().least_scores(len(item))
    }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    assert {
        (leak.doc_id, leak.item_id): leak.score for leak in leaks
    } == expected_scores
    assert len(expected_scores) == 5 * len(items)


def test_finds_item_in_skewed_corpus_and_at_end_of_long_document(spark):
    rng = random.Random(2)
    item = random_words(rng, 25)
    reformatted = "“" + ",\n".join(item).upper() + "”"
    texts = [
        reformatted if doc_id % 3 == 0 else " ".join(random_words(rng, 25))
        for doc_id in range(3000)
    ]
    texts.append(" ".join([*random_words(rng, 200_000), *item]))
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item))])
    leaks_df = find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df)
    expected = [(doc_id, 1.0, 0, 25) for doc_id in range(0, 3000, 3)]
    expected.append((3000, 1.0, 200_000, 200_025))
    assert_same_rows(leaks_df.select("doc_id", "similarity", "start", "end"), expected)


def test_short_items_match_only_if_their_words_are_rare(spark):
    filler = " ".join(random.Random(3).choices(COMMON_WORDS, k=20_000))
    docs_df = make_documents_df(
        spark, [(1, f"{filler} it is on"), (2, "a quokka juggles kumquats")]
    )
    benchmark_df = make_benchmark_df(
        spark, enumerate(["quokka", "It is on.", "Quokka juggles kumquats?"])
    )
    assert as_dict(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == {2: 2}


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    item, clean_text = (
        " ".join(random_words(random.Random(seed), 30)) for seed in (4, 5)
    )
    contaminated_rows = [(None, item), (1, item), (1, item)]
    clean_rows = [(1, clean_text), (None, None), (2, "")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + clean_rows)
    )
    benchmark_df = make_benchmark_df(
        spark, [(9, item), (8, item), (8, item), (3, None), (None, "")]
    )
    leaks_df = find_leaks(docs_df, with_conflicting_columns(benchmark_df))

    flagged_df = flag_leaks(docs_df, leaks_df)
    expected = [(*row, True, 2, 8) for row in contaminated_rows] + [
        (*row, False, 0, None) for row in clean_rows
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "text", "contaminated", "n_leaks", "item_id"),
        expected,
    )
    clean_df = with_conflicting_columns(make_documents_df(spark, clean_rows))
    assert_same_rows(drop_leaks(docs_df, leaks_df), clean_df)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "rare words")]), ([(1, "a text")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        ).collect()
        == []
    )
