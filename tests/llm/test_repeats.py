"""Tests for substring and suffix-array deduplication against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import as_dict
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tillstar.llm import passages
from tillstar.llm.arrays import suffix_array
from tillstar.llm.burrows_wheeler import (
    merge_transforms,
    remove_repeated_bytes,
    trim_repeated_bytes,
)
from tillstar.llm.lempel_ziv import ReferenceBlock, remove_repeated_words
from tillstar.llm.words import WORD_PATTERN

OPERATORS = [trim_repeated_bytes, remove_repeated_words]


def brute_force_removed_units(
    rows, tokenize, window, within_document
) -> dict[int, list[int]]:
    seen_ngrams, removed = set(), {}
    for doc_id, text in sorted(rows):
        units = tokenize(text or "")
        covered = set()
        doc_ngrams = set()
        for start in range(len(units) - window + 1):
            ngram = tuple(units[start : start + window])
            if ngram in seen_ngrams or (within_document and ngram in doc_ngrams):
                covered.update(range(start, start + window))
            doc_ngrams.add(ngram)
        seen_ngrams |= doc_ngrams
        removed[doc_id] = sorted(covered)
    return removed


def expand_spans(spans) -> list[int]:
    assert all(left.end < right.start for left, right in zip(spans, spans[1:]))
    return [pos for span in spans for pos in range(span.start, span.end)]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_overlapping_corpus(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    base = random_words(rng, 900)
    boilerplate = random_words(rng, 30)
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "a" * 9000,
        "a" * 60,
        "ab " * 3000,
        "b ab " * 30,
        "é" * 80,
    ]
    texts += [" ".join(base)] * 3 + ["\n".join(base), " ".join(base[:50])]
    texts += [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 60))) for _ in range(12)
    ]
    texts += [
        " ".join([*random_words(rng, 20), *boilerplate, *random_words(rng, 9)])
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("01", k=rng.randint(15, 400))) for _ in range(25)]
    texts += [
        " ".join(base[start : start + rng.randint(6, 24)])
        for start in range(0, 800, 31)
    ]
    texts += [
        "\r\n".join([" ".join(random_words(rng, 25))] * 4),
        " ".join(random_words(rng, 30_000)),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def assert_bytes_match_brute_force(spark, rows, window, **options):
    result_rows = remove_repeated_bytes(
        make_documents_df(spark, rows), window, **options
    ).collect()
    expected = brute_force_removed_units(rows, str.encode, window, False)
    texts = dict(rows)
    assert {row.doc_id: expand_spans(row.spans) for row in result_rows} == expected
    for row in result_rows:
        data, removed = (texts[row.doc_id] or "").encode(), set(expected[row.doc_id])
        assert row.n_bytes == len(data)
        assert (row.kept_bytes or b"") == bytes(
            b for pos, b in enumerate(data) if pos not in removed
        )


def assert_words_match_brute_force(spark, rows, window, **options):
    result_rows = remove_repeated_words(
        make_documents_df(spark, rows), window, **options
    ).collect()
    expected = brute_force_removed_units(rows, words_of, window, True)
    texts = dict(rows)
    assert {row.doc_id: expand_spans(row.spans) for row in result_rows} == expected
    for row in result_rows:
        words, removed = words_of(texts[row.doc_id]), set(expected[row.doc_id])
        assert row.n_words == len(words)
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize("window", [50, 7])
def test_removed_bytes_match_brute_force(spark, window):
    assert_bytes_match_brute_force(spark, make_overlapping_corpus(window), window)


@pytest.mark.parametrize("window", [20, 3])
def test_removed_words_match_brute_force(spark, window):
    assert_words_match_brute_force(spark, make_overlapping_corpus(window), window)


def test_finds_all_duplicates_when_skewed_anchors_are_redistributed(spark, monkeypatch):
    monkeypatch.setattr(passages, "MOST_TASKS", 1)
    monkeypatch.setattr(passages, "FREQUENT_ANCHOR", 4)
    monkeypatch.setattr(passages, "PASSAGES_PER_ROUTE", 10)
    assert_bytes_match_brute_force(
        spark, make_overlapping_corpus(1), 50, chunk_bytes=30_000
    )
    assert_words_match_brute_force(
        spark, make_overlapping_corpus(2), 20, chunk_bytes=30_000
    )


def test_finds_all_duplicates_with_small_passage_batches(spark, monkeypatch):
    monkeypatch.setattr(passages, "PASSAGES_AT_A_TIME", 97)
    assert_bytes_match_brute_force(spark, make_overlapping_corpus(3), 50)
    assert_words_match_brute_force(spark, make_overlapping_corpus(4), 20)


@pytest.mark.parametrize("depth", [1, 6, 9])
def test_merged_bwt_order_and_lcp_match_global_sort(depth):
    rng = np.random.default_rng(depth)
    texts = [np.append(rng.integers(1, 3, size), 0) for size in (200, 1, 77)]
    transforms, prefixes = [], []
    for text in texts:
        suffixes = suffix_array(text + 1)
        assert list(suffixes) == sorted(
            range(len(text)), key=lambda start: list(text[start:])
        )
        transforms.append(text[suffixes - 1].astype(np.uint8))
        prefixes += [
            text.take(range(start, start + depth), mode="wrap").tolist()
            for start in suffixes
        ]

    merged = merge_transforms(transforms, depth)
    ordered = np.array(prefixes)[merged.interleave]
    assert ordered.tolist() == sorted(prefixes)
    lcp = np.cumprod(ordered[1:] == ordered[:-1], axis=1).sum(axis=1)
    assert set(lcp - merged.common[1:]) <= {0, 1}
    assert np.array_equal(lcp == depth, merged.common[1:] == depth)


def test_parse_greedily_selects_longest_previous_match():
    symbols = np.array([ord(char) for char in "abcd#cdef$abcdef%"])
    block = ReferenceBlock(symbols, np.arange(len(symbols)))
    starts, ends = block.parse(np.array([10]), np.array([16]))
    assert list(zip(starts, ends)) == [(10, 14), (14, 16)]


def test_finds_duplicate_spanning_lz_phrase_boundary(spark):
    rows = [(1, "a b c d e"), (2, "c d e f"), (3, "a b c d e f g")]
    result_df = remove_repeated_words(make_documents_df(spark, rows), window=4)
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        **dict(rows),
        3: "g",
    }


def test_trim_keeps_partially_duplicated_multibyte_characters(spark):
    documents_df = make_documents_df(spark, [(1, "ũ shared é"), (2, "é shared è")])
    assert as_dict(trim_repeated_bytes(documents_df, 5), "doc_id", "text")[2] == "éè"
    assert (
        as_dict(remove_repeated_bytes(documents_df, 5), "doc_id", "kept_bytes")[2]
        == b"\xc3\xa8"
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, operator):
    text, other_text = (
        " ".join(random_words(random.Random(seed), 40)) for seed in (1, 2)
    )
    rows = [
        (None, text),
        (None, None),
        (4, None),
        *[(5, text)] * 40,
        (6, text),
        (6, other_text),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {
            "seen": F.timestamp_seconds(F.lit(7)),
            "tags": F.create_map(F.lit("a"), F.array(F.lit(1))),
        }
    )
    result_df = operator(documents_df, chunk_bytes=4000)
    assert result_df.columns[: len(documents_df.columns)] == documents_df.columns

    passthrough_df = documents_df.drop("doc_id", "text", "spans")
    result_rows = result_df.collect()
    input_row = passthrough_df.first()
    assert all(
        row[name] == input_row[name]
        for row in result_rows
        for name in passthrough_df.columns
    )
    expected = [*rows[:-2], (6, ""), (6, other_text)]
    assert sorted([(row.doc_id, row.text) for row in result_rows], key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_large_texts_are_fully_trimmed_with_shuffle_reuse(spark, tmp_path, operator):
    text = " ".join(random_words(random.Random(3), 300_000))
    make_documents_df(spark, [(1, text), (2, f"new {text}")]).write.parquet(
        str(tmp_path / "texts")
    )
    result_df = operator(spark.read.parquet(str(tmp_path / "texts"))).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == {1: text, 2: "new "}
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
