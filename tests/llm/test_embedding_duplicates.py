"""Tests for embedding near-deduplication against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import reference_components, with_conflicting_columns
from tillstar.llm.batches import flatten_lists, flatten_bytes
from tillstar.llm.embedding_duplicates import SignTables, embedding_duplicate_groups
from tillstar.operators.frames import create_literal_df


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<float>")


def brute_force_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in components
    ]


@pytest.mark.parametrize("block_vectors", [512, 16])
def test_link_counts_and_groups_match_brute_force_with_dense_clusters(
    shuffling_spark, block_vectors
):
    rng = np.random.default_rng(0)

    def make_cluster(size, std):
        return rng.standard_normal(32) + std * rng.standard_normal((size, 32))

    random_walk = rng.standard_normal(32) + np.cumsum(
        0.25 * rng.standard_normal((40, 32)), axis=0
    )
    parts = [
        make_cluster(200, 0.05),
        make_cluster(60, 0.22),
        make_cluster(30, 0.0),
        random_walk,
        5 * random_walk[:9],
        make_cluster(300, 9),
    ]
    vectors = np.vstack(parts).astype(np.float32)
    vectors = rng.permutation(np.vstack([vectors, vectors[::7]]))
    embeddings_df = make_embeddings_df(shuffling_spark, enumerate(vectors.tolist()))
    groups_df = embedding_duplicate_groups(
        embeddings_df, recall=1 - 1e-6, block_vectors=block_vectors
    )
    assert_same_rows(groups_df, brute_force_groups(vectors))


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9001] * 1000 + [0.8999] * 200:
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    groups_df = embedding_duplicate_groups(
        make_embeddings_df(spark, enumerate(np.array(vectors).tolist()))
    )
    matched_ids = [row.vec_id for row in groups_df.filter("n_links > 0").collect()]
    assert len(matched_ids) >= 0.99 * 2000
    assert max(matched_ids) < 2000


@pytest.mark.parametrize("vectors", [0, 10**5, 10**10])
def test_lsh_sizing_meets_target_recall_at_any_scale(vectors):
    lsh = SignTables.sized_for(vectors, threshold=0.9, recall=0.999, seed=0)
    assert (1 - 0.85643**lsh.bits) ** lsh.tables < 0.00101
    assert vectors / 2**lsh.bits < 256


@pytest.mark.parametrize("vectors", [10**5, 10**10])
def test_measured_recall_at_threshold_matches_target(vectors):
    lsh = SignTables.sized_for(vectors, threshold=0.9, recall=0.99, seed=0)
    n_pairs = 4000
    bases = np.linalg.qr(np.random.default_rng(2).standard_normal((n_pairs, 64, 2)))[0]
    pair_vectors = bases @ [1, 0], bases @ [0.9, math.sqrt(1 - 0.9**2)]
    left_sketches, right_sketches = (
        lsh.sketches(pa.array(list(side))) for side in pair_vectors
    )
    differing_bits = np.bitwise_count(
        flatten_bytes(left_sketches)[0] ^ flatten_bytes(right_sketches)[0]
    ).reshape(n_pairs, -1)
    same_bucket = (
        flatten_lists(lsh.buckets(left_sketches))[0]
        == flatten_lists(lsh.buckets(right_sketches))[0]
    )
    within_hamming_limit = differing_bits.sum(axis=1) <= lsh.most_differing
    assert (
        np.mean(within_hamming_limit & same_bucket.reshape(n_pairs, -1).any(axis=1))
        > 0.983
    )


def test_signed_zeros_are_equal(spark):
    groups_df = embedding_duplicate_groups(
        make_embeddings_df(spark, [(1, [1, 0.0]), (2, [1, -0.0])])
    )
    assert_same_rows(groups_df, [(1, 1, 1, True), (2, 1, 1, False)])


def test_handles_edge_case_vectors_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [*enumerate(invalid_vectors * 2), (None, [1, 1]), (20, [1, 1]), (20, [1, 1])]
    rows += [(21, [3e38, 3e38]), (22, [1, 1, 0]), (23, [-1, -1])]
    groups_df = embedding_duplicate_groups(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None, 22, 23]]
    assert_same_rows(
        groups_df,
        [*singletons, (20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)],
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_duplicate_groups(make_embeddings_df(spark, [])).collect() == []
