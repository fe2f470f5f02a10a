"""Embedding near-deduplication using random-hyperplane LSH (Charikar, STOC 2002).

A vector's *sketch* holds one sign bit per hyperplane in a shared pool, and each hash table buckets
the sketches by a subset of these bits. Only sketches are replicated to every table. Two sketches in
a bucket form a candidate pair if their Hamming distance is small and they don't collide in an
earlier table. Full vectors are then shuffled only to tiles where they have a candidate, and pairs
are verified by exact cosine similarity. Tiles return link counts and a spanning forest, never the
pairs themselves.

Large groups of duplicates take linear time. Identical vectors are deduplicated first. By the
triangle inequality, vectors within half the threshold angle of a hot bucket's centroid are all
linked to each other, so they form a clique whose links are counted without pairwise comparison.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    binary_array,
    list_array,
    columns_to_numpy,
    flatten_lists,
    flatten_bytes,
)
from tillstar.llm.tiles import compare_tiles, replicate_to_tiles, iter_tile_slices
from tillstar.operators.graph import connected_components, compute_component_labels
from tillstar.operators.skew import lookup
from tillstar.storage.scratch import materialise

BLOCK_VECTORS = 512
BUCKET_VECTORS = 128
TILES_PER_BATCH = 4
FEWEST_BITS, MOST_BITS = 8, 31
# Sampling from a pool this many times larger than one table keeps the tables nearly independent.
PLANES_PER_BIT = 24
# Fraction of the false-negative budget allocated to the Hamming distance prefilter.
PREFILTER_FRACTION = 0.1
VECTORS_PER_BATCH = 1024
# Caps the centroids collected and sent to every task. Remaining hot buckets are compared in tiles.
MAX_CENTROIDS = 256


@dataclass(frozen=True)
class SignTables:
    """LSH scheme of ``tables`` hash tables, each using ``bits`` of ``planes`` random hyperplanes.

    The sketches of a candidate pair have a Hamming distance of at most ``most_differing``.
    """

    tables: int
    bits: int
    planes: int
    most_differing: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "SignTables":
        """Choose parameters that keep bucket sizes stable and reach ``recall`` at the threshold.

        The Hamming distance of a pair at the threshold is binomially distributed. Conditional on
        that distance, the pair collides in each table independently.
        """
        bits = min(
            max((num_vectors // BUCKET_VECTORS).bit_length() - 1, FEWEST_BITS),
            MOST_BITS,
        )
        planes = 64 * math.ceil(bits * PLANES_PER_BIT / 64)
        flip_prob, distance_pmf = math.acos(threshold) / math.pi, np.ones(1)
        for _ in range(planes):
            distance_pmf = np.convolve(distance_pmf, [1 - flip_prob, flip_prob])
        tail_probs = np.cumsum(distance_pmf[::-1])[::-1]
        max_distance = int((tail_probs > PREFILTER_FRACTION * (1 - recall)).sum()) - 1
        collision_probs = np.zeros(planes + 1)
        for distance in range(max_distance + 1):
            collision_probs[distance] = math.comb(planes - distance, bits) / math.comb(
                planes, bits
            )

        def meets_recall(num_tables: int) -> bool:
            return distance_pmf @ (1 - collision_probs) ** num_tables <= 1 - recall

        num_tables = bisect_left(range(2**MOST_BITS), True, lo=1, key=meets_recall)
        return cls(num_tables, bits, planes, max_distance, seed)

    def chosen_planes(self) -> np.ndarray:
        """Return a boolean mask of the hyperplanes used by each table."""
        mask = np.tile(np.arange(self.planes) < self.bits, (self.tables, 1))
        return np.random.default_rng([self.seed, 1]).permuted(mask, axis=1)

    def sketches(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's sketch, packed as one sign bit per hyperplane."""
        packed = np.empty((len(vectors), self.planes // 8), np.uint8)
        for row_idx, unit_vectors in _batch_by_dimension(vectors):
            shape = unit_vectors.shape[1], self.planes
            signs = (
                unit_vectors @ np.random.default_rng(self.seed).standard_normal(shape)
                > 0
            )
            packed[row_idx] = np.packbits(signs, axis=1)
        return binary_array(
            packed.ravel(), np.arange(len(vectors) + 1) * packed.shape[1]
        )

    def buckets(self, sketches: pa.Array) -> pa.Array:
        """Compute each sketch's bucket ID in every table."""
        signs = np.unpackbits(flatten_bytes(sketches)[0]).reshape(
            len(sketches), self.planes
        )
        buckets = np.zeros((len(sketches), self.tables), np.int32)
        for plane_idx in (
            np.nonzero(self.chosen_planes())[1].reshape(self.tables, self.bits).T
        ):
            buckets = buckets << 1 | signs[:, plane_idx]
        return list_array(np.arange(len(sketches) + 1) * self.tables, buckets.ravel())


class _CandidateFilter:
    """Finds candidate pairs within tiles using only their sketches."""

    def __init__(self, lsh: SignTables) -> None:
        self._masks = np.packbits(lsh.chosen_planes(), axis=1).view(np.uint64)
        self._most_differing = lsh.most_differing

    def candidates(
        self, rows: pa.Table
    ) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """For each tile with candidates, yield its two slices and the pair indices within them."""
        sketches = (
            flatten_bytes(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1)
        )
        table_ids = (rows["group"].to_numpy() >> MOST_BITS) % len(self._masks)
        clique_ids = rows["clique"].fill_null(-1).to_numpy()
        clique_ids = np.where(clique_ids < 0, ~np.arange(len(rows)), clique_ids)
        for left, right in iter_tile_slices(rows):
            distances = np.zeros(
                (left.stop - left.start, right.stop - right.start), np.uint16
            )
            for left_signs, right_signs in zip(
                sketches[left].T, sketches[right].T.copy()
            ):
                distances += np.bitwise_count(left_signs[:, None] ^ right_signs)
            close_pairs = np.flatnonzero(distances <= self._most_differing)
            left_idx, right_idx = np.divmod(close_pairs, max(distances.shape[1], 1))
            needs_comparison = (
                clique_ids[left][left_idx] != clique_ids[right][right_idx]
            )
            needs_comparison &= left_idx + left.start < right_idx + right.start
            left_idx = left_idx[needs_comparison]
            right_idx = right_idx[needs_comparison]
            for mask in self._masks[: table_ids[left.start]]:
                if not len(left_idx):
                    break
                is_new = (
                    (sketches[left][left_idx] ^ sketches[right][right_idx]) & mask
                ).any(axis=1)
                left_idx = left_idx[is_new]
                right_idx = right_idx[is_new]
            if len(left_idx):
                yield left, right, left_idx, right_idx

    def suspects(self, rows: pa.Table) -> pa.Table:
        """Return the rows that belong to at least one candidate pair in their tile."""
        is_candidate = np.zeros(len(rows), bool)
        for left, right, left_idx, right_idx in self.candidates(rows):
            is_candidate[left][left_idx] = is_candidate[right][right_idx] = True
        return rows.filter(is_candidate)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _batch_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and unit vectors in bounded batches of a single dimension."""
    values, offsets = flatten_lists(vectors)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        matching_idx = np.flatnonzero(dims == dim)
        for idx in np.array_split(
            matching_idx, math.ceil(len(matching_idx) / VECTORS_PER_BATCH)
        ):
            yield idx, _l2_normalise(values[offsets[idx, None] + np.arange(dim)])


def _hot_bucket_centroids(
    sketched: DataFrame, bucket: Column, max_bucket_size: int
) -> pa.Array:
    """Return the mean directions of one table's hot buckets, largest bucket first."""
    rows = sketched.select(F.array("length", bucket).alias("bucket"), "vector")
    sort_order = [F.desc("count"), "bucket"]
    hot_buckets = (
        rows.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
    )
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("scale")
    centroids = (
        rows.join(
            F.broadcast(hot_buckets.orderBy(*sort_order).limit(MAX_CENTROIDS)), "bucket"
        )
        .select("bucket", "count", "vector", scale)
        .select("bucket", "count", "scale", F.posexplode("vector"))
        .groupBy("bucket", "count", "pos")
        .agg(F.avg(F.col("col") / F.col("scale")).alias("mean"))
        .groupBy("bucket", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    return (
        centroids.orderBy(*sort_order)
        .limit(MAX_CENTROIDS)
        .toArrow()["centre"]
        .combine_chunks()
    )


def _assign_cliques(
    vectors: pa.Array, centroids: pa.Array, threshold: float
) -> pa.Array:
    """Map each vector to the first centroid index within half the threshold angle, or to null."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    clique_ids = np.full(len(vectors), len(centroids))
    for row_idx, unit_vectors in _batch_by_dimension(vectors):
        for centroid_idx, unit_centroids in _batch_by_dimension(centroids):
            if unit_centroids.shape[1] == unit_vectors.shape[1]:
                matches = np.where(
                    unit_vectors @ unit_centroids.T > min_cosine,
                    centroid_idx,
                    len(centroids),
                )
                clique_ids[row_idx] = np.minimum(
                    clique_ids[row_idx], matches.min(axis=1)
                )
    return pa.array(clique_ids, mask=clique_ids == len(centroids))


def _link_tiles(rows: pa.Table, screen: _CandidateFilter, threshold: float) -> pa.Table:
    """Return each vector's count of new ``links`` in its tile and its component's ``target`` ID."""
    items, ids, copies = columns_to_numpy(rows, "item", "first_id", "copies")
    values, offsets = flatten_lists(rows["vector"])

    def get_unit_vectors(side: slice) -> np.ndarray:
        side_values = values[offsets[side.start] : offsets[side.stop]]
        return _l2_normalise(side_values.reshape(side.stop - side.start, -1))

    pairs = [np.zeros((2, 0), np.int64)]
    for left, right, left_idx, right_idx in screen.candidates(rows):
        is_linked = (get_unit_vectors(left) @ get_unit_vectors(right).T)[
            left_idx, right_idx
        ] >= threshold
        pairs.append(
            np.array([left_idx + left.start, right_idx + right.start])[:, is_linked]
        )

    edges = np.hstack(pairs)
    degrees = np.bincount(edges.ravel(), copies[edges[::-1]].ravel(), len(rows)).astype(
        np.int64
    )
    targets = ids[compute_component_labels(len(rows), *edges)]
    columns = {"item": items, "links": degrees, "source": ids, "target": targets}
    return pa.table(columns).filter(degrees > 0)


def _find_links(
    sketched: DataFrame, lsh: SignTables, threshold: float, block_size: int
) -> DataFrame:
    """Return partial ``links`` counts to sum by ``item``, each with a spanning forest edge."""
    buckets = F.arrow_udf(lsh.buckets, "array<int>")("sketch")
    centroids = _hot_bucket_centroids(sketched, buckets[0], block_size)

    @F.arrow_udf("long")
    def assign_cliques_udf(vectors: pa.Array) -> pa.Array:
        return _assign_cliques(vectors, centroids, threshold)

    sketches = sketched.withColumn("clique", assign_cliques_udf("vector"))
    sketches = materialise(sketches.drop("vector", "digest"))
    clique_members = sketches.filter(F.isnotnull("clique"))
    cliques = clique_members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("first_id").alias("target")
    )
    clique_links = clique_members.join(F.broadcast(cliques), "clique").select(
        "item", F.col("size") - F.col("copies"), "first_id", "target"
    )

    table_key = F.col("length").cast("long") * lsh.tables + F.col("pos")
    bucket_members = sketches.select("*", F.posexplode(buckets)).select(
        *("item", "clique", "sketch"),
        (F.shiftleft(table_key, MOST_BITS) + F.col("col")).alias("group"),
        F.lit(1).alias("weight"),
    )
    prefilter = _CandidateFilter(lsh)
    tiles = replicate_to_tiles(bucket_members, block_size)
    candidates = compare_tiles(
        tiles, prefilter.suspects, tiles.schema, TILES_PER_BATCH * block_size
    )
    verified_links = compare_tiles(
        candidates.join(
            sketched.select("item", "first_id", "copies", "vector"), "item"
        ),
        partial(_link_tiles, screen=prefilter, threshold=threshold),
        "item long, links long, source long, target long",
        TILES_PER_BATCH * block_size,
    )
    return materialise(verified_links.union(clique_links))


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group the ``embedding`` vectors linked by a cosine similarity of at least ``threshold``.

    A pair at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold or with different dimensions are never linked. Every row
    counts as a vector, including duplicates, and rows with the same ``vec_id`` share a group.
    Vectors that are null, empty or all zero, or have a null or non-finite component, have no links.
    Rows with a null ID have no links and a null group. Other columns are ignored, and empty input
    produces no groups.

    Returns:
        One row per input row, with its ``vec_id``, direct link count ``n_links``, the smallest ID
        in its group as ``component_id``, and ``kept``, which is true when that ID is the row's own.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    is_valid = (
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    lsh = SignTables.sized_for(rows.count(), threshold, recall, seed)
    # Join rows to their deduplicated vector on a 128-bit digest to avoid reshuffling the vectors.
    rows = rows.withColumn(
        "digest", F.array(*[F.xxhash64(F.lit(n), "vector") for n in (0, 1)])
    )
    sketched = materialise(
        rows.dropna()
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("length", F.size("vector"))
        .withColumn("sketch", F.arrow_udf(lsh.sketches, "binary")("vector"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    unique_items = sketched.select("digest", "item", "first_id", "copies")
    row_items = lookup(
        rows.drop("vector"), unique_items, "digest", "left", identity=["vec_id"]
    )
    row_items = materialise(row_items.drop("digest"))
    links = _find_links(sketched, lsh, threshold, block_vectors)

    edges = links.select("source", "target").union(
        row_items.select("vec_id", "first_id")
    )
    components = connected_components(edges).select("node", "component")
    link_counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    component_id = F.coalesce("component", "vec_id")
    return (
        lookup(row_items, link_counts, "item", "left", identity=["vec_id"])
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
