"""MinHash near-duplicate detection: group documents with nearly identical word shingle sets.

1. Compute one signature per document and deduplicate documents with identical shingle sets.
2. Sets whose signatures match in an LSH band share a bucket. Buckets with the same minimum member
   form one *neighbourhood*, so each text is shuffled a few times rather than once per band.
3. Verify candidate pairs on the full sets within each neighbourhood, producing a spanning forest.
   An oversized neighbourhood is first verified in slices, which connects most of it. Members left
   outside its largest component are then compared with all other members in tiles. If many remain,
   as with templated pages, a linear-time filter on shared shingle counts first prunes most of them.
4. The connected components of the verified links are the duplicate groups.

Bucket sizes are not capped: every pair in a bucket is connected, compared, or provably dissimilar.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import mix64, offsets_to_parent_indices
from tillstar.llm.batches import (
    list_array,
    columns_to_numpy,
    row_key,
    temp_column_name,
    struct_array,
    make_text_udf,
)
from tillstar.llm.sketches import (
    compute_lsh_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from tillstar.llm.tiles import (
    compare_tiles,
    replicate_to_tiles,
    find_largest_cliques,
    iter_tile_slices,
)
from tillstar.operators.frames import column_named
from tillstar.operators.graph import connected_components
from tillstar.operators.skew import lookup
from tillstar.storage.scratch import materialise

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the number of rows in a block.
ROW_BYTES = 1024
# If more blocks than this lie outside a group's largest component, it is cheaper to filter first.
MAX_UNFILTERED_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for linking documents, and LSH settings for finding candidates.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for linking two sets, in percent.
        bands, band_size: A pair with similarity ``s`` shares no band with a probability of about
            ``(1 - s ** band_size) ** bands``. By default that is 5 in a million at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 6


def _compute_signatures(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, likeness.shingle_words)
    sketches = compute_similarity_sketches(
        shingles, offsets, likeness.bands * likeness.band_size
    )
    band_keys = compute_lsh_band_keys(sketches, likeness.bands)
    high, low = (
        np.diff(np.cumulative_sum(hashes, include_initial=True)[offsets]).view(np.int64)
        for hashes in (shingles, mix64(shingles))
    )
    bands = list_array(np.arange(len(texts) + 1) * likeness.bands, band_keys.ravel())
    return struct_array(n_shingles=np.diff(offsets), high=high, low=low, bands=bands)


def _sketch_documents(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, 128-bit shingle set ``digest`` and LSH ``bands``."""
    return_type = "struct<n_shingles: long, high: long, low: long, bands: array<long>>"
    signature = make_text_udf(
        partial(_compute_signatures, likeness=likeness), return_type
    )("text")
    weight = (F.octet_length("text") + F.lit(ROW_BYTES).cast("long")).alias("weight")
    digest = F.concat_ws(":", F.hex("set.high"), F.hex("set.low")).alias("digest")
    return documents.select("doc_id", "item", weight, signature.alias("set")).select(
        "doc_id", "item", "weight", "set.n_shingles", digest, "set.bands"
    )


def _bit_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per shingle found in at least two sets."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bits = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = (
        offsets_to_parent_indices(offsets)[shared_mask] * bits.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bits.ravel(), flat_indices, np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    )
    return bits


def _verify_candidates(rows: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the pairs in each tile that meet the Jaccard threshold."""
    shingles, offsets = build_shingle_sets(rows["text"], likeness.shingle_words)
    doc_ids, labels = (
        column.copy() for column in columns_to_numpy(rows, "doc_id", "clique")
    )
    sizes, sources, targets = np.diff(offsets), [], []
    for left, right in iter_tile_slices(rows):
        tile = slice(left.start, right.stop)
        tile_offsets = offsets[left.start : right.stop + 1]
        bits = _bit_sets(shingles[tile_offsets[0] : tile_offsets[-1]], tile_offsets)
        for row in range(left.start, left.stop):
            start = max(row + 1, right.start)
            candidates = start + np.flatnonzero(
                labels[start : right.stop] != labels[row]
            )
            intersection = bits[candidates - tile.start] & bits[row - tile.start]
            intersection_sizes = np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
            union_sizes = sizes[candidates] + sizes[row] - intersection_sizes
            matches = candidates[
                100 * intersection_sizes >= likeness.percent * union_sizes
            ]
            if len(matches):
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[tile][np.isin(labels[tile], matched_labels)] = labels[row]
                sources += [row] * len(first_indices)
                targets += matches[first_indices].tolist()
    return pa.table({"source": doc_ids[sources], "target": doc_ids[targets]})


def _find_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Pair each ``item`` with the minimum item (``group``) of each of its non-singleton buckets."""
    item_bands = signatures.select("item", "weight", F.explode("bands").alias("band"))
    buckets = item_bands.groupBy("band").agg(
        F.min("item").alias("group"), F.count("*").alias("size")
    )
    shared_buckets = materialise(buckets.filter(F.col("size") > 1).drop("size"))
    return lookup(item_bands, shared_buckets, "band").drop("band").distinct()


def _split_neighbourhoods(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Split neighbourhoods into single-block tiles, replicating the minimum item to every slice."""
    n_slices = F.coalesce("n_slices", F.lit(1))
    hashed_block = F.array(F.pmod(F.xxhash64("group", "item"), n_slices))
    blocks = F.when(F.col("item") == F.col("group"), F.sequence(F.lit(0), n_slices - 1))
    return (
        lookup(members, large_groups, "group", "left")
        .select(
            *members.columns, F.explode(blocks.otherwise(hashed_block)).alias("block")
        )
        .withColumns({"low_block": F.col("block"), "high_block": F.col("block")})
    )


def _merge_neighbourhoods(
    members: DataFrame, texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Label members by current component and merge neighbourhoods that share their largest one."""
    components = (
        connected_components(links).select("node", "component").toDF("doc_id", "clique")
    )
    cliques = (
        texts.select("item", "doc_id").join(components, "doc_id", "left").drop("doc_id")
    )
    labelled_members = materialise(members.join(cliques, "item"))
    largest_cliques = materialise(
        find_largest_cliques(labelled_members).select("group", "core")
    )
    merged = lookup(labelled_members, largest_cliques, "group").withColumn(
        "group", F.coalesce("core", "group")
    )
    return materialise(merged.drop("core").distinct())


def _shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, width)
    return list_array(offsets, shingles.view(np.int64))


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count each ``item``'s shingles found in other cliques as ``n_shared``, omitting zeros."""
    shingles = make_text_udf(partial(_shingle_lists, width=width), "array<long>")(
        "text"
    )
    item_shingles = texts.withColumn("shingles", shingles).select(
        "item",
        F.coalesce("clique", "doc_id").alias("holder"),
        F.size("shingles").cast("long").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    is_shared = (F.min("holder") < F.max("holder")).alias("is_shared")
    shared_shingles = materialise(
        item_shingles.groupBy("shingle").agg(is_shared).filter("is_shared")
    )
    return (
        lookup(
            item_shingles, shared_shingles, "shingle", "left_semi", identity=["item"]
        )
        .groupBy("item", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
    )


def _build_filtered_tiles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build tiles for large groups, pruning pairs whose shared shingle counts rule out a match.

    The intersection of two sets with similarity ``s`` covers at least a fraction ``s`` of each, and
    ``2s / (1 + s)`` of the smaller. A set whose overlap with all other cliques is below the first
    bound can't gain a link, and two sets that are both below the second needn't be compared.
    """
    member_texts = texts.join(members.select("item", "clique").distinct(), "item")
    n_shared = F.col("n_shared")
    scaled_min_overlap = likeness.percent * F.col("n_shingles")
    can_be_smaller_set = (100 + likeness.percent) * n_shared >= 2 * scaled_min_overlap
    clique_key = F.when(
        can_be_smaller_set | (F.col("clique") == F.col("core")), F.hex("clique")
    )
    candidates = materialise(
        members.join(
            _count_shared_shingles(member_texts, likeness.shingle_words), "item"
        )
        .filter(100 * n_shared >= scaled_min_overlap)
        .withColumns(
            {
                "component": F.col("clique"),
                "clique": clique_key.otherwise("only the larger"),
            }
        )
        .select("group", "item", "weight", "clique", "component")
    )
    return (
        replicate_to_tiles(candidates, block_bytes)
        .drop("clique")
        .withColumnRenamed("component", "clique")
    )


def _build_large_group_tiles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build tiles covering every pair in a large group that could link two of its cliques."""
    needs_filtering = (
        F.col("weight") - F.col("core_weight") > MAX_UNFILTERED_BLOCKS * block_bytes
    )
    groups_to_filter = materialise(
        find_largest_cliques(members).filter(needs_filtering).select("group", "core")
    )
    if groups_to_filter.isEmpty():
        return replicate_to_tiles(members, block_bytes)
    filtered_tiles = _build_filtered_tiles(
        lookup(members, groups_to_filter, "group"), texts, likeness, block_bytes
    )
    return replicate_to_tiles(
        lookup(members, groups_to_filter, "group", "left_anti"), block_bytes
    ).unionByName(filtered_tiles)


def _find_near_duplicate_links(
    documents: DataFrame,
    signatures: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return verified links between the representative documents of distinct shingle sets."""
    members = materialise(_find_neighbourhoods(signatures))
    # The candidates grow with the corpus, so they are never broadcast.
    candidate_items = members.select("item").hint("merge")
    texts = materialise(
        documents.dropDuplicates(["item"]).join(candidate_items, "item", "left_semi")
    )
    n_slices = F.ceil(F.sum("weight") / block_bytes).alias("n_slices")
    large_groups = materialise(
        members.groupBy("group").agg(n_slices).filter(F.col("n_slices") > 1)
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(texts, "item").withColumn(
            "clique", F.coalesce("clique", "doc_id")
        )
        verify = partial(_verify_candidates, likeness=likeness)
        return compare_tiles(rows, verify, "source long, target long", block_bytes)

    links = verify_tiles(
        _split_neighbourhoods(members, large_groups).withColumn("clique", F.lit(None))
    )
    if large_groups.isEmpty():
        return links
    links = materialise(links)
    large_group_members = _merge_neighbourhoods(
        lookup(members, large_groups, "group", "left_semi"), texts, links
    )
    return links.union(
        verify_tiles(
            _build_large_group_tiles(large_group_members, texts, likeness, block_bytes)
        )
    )


def _assign_components(
    documents: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("item"),
        F.make_valid_utf8("text").alias("text"),
    )
    signatures = materialise(_sketch_documents(rows, likeness))
    linkable = signatures.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    representative = F.min(F.struct("doc_id", "item", "weight", "bands")).alias("first")
    distinct_sets = materialise(
        linkable.groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    duplicated_sets = distinct_sets.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("target")
    )
    exact_links = lookup(
        linkable.select("digest", F.col("doc_id").alias("source")),
        duplicated_sets,
        "digest",
    )
    links = exact_links.drop("digest").union(
        _find_near_duplicate_links(rows, distinct_sets, likeness, block_bytes)
    )

    components = connected_components(links).select("node", "component")
    component_id = F.coalesce("component", "doc_id")
    return signatures.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "item",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are linked as near-duplicates, directly or transitively.

    Rows with no words or a null id are never linked and always kept; a null id gives a null group.
    Rows with the same id get the same group, and the similarity threshold is inclusive.
    Texts are not truncated, other columns are ignored, and empty input yields no groups.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its group) and ``kept`` (whether ``component_id`` is the row's own id).
    """
    return _assign_components(documents, likeness, block_bytes).drop("item")


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_column = temp_column_name()
    groups = _assign_components(documents, likeness, block_bytes)
    duplicates = groups.filter(~F.col("kept")).select(
        "doc_id", F.col("item").alias(key_column)
    )
    return (
        documents.withColumn(key_column, row_key())
        .dropDuplicates(["doc_id", key_column])
        .join(duplicates, ["doc_id", key_column], "left_anti")
        .select(*map(column_named, documents.columns))
    )
