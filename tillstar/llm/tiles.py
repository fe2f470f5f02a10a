"""Pairwise comparison within groups of any size, using tiles of bounded size.

A large group is split into blocks, and a tile is one block or a pair of blocks. Member pairs are
only generated inside a task. Members of the same *clique* are already known to match, so blocks of
a group's largest clique are never compared with each other. A large group that is a single clique
of near-duplicates therefore produces no tiles.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.arrays import run_offsets
from tillstar.llm.batches import columns_to_numpy, rebatch_by_group
from tillstar.operators.skew import lookup
from tillstar.session import get_shuffle_partitions
from tillstar.storage.scratch import materialise

TILE_KEY_COLUMNS = ["group", "low_block", "high_block"]


def find_largest_cliques(members: DataFrame) -> DataFrame:
    """Return the total ``weight``, largest clique (``core``) and ``core_weight`` per ``group``."""
    clique_weight = F.when(F.isnotnull("clique"), F.col("weight"))
    return (
        members.groupBy("group", "clique")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.sum("weight").alias("weight"),
            F.max_by("clique", clique_weight).alias("core"),
            F.zeroifnull(F.max(clique_weight)).alias("core_weight"),
        )
    )


def replicate_to_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate members to tiles so that each cross-clique pair is compared exactly once.

    Args:
        members: Rows with a ``group``, an ``item`` that is unique within the group, a ``clique``
            (null for singletons) and a ``weight``.
        capacity: Target total weight per block.

    Returns:
        The replicated members with their assigned ``block`` and the ``TILE_KEY_COLUMNS``.
    """
    large_groups = materialise(
        find_largest_cliques(members)
        .filter(F.col("weight") > capacity)
        .select(
            "group",
            "core",
            F.ceil((F.col("weight") - F.col("core_weight")) / capacity).alias("outer"),
            F.ceil(F.col("core_weight") / capacity).alias("inner"),
        )
    )
    num_outer_blocks = F.col("outer")
    num_core_blocks = F.col("inner")
    item_hash = F.xxhash64("group", "item")
    in_core = F.col("clique") == F.col("core")
    block = F.when(
        in_core, num_outer_blocks + F.pmod(item_hash, num_core_blocks)
    ).otherwise(F.pmod(item_hash, num_outer_blocks))
    num_replicas = F.when(in_core, num_outer_blocks).otherwise(
        num_outer_blocks + num_core_blocks
    )
    return (
        lookup(members, large_groups, "group", "left", identity=["item"])
        .fillna({"outer": 1, "inner": 0})
        .filter(num_replicas > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select(
            *members.columns,
            "block",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
        )
    )


def compare_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
    capacity: int,
) -> DataFrame:
    """Apply ``compare`` to Arrow tables of complete tiles, sorted by tile key and ``block``."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = map(pa.table, batches)
        for table in rebatch_by_group(
            tables, TILE_KEY_COLUMNS, lambda t: t["weight"].to_numpy(), capacity
        ):
            yield from compare(table).to_batches()

    return (
        tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS, "block", "item")
        .mapInArrow(compare_partition, schema)
    )


def iter_tile_slices(table: pa.Table) -> Iterator[tuple[slice, slice]]:
    """Yield the two row slices to compare for each tile; they are equal for a single-block tile."""
    group, low_block, high_block, block = columns_to_numpy(
        table, *TILE_KEY_COLUMNS, "block"
    )
    for start, end in pairwise(run_offsets(group, low_block, high_block).tolist()):
        if low_block[start] == high_block[start]:
            yield slice(start, end), slice(start, end)
        else:
            boundary = start + int(np.searchsorted(block[start:end], high_block[start]))
            yield slice(start, boundary), slice(boundary, end)
