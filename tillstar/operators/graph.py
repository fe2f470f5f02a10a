"""Iterative graph algorithms on edge lists: connected components and PageRank.

Both checkpoint to shared scratch storage, so losing an executor costs at most a few iterations.
"""

import itertools
import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import KeySalter, lookup
from tillstar.storage.scratch import materialise

EDGES_PER_TASK = 500_000
STEPS_PER_CHECKPOINT = 5

# Pickle the helpers below by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_component_labels(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its task-local component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable using only these edges."""
    endpoints = pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    encoded = endpoints.combine_chunks().dictionary_encode()
    nodes = encoded.dictionary
    node_indices = encoded.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate([edges["source_rank"], edges["target_rank"]])

    rank_order = np.argsort(ranks)
    sources, targets = np.argsort(rank_order)[node_indices].reshape(2, -1)
    labels = rank_order[compute_component_labels(len(nodes), sources, targets)]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "rank": ranks[labels],
            "label": nodes.take(labels),
        }
    )


def _label_partition(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Label a partition's nodes, buffering only about ``limit`` edges in memory at a time."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= limit:
            yield _label_local_components(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _label_local_components(pa.Table.from_batches(buffer))


def _compute_contraction_labels(
    edges_df: DataFrame, num_tasks: int, limit: int, seed: int
) -> DataFrame:
    """Label each ``node`` with the lowest-ranked node across its task-local components."""
    rank_columns = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    node_type = edges_df.schema["source"].dataType.simpleString()
    return (
        edges_df.coalesce(num_tasks)
        .withColumns(rank_columns)
        .mapInArrow(
            partial(_label_partition, limit=limit),
            f"node {node_type}, rank long, label {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "label"))["label"].alias("label"))
    )


def _relabel(
    df: DataFrame, column: str, labels_df: DataFrame, guide: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = lookup(
        df, labels_df.toDF(column, "replacement"), column, "left", guide=guide
    )
    return joined_df.withColumn(column, F.coalesce("replacement", column)).select(
        *df.columns
    )


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return (
        edges_df.filter(F.col("source") != F.col("target"))
        .select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .distinct()
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find connected components from edges with string or numeric ``source`` and ``target`` IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), with each task also merging
    its local components. Each iteration shrinks the graph by a constant factor, so even a long
    chain takes a logarithmic number of iterations. The edges of a high-degree node never have to
    be collected in one task.

    Returns:
        One row per ``node`` connected to another node, with its ``component`` (the smallest node
        ID in the component) and the ``component_size``.
    """
    label_history = []
    remaining_df = materialise(_to_undirected_edges(edges_df))
    for seed in itertools.count():
        num_tasks = math.ceil(remaining_df.count() / edges_per_task)
        if num_tasks == 0:
            break
        labels_df = materialise(
            _compute_contraction_labels(remaining_df, num_tasks, edges_per_task, seed)
        )
        label_history.append(labels_df)
        if num_tasks == 1:
            break
        relabelled_df = _relabel(remaining_df, "source", labels_df, guide=remaining_df)
        remaining_df = materialise(
            _to_undirected_edges(
                _relabel(relabelled_df, "target", labels_df, guide=remaining_df)
            )
        )

    final_labels_df = (
        label_history.pop() if label_history else remaining_df.toDF("node", "label")
    )
    for prev_labels_df in reversed(label_history):
        final_labels_df = materialise(
            _relabel(prev_labels_df, "label", final_labels_df, guide=prev_labels_df)
        )
    components_df = final_labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(final_labels_df, components_df, "label").drop("label")


def page_rank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank on an undirected graph for a fixed number of iterations.

    Args:
        edges_df: One row per edge, with ``source``, ``target`` and a positive ``weight``.

    Returns:
        One row per ``node``, with its ``degree`` and ``score``. Scores sum to 1.
    """
    directions = F.array(
        F.struct(F.col("source").alias("node"), F.col("target").alias("neighbour")),
        F.struct(F.col("target").alias("node"), F.col("source").alias("neighbour")),
    )
    links_df = materialise(edges_df.select(F.inline(directions), "weight"))
    degree_aggs = [F.count("*").alias("degree"), F.sum("weight").alias("strength")]
    nodes_df = materialise(links_df.groupBy("node").agg(*degree_aggs))
    uniform_score = 1 / max(nodes_df.count(), 1)

    # Partition and sort the links once, salting high-degree nodes. Iterations only shuffle scores.
    salter = KeySalter(links_df, "node")
    salted_links_df = (
        salter.scatter(links_df, ["neighbour"])
        .repartition(*salter.columns)
        .sortWithinPartitions(*salter.columns)
        .persist()
    )
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    target_node = F.col("neighbour").alias("node")

    scores_df = nodes_df.withColumn("score", F.lit(uniform_score))
    try:
        for iteration in range(1, iterations + 1):
            salted_scores_df = salter.replicate(scores_df.drop("degree"))
            scores_df = (
                salted_links_df.join(salted_scores_df, salter.columns)
                .groupBy(target_node)
                .agg(*degree_aggs, new_score)
            )
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores_df = materialise(scores_df)
    finally:
        salted_links_df.unpersist()
    return scores_df.drop("strength")
