"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign a component to each node that `edges` (bigint ``a`` and ``b``) link to another node.

    Returns ``node`` and ``component``, where the component id is the id of one of its nodes.

    Uses randomized contraction: each iteration relabels every node with the lowest-hashing id among
    itself and its neighbours. This shrinks any graph, including long chains, by a constant factor
    (Bögeholz et al., "In-database connected component analysis", 2020). Once at most
    `max_task_edges` edges remain, a single task finishes the labelling with union-find.
    """
    label_mappings = []
    edges, edge_count = _distinct_edges(edges)
    while edge_count > max_task_edges:
        mapping = checkpoint(_label_by_min_neighbour(edges, seed=len(label_mappings)))
        label_mappings.append(mapping)
        edges, edge_count = _distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return checkpoint(labels)


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").cast("long").alias("a"),
        F.greatest("a", "b").cast("long").alias("b"),
    )
    edges, metrics = checkpoint_with_metrics(
        canonical_edges.distinct(), count=F.count("*")
    )
    return edges, metrics["count"]


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return F.xxhash64(F.lit(seed), column)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, mapping.toDF(column, "_renamed"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_renamed", column)).select(
        *df.columns
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "component"])


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find forest, where ``roots[i]`` is the root of node ``i``.

    Links each edge's higher root to its lower root until every edge's endpoints share a root.
    """
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
