"""Link matching documents within candidate groups without materialising all pairs.

A task processes one *tile* of a group at a time and returns a spanning forest of its matches. A
small group is a single tile. A large group is split into blocks and processed in two passes:

1. Each block is compared with the next in a ring of tiles. This connects large clusters of near
   duplicates in linear time.
2. The *outliers* (``stray`` in column names), members outside the group's largest component, are
   compared with every block so that no match is missed. Members of that component, the *core*,
   are not compared with each other again.

The second pass is linear as long as the outliers fit in a few blocks. A group with more outliers
is *loose*, and the caller can supply a matcher-specific strategy for linking it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components, merge_roots
from tallyhouse.operators.joins import salted_join
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

# With up to this many blocks, the ring already covers every pair of blocks.
_MAX_ALL_PAIRS_BLOCKS = 3
_MAX_OUTLIER_BLOCKS = 3
_LOAD_SCALE = 1 << 20


class PairMatcher(NamedTuple):
    """Callbacks that a task uses to decide whether two documents match.

    `prepare` preprocesses the input batches and must preserve row order. `bind` takes a batch of
    complete tiles and returns a vectorised predicate over pairs of its row indices.
    """

    bind: Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]
    prepare: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter


def link_within_groups(
    members: DataFrame,
    features: DataFrame,
    test: PairMatcher,
    link_loose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all within-group matches.

    `members` has ``group``, ``doc_id`` and ``load``, the fraction of a block that the document
    occupies. `features` has one row per ``doc_id`` with the columns that `test` reads. `link_loose`
    receives the members of loose groups, each with its current ``component`` and its group's
    ``core``, and returns their remaining edges.
    """
    members, max_blocks = _with_block_counts(members)
    block = _hash_to_block(F.col("blocks"))
    assignments = members.withColumn(
        "seat", F.explode(F.array_distinct(F.array(block, _next_block(block))))
    )
    edges = _link_tiles(_assignments_to_tiles(assignments), features, test)
    if max_blocks <= _MAX_ALL_PAIRS_BLOCKS:
        return edges

    edges = checkpoint(edges)
    large_groups = with_components(
        members.filter(F.col("blocks") > _MAX_ALL_PAIRS_BLOCKS), edges
    )
    plans, metrics = checkpoint_with_metrics(
        _plan_outlier_blocks(large_groups), strays=F.max("stray_blocks")
    )
    if not metrics["strays"]:
        return edges
    large_groups = salted_join(large_groups, plans, ["group"])
    if link_loose and metrics["strays"] > _MAX_OUTLIER_BLOCKS:
        is_loose = F.col("stray_blocks") > _MAX_OUTLIER_BLOCKS
        edges = edges.unionByName(link_loose(checkpoint(large_groups.filter(is_loose))))
        large_groups = large_groups.filter(~is_loose)
    return edges.unionByName(
        _link_tiles(_build_outlier_tiles(large_groups), features, test)
    )


def link_to_hubs(
    members: DataFrame, features: DataFrame, test: PairMatcher
) -> DataFrame:
    """Find edges by replicating each large group's hub (id equal to ``group``) to every block."""
    large_groups = _with_block_counts(members)[0].filter(
        F.col("blocks") > _MAX_ALL_PAIRS_BLOCKS
    )
    assignments = large_groups.select(
        "group", _hash_to_block(F.col("blocks")).alias("seat"), "doc_id"
    )
    with_hubs = assignments.union(
        assignments.withColumn("doc_id", F.col("group"))
    ).distinct()
    return _link_tiles(_assignments_to_tiles(with_hubs), features, test)


def with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each document's connected ``component``, labelled with the id of one of its members."""
    labels = connected_components(edges).withColumnRenamed("node", "doc_id")
    labelled = members.join(labels, "doc_id", "left")
    return checkpoint(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )


def _with_block_counts(members: DataFrame) -> tuple[DataFrame, int]:
    """Return members of non-singleton groups with their ``blocks`` count, and the maximum count."""
    # Binary fractions sum exactly, so a retried task splits a group into the same blocks.
    members = members.withColumn(
        "load", F.ceil(F.col("load") * _LOAD_SCALE) / _LOAD_SCALE
    )
    block_counts = (
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("blocks"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members, metrics = checkpoint_with_metrics(
        salted_join(members, block_counts, ["group"]), blocks=F.max("blocks")
    )
    return members, metrics["blocks"] or 0


def _assignments_to_tiles(assignments: DataFrame) -> DataFrame:
    tile = F.xxhash64("group", "seat").alias("tile")
    return assignments.select(tile, "doc_id", F.col("doc_id").alias("component"))


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), n_blocks)


def _next_block(block: Column) -> Column:
    return (block + 1) % F.col("blocks")


def _plan_outlier_blocks(large_groups: DataFrame) -> DataFrame:
    """Return the ``core`` and the core and outlier block counts of each group with outliers."""
    components = large_groups.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    return (
        components.groupBy("group")
        .agg(
            F.max(F.struct("load", "component")).component.alias("core"),
            F.ceil(F.max("load")).alias("core_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Pair each outlier block with every block in its group. Outlier blocks are numbered first."""
    is_outlier = F.col("component") != F.col("core")
    outlier_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_outlier, _hash_to_block(outlier_blocks)).otherwise(
        outlier_blocks + _hash_to_block(core_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + core_blocks).otherwise(outlier_blocks) - 1,
    )
    tile = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    assignments = members.withColumn("partner", F.explode(partners))
    return assignments.select(tile.alias("tile"), "doc_id", "component")


def _link_tiles(tiles: DataFrame, features: DataFrame, test: PairMatcher) -> DataFrame:
    rows = tiles.join(features.hint("merge"), "doc_id").repartition("tile")
    sorted_rows = rows.sortWithinPartitions("tile", "component")
    return sorted_rows.mapInArrow(
        partial(_spanning_forests, test=test), "a bigint, b bigint"
    )


def _spanning_forests(
    batches: Iterable[pa.RecordBatch], test: PairMatcher
) -> Iterator[pa.RecordBatch]:
    """Compare rows at increasing offsets in all tiles at once, skipping already connected pairs."""
    for batch in _rebatch_by_tile(test.prepare(batches)):
        ids, tiles, components = (
            batch[name].to_numpy() for name in ("doc_id", "tile", "component")
        )
        is_match = test.bind(batch)
        active = np.arange(len(batch))
        is_component_start = np.r_[
            True, (tiles[1:] != tiles[:-1]) | (components[1:] != components[:-1])
        ]
        roots = np.maximum.accumulate(active * is_component_start)
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        for offset in count(1):
            active = active[active + offset < tile_ends[active]]
            if not len(active):
                break
            candidates = active[roots[active] != roots[active + offset]]
            matched = candidates[is_match(candidates, candidates + offset)]
            roots = merge_roots(roots, matched, matched + offset)
        is_merged = is_component_start & (ids != ids[roots])
        yield pa.record_batch({"a": ids[is_merged], "b": ids[roots[is_merged]]})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile so that no tile is split across batches."""
    buffer, buffered_tile = [], None
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if tiles[-1] != buffered_tile and (buffer or last_tile_start):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
        buffered_tile = tiles[-1]
    if buffer:
        yield pa.concat_batches(buffer)
