"""Single-linkage clustering of nearby points, without materialising every pair of neighbours.

1. Points are bucketed into grid cells small enough that all points in a cell are neighbours. Each
   cell is then a single graph node, whatever its size, and can only link to adjacent cells.
2. The bounding boxes of two adjacent cells nearly always determine whether they are linked.
3. The remaining pairs are resolved by a sweep over the two cells' points.
4. The groups are the connected components of the linked cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import find_duplicate_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_aggregates
from tallyhouse.scratch import checkpoint

_CELL_COLUMNS = ("_cell_0", "_cell_1", "_cell_2")
# The neighbour search runs in blocks of this many cells per side, which bounds every window.
_BLOCK_SIDES = {"_block_0": 1024, "_block_1": 8, "_block_2": 8}


class Axis(NamedTuple):
    """An integer column and its `reach`, the maximum distance between neighbours along it."""

    column: str
    reach: int


def proximity_groups(
    df: DataFrame, id_col: str, keys: Sequence[str], axes: tuple[Axis, Axis, Axis]
) -> DataFrame:
    """Transitively group rows that have equal `keys` and are within reach on all three axes.

    Returns `id_col`, ``group_id`` (the group's maximum row ID) and ``group_size`` for the rows
    in groups of two or more. The sweep replicates a point up to the reach of the first axis, so
    pass the axis with the smallest reach first.
    """
    cell_key = [*keys, *_CELL_COLUMNS]
    coordinate_cols = [axis.column for axis in axes]
    cell_exprs = {
        cell: floor_div(F.col(axis.column), axis.reach + 1)
        for cell, axis in zip(_CELL_COLUMNS, axes)
    }
    points = checkpoint(df.select(id_col, *keys, *coordinate_cols)).withColumns(
        cell_exprs
    )
    cells = points.groupBy(*cell_key).agg(
        F.max(id_col).alias("node"),
        F.count("*").alias("size"),
        F.array(*map(F.min, coordinate_cols)).alias("low"),
        F.array(*map(F.max, coordinate_cols)).alias("high"),
    )
    block_window = Window.partitionBy(*keys, *_BLOCK_SIDES).orderBy(_CELL_COLUMNS[0])
    cells = checkpoint(
        _drop_isolated_points(_assign_overlapping_blocks(cells), block_window)
    )
    pairs = checkpoint(_find_candidate_cell_pairs(cells, block_window, axes))
    node_points = checkpoint(
        _map_points_to_nodes(points, cells, id_col, cell_key, coordinate_cols)
    )

    is_linked = F.size(F.array_remove("step", 0)) <= 1
    edges = pairs.filter(is_linked)["a", "b"].union(
        _verify_cell_pairs(node_points, pairs.filter(~is_linked), axes)
    )
    labelled_points = lookup_join(
        node_points[id_col, "node"], connected_components(edges), ["node"], "left"
    )
    labelled_points = checkpoint(
        labelled_points.select(id_col, F.coalesce("component", "node").alias("group"))
    )
    groups = find_duplicate_rows(labelled_points, ["group"], group_id=F.max(id_col))
    return groups.select(id_col, "group_id", "group_size")


def _map_points_to_nodes(
    points: DataFrame,
    cells: DataFrame,
    id_col: str,
    cell_key: list[str],
    coordinate_cols: list[str],
) -> DataFrame:
    """Return each ``point`` in `cells` with its cell's ``node``. Single-point cells skip the join."""
    cells = cells.select(*cell_key, "node", "size", "low").distinct()
    is_singleton = F.col("size") == 1
    singletons = cells.filter(is_singleton).select(
        F.col("node").alias(id_col), "node", "low"
    )
    joined_points = lookup_join(
        points, cells.filter(~is_singleton).select(*cell_key, "node"), cell_key
    )
    return joined_points.select(
        id_col, "node", F.array(*coordinate_cols).alias("point")
    ).union(singletons)


def _assign_overlapping_blocks(cells: DataFrame) -> DataFrame:
    """Assign cells to blocks that overlap by one cell, so any two adjacent cells share a block."""
    for cell_col, (block_col, side_length) in zip(_CELL_COLUMNS, _BLOCK_SIDES.items()):
        own_block, lower_block = (
            floor_div(F.col(cell_col) - offset, side_length) for offset in (0, 1)
        )
        cells = cells.withColumn(
            block_col, F.explode(F.sequence(lower_block, own_block))
        )
    return cells


def _drop_isolated_points(cells: DataFrame, block_window: WindowSpec) -> DataFrame:
    """Drop points with no other in their block within one cell on the first axis (the usual case)."""
    neighbourhood_size = F.sum("size").over(block_window.rangeBetween(-1, 1))
    return cells.withColumn("company", neighbourhood_size).filter(F.col("company") > 1)


def _find_candidate_cell_pairs(
    cells: DataFrame, block_window: WindowSpec, axes: Sequence[Axis]
) -> DataFrame:
    """Return the pairs of cells ``a`` and ``b`` whose bounding boxes are within reach on every axis.

    For each axis, ``step`` is 0 if all their points are within reach on it, and otherwise the
    direction from a to b. If at most one step is non-zero, the cells are guaranteed to be linked.
    """
    cell = F.struct("node", F.array(*_CELL_COLUMNS).alias("place"), "low", "high")
    candidate_cells = F.collect_list(cell).over(block_window.rangeBetween(0, 1))
    a, b = F.col("a"), F.col("b")

    def is_within_reach(dim: int, to_bound: str, from_bound: str) -> Column:
        distance = F.greatest(
            b[to_bound][dim] - a[from_bound][dim], a[to_bound][dim] - b[from_bound][dim]
        )
        return distance <= axes[dim].reach

    bbox_conditions = [is_within_reach(dim, "low", "high") for dim in range(len(axes))]
    steps = [
        F.when(is_within_reach(dim, "high", "low"), 0).otherwise(
            b.place[dim] - a.place[dim]
        )
        for dim in range(len(axes))
    ]
    return (
        cells.select(cell.alias("a"), candidate_cells.alias("ahead"))
        .select("a", F.explode("ahead").alias("b"))
        .filter(reduce(and_, bbox_conditions, a.place < b.place))
        .select(a.node, b.node, a.low[0], a.high[0], F.array(*steps))
        .toDF("a", "b", "a_start", "a_end", "step")
    )


def _verify_cell_pairs(
    node_points: DataFrame, pairs: DataFrame, axes: Sequence[Axis]
) -> DataFrame:
    """Keep the pairs of cells in which some point of ``a`` is a neighbour of some point of ``b``.

    Axes are oriented from a to b, and the reach is subtracted from b's coordinates. A link then
    exists if a point of b is less than or equal to a point of a on every axis. For each possible
    value of a on the first axis, a sweep along the second tracks the minimum of b on the third.
    """
    pair_nodes = pairs.withColumn("node", F.explode(F.array("a", "b")))
    in_a = F.col("node") == F.col("a")

    def oriented_coord(dim: int) -> Column:
        step = F.col("step")[dim]
        offset = F.when(in_a | (step == 0), 0).otherwise(axes[dim].reach)
        return step * F.col("point")[dim] - offset

    # The step on the first axis is never negative, so a's range is either unchanged or collapses to 0.
    a_start, a_end = (F.col("step")[0] * F.col(bound) for bound in ("a_start", "a_end"))
    first = F.greatest(oriented_coord(0), a_start)
    last = F.when(in_a, oriented_coord(0)).otherwise(a_end)
    sweep_events = (
        lookup_join(node_points, pair_nodes, ["node"])
        .filter(first <= last)
        .withColumn("first", F.explode(F.sequence(first, last)))
        .groupBy("a", "b", "first", oriented_coord(1).alias("second"))
        .agg(
            F.max(F.when(in_a, oriented_coord(2))).alias("front_a"),
            F.min(F.when(~in_a, oriented_coord(2))).alias("rear_b"),
        )
    )
    running_mins = with_running_aggregates(
        sweep_events, ["a", "b", "first"], ["second"], F.min, rear_b=F.col("rear_b")
    )
    return running_mins.filter(F.col("rear_b") <= F.col("front_a")).select("a", "b")
