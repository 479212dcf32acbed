"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A key maps to the first virtual node clockwise from its hash. If that node's shard is full, the key
overflows clockwise to the next node whose shard has spare capacity (Mirrokni, Thorup and
Zadimoghaddam, "Consistent hashing with bounded loads", 2018). This bounds the load on each shard,
and adding a shard or some rows reassigns few keys.

Keys on the same arc (the ring segment preceding a node) share the same overflow path. Overflow is
therefore computed from per-arc counts and applied to the rows in a single join. The arc tables
that are broadcast or processed in a single task have roughly one row per virtual node, regardless
of data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import row_struct
from tallyhouse.operators.ordering import with_running_aggregates
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

_RING_BITS = 62


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of `shards` shards with `virtual_nodes` virtual nodes each.

    `slack` is the fraction by which a shard may exceed an even share of the rows. With more slack,
    fewer keys overflow their home shard; with zero slack, shard row counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard and a node, and slack cannot be negative"
            )

    def position(self, *values: Column | str) -> Column:
        """Hash the values to a position on the ring."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *values), 64 - _RING_BITS
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return each virtual node's ring position (``arc``) and ``home_shard``.

        The first node is pinned to the maximum position so that the arcs cover the whole ring.
        """
        shard = F.floor(F.col("id") / self.virtual_nodes).cast("int")
        node_hash = self.position(shard, F.col("id") % self.virtual_nodes)
        position = F.when(F.col("id") == 0, (1 << _RING_BITS) - 1).otherwise(node_hash)
        node_ids = spark.range(self.shards * self.virtual_nodes, numPartitions=1)
        return node_ids.groupBy(position.alias("arc")).agg(
            F.min(shard).alias("home_shard")
        )

    def capacities(self, row_count: int) -> list[int]:
        """Return the capacity of each shard for a total of `row_count` rows."""
        base_capacity, remainder = divmod(
            row_count + math.ceil(row_count * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 per shard) and the key's ``home_shard`` to each row.

    Existing columns with those names are replaced. All columns are shuffled, so pass narrow rows.
    Every row is assigned, and null is treated as a regular key. Rows with the same key get
    consecutive slots, sorted by the `order_by` columns, and are split across shards only when a
    shard reaches capacity. The result is deterministic and independent of input partitioning. If
    there are fewer rows than shards (or none), the last shards stay empty.
    """
    nodes = checkpoint(ring.nodes(df.sparkSession)).coalesce(1)
    hashed = df.select(row_struct(), ring.position(key).alias("position"))
    rows_with_arcs = checkpoint(_with_arcs(hashed, nodes, ring))
    sort_keys = ["position", *(F.col("row")[name] for name in order_by)]
    ranked = with_running_aggregates(rows_with_arcs, ["arc"], sort_keys, rank=F.lit(1))
    arc_counts = rows_with_arcs.groupBy("arc").agg(F.count("*").alias("waiting"))
    arcs, metrics = checkpoint_with_metrics(
        nodes.join(F.broadcast(arc_counts), "arc", "left").fillna(0),
        rows=F.sum("waiting"),
    )
    allocations = _allocate_shard_slots(arcs, metrics["rows"], ring)

    offset = F.col("rank") - 1 - F.col("placed")
    assigned = ranked.join(F.broadcast(allocations), "arc").filter(
        (offset >= 0) & (offset < F.col("taken"))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") + offset)
    )
    row = row.withField("home_shard", F.col("home_shard"))
    return assigned.select(row.alias("row")).select("row.*")


def _with_arcs(hashed: DataFrame, nodes: DataFrame, ring: HashRing) -> DataFrame:
    """Add each position's arc using an equi-join on equal-width buckets, roughly one per node."""
    shift = _RING_BITS - (ring.shards * ring.virtual_nodes).bit_length()
    arcs = nodes.select(
        "arc", (F.lag("arc", 1, -1).over(Window.orderBy("arc")) + 1).alias("from")
    )
    buckets = F.sequence(F.shiftright("from", shift), F.shiftright("arc", shift))
    bucketed_arcs = F.broadcast(arcs.withColumn("cell", F.explode(buckets)))
    joined = hashed.join(
        bucketed_arcs, F.shiftright("position", shift) == F.col("cell")
    )
    return joined.filter(F.col("position").between(F.col("from"), F.col("arc"))).drop(
        "from", "cell"
    )


def _allocate_shard_slots(arcs: DataFrame, row_count: int, ring: HashRing) -> DataFrame:
    """Allocate ranges of shard slots to the keys of each arc.

    Each output row skips the arc's first ``placed`` keys and assigns the next ``taken`` keys to
    ``shard``, starting at ``slot``. Each iteration fills at least one shard or assigns all keys;
    typically it fills half of the shards that still have capacity.
    """
    capacities = ring.capacities(row_count)
    loads = [0] * ring.shards
    arcs = arcs.withColumn("placed", F.lit(0).cast("long"))
    allocations = []
    while not allocations or sum(loads) < row_count:
        assignments = checkpoint(
            _assign_to_next_shard(arcs.coalesce(1), capacities, loads)
        ).coalesce(1)
        allocations.append(assignments.filter("taken > 0").drop("waiting"))
        for shard, assigned_count in (
            allocations[-1].groupBy("shard").sum("taken").collect()
        ):
            loads[shard] += assigned_count
        arcs = assignments.select(
            "arc",
            "home_shard",
            (F.col("waiting") - F.col("taken")).alias("waiting"),
            (F.col("placed") + F.col("taken")).alias("placed"),
        )
    return reduce(DataFrame.unionByName, allocations)


def _assign_to_next_shard(
    arcs: DataFrame, capacities: list[int], loads: list[int]
) -> DataFrame:
    """Assign each arc's pending keys to the next non-full shard, in ring order, up to its capacity."""
    capacity, load = (
        F.from_json(F.lit(str(counts)), "array<bigint>")
        for counts in (capacities, loads)
    )
    home_shard = F.col("home_shard")
    shard = F.col("shard")
    available_node = F.when(
        load[home_shard] < capacity[home_shard], F.struct("arc", "home_shard")
    )
    desc_window = Window.orderBy(F.desc("arc"))
    clockwise_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_node = F.coalesce(
        F.min(available_node).over(clockwise_window),
        F.min(available_node).over(full_window),
    )

    shard_window = (
        Window.partitionBy("shard")
        .orderBy("arc")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_capacity = F.greatest(capacity[shard] - F.col("slot"), F.lit(0))
    return (
        arcs.withColumn("shard", next_node.home_shard)
        .withColumn(
            "slot", load[shard] + F.sum("waiting").over(shard_window) - F.col("waiting")
        )
        .withColumn("taken", F.least("waiting", remaining_capacity))
    )
