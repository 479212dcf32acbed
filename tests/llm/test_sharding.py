from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.sharding import HashRing, assign_shards
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def get_shard_assignments(spark, num_rows, ring):
    return dict(
        collect_rows(assign_shards(spark.range(num_rows), ring, "id"), "id", "shard")
    )


def test_keys_overflow_clockwise_only_past_full_shards(spark, as_if_large):
    ring = HashRing(shards=9, virtual_nodes=3, slack=0.1)
    nodes = collect_rows(ring.nodes(spark))
    assignments = get_shard_assignments(spark, 2000, ring)
    loads = Counter(assignments.values())
    capacities = ring.capacities(2000)
    assert len(assignments) == 2000 and all(
        loads[shard] <= capacities[shard] for shard in range(9)
    )
    overflow_count = 0
    for key, position in spark.range(2000).select("id", ring.position("id")).collect():
        start = bisect_left(nodes, (position,))
        clockwise_shards = [shard for _, shard in nodes[start:] + nodes[:start]]
        skipped_shards = clockwise_shards[: clockwise_shards.index(assignments[key])]
        assert all(loads[shard] == capacities[shard] for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert 0 < overflow_count < 1000


def test_adding_a_shard_or_a_few_rows_reassigns_few_keys(spark):
    before = get_shard_assignments(spark, 20_000, HashRing(10))
    assert set(Counter(before.values()).values()) == {2000}
    for num_rows, ring, max_moved_ratio in [
        (20_000, HashRing(11), 0.16),
        (20_200, HashRing(10), 0.02),
    ]:
        after = get_shard_assignments(spark, num_rows, ring)
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_ratio * len(before)


@pytest.mark.parametrize("count", [0, 3, 101])
def test_assigns_slot_to_every_row_with_null_and_duplicate_keys(
    spark, as_if_large, count
):
    rows = [
        ([None, 7, i][i % 3], EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)])
        for i in range(count)
    ]
    docs = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs, HashRing(5, virtual_nodes=4))
    assert collect_rows(sharded_df, "slot", "shard") == [
        divmod(i, 5) for i in range(count)
    ]
    passthrough_cols = docs.drop("shard", "slot").columns
    assert collect_rows(sharded_df, *passthrough_cols) == collect_rows(
        docs, *passthrough_cols
    )


def test_rows_with_same_key_stay_contiguous_and_ordered_until_shard_is_full(spark):
    docs = make_documents_df(
        spark, enumerate(["hot"] * 60 + [*map(str, range(60))] * 2)
    )
    sharded_df = assign_shards(docs, HashRing(6), "text", ["doc_id"])
    slots_by_group = defaultdict(list)
    for _, text, shard, slot in collect_rows(
        sharded_df, "doc_id", "text", "shard", "slot"
    ):
        slots_by_group[text, shard].append(slot)
    assert all(
        slots == list(range(slots[0], slots[-1] + 1))
        for slots in slots_by_group.values()
    )
    assert 61 < len(slots_by_group) <= 61 + 6


def test_rejects_ring_with_zero_shards():
    with pytest.raises(ValueError, match="needs a shard"):
        HashRing(0)
