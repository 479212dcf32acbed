from itertools import combinations, pairwise, product
from random import Random

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.proximity import Axis, proximity_groups
from tests.compare import collect_rows
from tests.tables import make_df

AXES = (Axis("t", 3), Axis("x", 10), Axis("y", 7))
POINT_SCHEMA = "id bigint, kind string, t bigint, x bigint, y bigint"


def compute_expected_components(edges):
    """Return the connected components with at least two nodes, merging one edge at a time."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {nodes for nodes in component_by_node.values() if len(nodes) > 1}


@pytest.mark.parametrize(
    "max_task_edges", [10, 1000], ids=["contracted", "in_one_task"]
)
def test_connected_components_handles_chains_stars_and_cycles(spark, max_task_edges):
    chain = pairwise(Random(0).sample(range(-100, 0), 60))
    star = [(500, leaf) for leaf in range(501, 540)]
    edges = [
        *chain,
        *star,
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (8, 8),
        (2**63 - 1, -(2**63)),
    ]
    labels_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), max_task_edges
    )
    actual = {}
    for node, component in labels_df.collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, compute_expected_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


def assert_groups_match_brute_force(spark, points):
    def are_neighbors(left, right):
        distances = (abs(a - b) for a, b in zip(left[2:], right[2:]))
        return left[1] == right[1] and all(
            distance <= axis.reach for distance, axis in zip(distances, AXES)
        )

    points = [(point_id, *point) for point_id, point in enumerate(points)]
    edges = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if are_neighbors(left, right)
    ]
    expected = [
        (node, max(nodes), len(nodes))
        for nodes in compute_expected_components(edges)
        for node in nodes
    ]
    groups_df = proximity_groups(
        make_df(spark, POINT_SCHEMA, points), "id", ["kind"], AXES
    )
    assert collect_rows(groups_df) == sorted(expected)


@pytest.mark.parametrize("spread", [4, 7, 60], ids=["dense", "loose", "sparse"])
def test_proximity_groups_match_brute_force_on_random_points(spark, spread):
    rng = Random(spread)

    def generate_coords(scale):
        return [rng.randint(-axis.reach * scale, axis.reach * scale) for axis in AXES]

    locations = [generate_coords(spread) for _ in range(250)]
    locations += [
        [a + b for a, b in zip(rng.choice(locations), generate_coords(2))]
        for _ in range(250)
    ]
    points = [(rng.choice("aaab"), *location) for location in locations]
    assert_groups_match_brute_force(spark, points)


def test_diagonal_cells_are_linked_only_by_points_within_tolerance(spark):
    rng = Random(0)
    diagonal_offsets = [
        offset for offset in product((-1, 0, 1), repeat=3) if offset.count(0) < 2
    ]
    points = [
        (
            str(kind),
            *(n * (a.reach + 1) + rng.randint(0, a.reach) for n, a in zip(cell, AXES)),
        )
        for kind, offset in enumerate(diagonal_offsets * 15)
        for cell in [(0, 0, 0), offset]
        for _ in range(rng.randint(1, 4))
    ]
    assert_groups_match_brute_force(spark, points)


def test_groups_dense_cluster_without_enumerating_all_pairs(spark):
    dense_df = spark.range(50_000).selectExpr(
        "id", "id % 5 AS t", "id % 13 AS x", "id % 11 AS y"
    )
    groups_df = (
        proximity_groups(dense_df, "id", [], AXES)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert collect_rows(groups_df) == [(49_999, 50_000, 50_000)]
