import math

import numpy as np
import pyarrow as pa

from tallyhouse.llm.vector_search import (
    SearchConfig,
    VerticalBlock,
    branch_and_bound,
    top_inner_products,
)
from tests.compare import collect_rows
from tests.llm.corpora import EMBEDDING_SCHEMA, table, with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in enumerate(vectors)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in sorted(quantized.keys() & set(query_ids)):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], candidate))
            for vec_id, candidate in quantized.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def search(spark, rows, query_filter="true", **settings):
    vectors_df = with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    return collect_rows(
        top_inner_products(
            vectors_df, vectors_df.filter(query_filter), SearchConfig(**settings)
        )
    )


def test_top_k_matches_brute_force_across_tiles_ties_and_edge_cases(spark):
    random_vectors = np.random.default_rng(1).normal(size=(240, 11)).tolist()
    edge_cases = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [0.0] * 11,
        [-0.0001],
        [2.0] * 30,
    ]
    vectors = [*edge_cases, *random_vectors, *[random_vectors[0]] * 120]
    settings = {"k": 4, "block_vectors": 90, "block_queries": 30, "slab_dimensions": 2}
    actual = search(spark, enumerate(vectors), "vec_id < 70", **settings)
    assert actual == list(brute_force_top_k(vectors, range(70), 4))


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors = [[2.0**20, n / 1024] for n in (1, 3, 2, 5)]
    actual = search(spark, enumerate(vectors), k=2, slab_dimensions=1)
    assert actual == list(brute_force_top_k(vectors, range(4), 2))
    assert search(spark, [(0, [1e30]), (1, [1e30])])[0] == (0, 1, 1, 2**63 - 1)


def test_handles_fewer_than_k_candidates_duplicate_ids_and_empty_input(spark):
    rows = [(None, [9.0]), (1, [1.0]), (1, [1.0]), (2, [-1.0])]
    assert search(spark, rows) == [(1, 1, 2, -(2**20)), (2, 1, 1, -(2**20))]
    assert search(spark, [(1, None), (2, [1.0])]) == search(spark, []) == []


def test_branch_and_bound_prunes_most_candidates_before_last_slab():
    embeddings = np.random.default_rng(2).normal(size=(4000, 64))
    block = VerticalBlock(
        pa.table({"vec_id": range(4000), "embedding": embeddings.tolist()}),
        SearchConfig(),
    )
    candidates, _ = branch_and_bound(block, 0, block, SearchConfig())
    assert 10 <= len(candidates) < 100
