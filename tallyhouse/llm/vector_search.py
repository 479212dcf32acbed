"""Exact top-k inner-product search using columnar branch and bound.

Vectors are quantised to integers, so scores and ties are exact. Query blocks are paired with vector
blocks to form tiles of bounded size. Each tile stores its vectors in columnar layout and accumulates
scores one slab of dimensions at a time, starting with the query's largest-magnitude components.
After each slab, a candidate is pruned if the upper bound given by its remaining squared norm is
below the k-th best score, and the remaining candidates are compacted (de Vries et al., "Efficient
k-NN search on vertically decomposed data", 2002).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.words import expand_ranges

_HIT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
_LONG_MAX = 2**63 - 1
# Doubles represent all scores and score differences exactly if no squared norm exceeds this.
_MAX_EXACT_DOUBLE = 2.0**52


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a top-`k` search, with components quantised to ``floor(scale * x)``.

    The other settings control tile and slab sizes and do not affect the result.
    """

    k: int = 10
    scale: float = 1024
    block_vectors: int = 16_384
    block_queries: int = 8_192
    slab_dimensions: int = 16


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's top `k` vectors by inner product, excluding the vector with the same id.

    Both inputs need ``vec_id`` and an ``embedding`` array; other columns are ignored. Returns
    ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, with ties broken by the smaller
    id. A query with fewer than `k` candidates gets fewer rows.

    Null vectors and vectors with a null or non-finite component are skipped. Shorter vectors,
    including empty ones, are zero-padded. Scores are clamped to the range of a long. Null and
    duplicate ids are handled by `deduplicate_by_id`. If either input is empty, the result is
    empty.
    """
    columns = F.col("vec_id").cast("long"), "embedding"
    vectors, queries = (
        deduplicate_by_id(df.select(*columns), "vec_id") for df in (vectors, queries)
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(queries.count() / config.block_queries))
    vector_blocks = math.ceil(
        max(vectors.count() / config.block_vectors, parallelism / query_blocks)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    tile_keys = "query_block", "vector_block"
    # Re-alias the columns to avoid self-join ambiguity when the queries derive from the vectors.
    column_names = *vectors.columns, *tile_keys
    tiled_queries = queries.select(
        "*", hash_to_block(query_blocks), explode_blocks(vector_blocks)
    ).toDF(*column_names)
    tiled_vectors = vectors.select(
        "*", explode_blocks(query_blocks), hash_to_block(vector_blocks)
    ).toDF(*column_names)
    hits = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_vectors.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, config),
            from_arrow_schema(_HIT_SCHEMA),
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= config.k
    )


class VerticalBlock:
    """A table's valid vectors, sorted by id, quantised and stored with one row per dimension."""

    def __init__(self, rows: pa.Table, config: SearchConfig) -> None:
        rows = rows.sort_by("vec_id")
        embeddings = rows["embedding"].combine_chunks()
        lengths = embeddings.value_lengths().fill_null(0).to_numpy()
        values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        vector_indices, dimensions = expand_ranges(np.zeros_like(lengths), lengths)
        columns = np.zeros((lengths.max(initial=0), len(rows)))
        columns[dimensions, vector_indices] = np.floor(values * config.scale)

        is_valid = np.isfinite(columns).all(axis=0) & embeddings.is_valid().to_numpy(
            zero_copy_only=False
        )
        self.ids = rows["vec_id"].to_numpy()[is_valid]
        self.columns = columns.compress(is_valid, axis=1)
        self.mass = np.square(self.columns).sum(axis=0)

    def use_integers(self) -> None:
        """Switch to Python's arbitrary-precision integers, which are slow but exact."""
        self.columns = np.frompyfunc(int, 1, 1)(self.columns)
        self.mass = np.square(self.columns).sum(axis=0)


def _search_tile(
    query_rows: pa.Table, vector_rows: pa.Table, config: SearchConfig
) -> pa.Table:
    if not len(query_rows) or not len(vector_rows):
        return _HIT_SCHEMA.empty_table()
    queries = VerticalBlock(query_rows, config)
    block = VerticalBlock(vector_rows, config)
    if max(queries.mass.max(initial=0), block.mass.max(initial=0)) > _MAX_EXACT_DOUBLE:
        queries.use_integers()
        block.use_integers()
    hits = {name: [] for name in _HIT_SCHEMA.names}
    for query_index, query_id in enumerate(queries.ids):
        candidates, scores = branch_and_bound(queries, query_index, block, config)
        top_k = np.argsort(-scores, kind="stable")[: config.k]
        hits["query_id"] += [query_id] * len(top_k)
        hits["vec_id"] += block.ids[candidates[top_k]].tolist()
        hits["score"] += [
            max(-_LONG_MAX - 1, min(int(score), _LONG_MAX)) for score in scores[top_k]
        ]
    return pa.table(hits, schema=_HIT_SCHEMA)


def branch_and_bound(
    queries: VerticalBlock, query_index: int, block: VerticalBlock, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and full scores of the vectors not pruned for the query at `query_index`."""
    query = queries.columns[: len(block.columns), query_index]
    columns = block.columns
    dims_by_magnitude = np.argsort(-np.abs(query))
    candidates = np.flatnonzero(block.ids != queries.ids[query_index])
    scores = np.zeros(len(candidates), columns.dtype)
    residual_sq_norms = block.mass[candidates]
    for start in range(0, len(query), config.slab_dimensions):
        remaining_dims = dims_by_magnitude[start:]
        if start and len(candidates) > config.k:
            # Fully scoring the current top k gives a lower bound on the final k-th best score.
            top_k = np.argpartition(scores, -config.k)[-config.k :]
            full_scores = (
                scores[top_k]
                + query[remaining_dims]
                @ columns[np.ix_(remaining_dims, candidates[top_k])]
            )
            score_gap = np.maximum(full_scores.min() - scores, 0)
            keep = (
                score_gap * score_gap
                <= (query[remaining_dims] @ query[remaining_dims]) * residual_sq_norms
            )
            candidates, scores, residual_sq_norms = (
                candidates[keep],
                scores[keep],
                residual_sq_norms[keep],
            )
        slab_dims = remaining_dims[: config.slab_dimensions]
        slab = np.stack([columns[dim].take(candidates) for dim in slab_dims])
        scores += query[slab_dims] @ slab
        residual_sq_norms -= np.square(slab).sum(axis=0)
    return candidates, scores
