"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

Two documents agree in a signature coordinate with a probability equal to the Jaccard similarity
of their shingle sets, so similar documents collide in at least `min_matches` coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each document under all its (coordinate, value) pairs and count the posting lists.
3. Skip each document's ``min_matches - 1`` longest posting lists. A pair with enough collisions
   must still share one of the remaining lists (the prefix), while boilerplate is filtered out.
4. For pairs that share a list, count the other collisions by probing the signatures instead of
   merging the skipped lists. Pairs that meet the threshold form *candidate clusters*.
5. Within each cluster, verify the pairs that meet the threshold against their full shingle sets.

Steps 4 and 5 emit spanning forests of bounded tiles, never all pairs; see `linking`. A long
posting list that stays disconnected in step 4 becomes one candidate cluster, deferring its
collision checks to step 5. A large cluster that stays disconnected there is split by its rare
shingles; see `prefix_filter`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest, xxh32_intdigest

from tallyhouse.llm.corpus import join_sparse, find_exact_duplicates, deduplicate_by_id
from tallyhouse.llm.linking import PairMatcher, link_within_groups
from tallyhouse.llm.prefix_filter import link_by_rare_shingles, rank_shared_postings
from tallyhouse.llm.words import (
    RollingHash,
    Words,
    expand_ranges,
    flatten_bytes,
    split_batches,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.scratch import checkpoint

# Maximum number of (shingle, coordinate) combinations hashed per batch.
_HASH_BATCH_SIZE = 1 << 18

# A sketch stores the lowest byte of each coordinate, so it never undercounts collisions.
_SKETCH_FIELDS = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "sketch": pa.binary()}
_SIGNATURE_SCHEMA = pa.schema(
    _SKETCH_FIELDS | {"digest": pa.binary(), "signature": pa.list_(pa.int32())}
)
_TILE_FIELDS = {"tile": pa.int64(), "component": pa.int64()}
_SHINGLE_SCHEMA = pa.schema(
    _TILE_FIELDS | _SKETCH_FIELDS | {"shingles": pa.large_binary()}
)
_HASH_LIST_SCHEMA = pa.schema({"doc_id": pa.int64(), "hashes": pa.list_(pa.int64())})


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    `miss_rate` bounds the false negative probability for a pair at exactly `similarity`; more
    similar pairs are missed far less often. A block holds about `block_documents` documents or
    `block_shingles` shingles; these two bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 1_000_000

    @property
    def threshold(self) -> Fraction:
        """The similarity as an exact fraction, to avoid rounding errors at the threshold."""
        return Fraction(str(self.similarity))

    @property
    def min_matches(self) -> int:
        """The highest collision count that can be required without exceeding the miss rate."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1,
            sum(
                miss_probability <= self.miss_rate
                for miss_probability in accumulate(binomial_pmf)
            ),
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near duplicates.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, ASCII-lowercased
    and hashed to 64 bits; a shorter text is a single shingle. Two documents are linked if the
    Jaccard similarity of their sets is at least `similarity`.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``kept`` (true for that document). Null or blank text has no shingles and is never linked.
    Null and duplicate ids are handled by `deduplicate_by_id`; other columns are ignored. Texts are
    never truncated, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    compute_signatures = partial(
        _compute_shingle_features, schema=_SIGNATURE_SCHEMA, settings=settings
    )
    signatures = checkpoint(
        docs.mapInArrow(compute_signatures, from_arrow_schema(_SIGNATURE_SCHEMA))
    )
    non_empty = signatures.where("n_shingles > 0")
    exact_duplicates = find_exact_duplicates(non_empty)
    candidates = _find_candidate_clusters(
        join_sparse(non_empty, exact_duplicates, "left_anti"), settings
    )
    labels = connected_components(
        _verify_candidate_edges(candidates, docs, settings).union(exact_duplicates)
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    clusters = salted_join(labels, min_ids, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return signatures.join(clusters, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _find_candidate_clusters(
    signatures: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Group documents into connected components of pairs with enough signature collisions."""
    document_load = F.lit(1 / settings.block_documents)
    matches = link_within_groups(
        _prefix_postings(signatures, settings).withColumn("load", document_load),
        signatures.select(*_SKETCH_FIELDS),
        PairMatcher(partial(_build_collision_matcher, settings=settings)),
        link_loose=lambda postings: postings.select("component", "core").toDF("a", "b"),
    )
    members = (
        connected_components(matches).toDF("doc_id", "group").join(signatures, "doc_id")
    )
    load = F.greatest(document_load, F.col("n_shingles") / settings.block_shingles)
    return checkpoint(
        members.select("group", "doc_id", F.least(load, F.lit(1.0)).alias("load"))
    )


def _verify_candidate_edges(
    candidates: DataFrame, docs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return edges connecting the members of each cluster whose full shingle sets are similar."""
    matcher = PairMatcher(
        partial(_build_jaccard_matcher, settings=settings),
        partial(_compute_shingle_features, schema=_SHINGLE_SCHEMA, settings=settings),
    )

    def link_unresolved(unresolved_docs: DataFrame) -> DataFrame:
        texts = join_sparse(docs, unresolved_docs, "left_semi")
        compute_hashes = partial(
            _compute_shingle_features, schema=_HASH_LIST_SCHEMA, settings=settings
        )
        shingle_sets = checkpoint(
            texts.mapInArrow(compute_hashes, from_arrow_schema(_HASH_LIST_SCHEMA))
        )
        return link_by_rare_shingles(
            unresolved_docs, shingle_sets, texts, matcher, settings.threshold
        )

    candidate_docs = join_sparse(docs, candidates, "left_semi")
    return link_within_groups(candidates, candidate_docs, matcher, link_unresolved)


def _prefix_postings(signatures: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return a row for each ``doc_id`` and shared posting list (``group``) in its prefix."""
    posting_key = F.col("value").cast("long") * settings.coordinates + F.col(
        "coordinate"
    )
    postings = signatures.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    ranked = rank_shared_postings(postings.select("doc_id", posting_key.alias("group")))
    return checkpoint(ranked.where(F.col("rank") >= settings.min_matches).drop("rank"))


def _compute_shingle_features(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the columns of `schema`, computed from each text's shingle set or passed through."""
    seeds = range(settings.coordinates)
    multipliers = np.array(
        [xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
    )
    for batch in split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
        signatures = [
            _compute_signature(shingles, multipliers) for shingles in shingle_sets
        ]
        columns = batch.drop_columns("text").to_pydict() | {
            "n_shingles": map(len, shingle_sets),
            "digest": map(xxh3_128_digest, shingle_sets),
            "shingles": (shingles.tobytes() for shingles in shingle_sets),
            "hashes": (shingles.view(np.int64) for shingles in shingle_sets),
            "signature": signatures,
            "sketch": (
                signature.astype(np.uint8).tobytes() for signature in signatures
            ),
        }
        yield pa.record_batch(
            [list(columns[name]) for name in schema.names], schema=schema
        )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - widths + 1
    doc_indices, starts = expand_ranges(words.first, shingle_counts)
    hashes = RollingHash(words.hashes()).between(starts, starts + widths[doc_indices])
    sorted_runs = map(np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1]))
    return [
        np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in sorted_runs
    ]


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature with one coordinate per multiplier.

    Each multiplier permutes the low 32 bits of the hashes, and the coordinate is the high 32 bits
    of the shingle with the minimum. Unlike the minimum itself, that value is uniformly
    distributed, so long texts do not collide by chance.
    """
    if not len(shingles):
        return np.empty(0, np.int32)
    low_bits = shingles.astype(np.uint32)
    step = max(1, _HASH_BATCH_SIZE // len(shingles))
    min_indices = [
        (multipliers[start : start + step, None] * low_bits).argmin(axis=1)
        for start in range(0, len(multipliers), step)
    ]
    return (shingles[np.concatenate(min_indices)] >> 32).astype(np.int32)


def _build_collision_matcher(rows: pa.RecordBatch, settings: MinHashConfig) -> Callable:
    """Build a predicate for pairs that pass the size filter and have enough collisions."""
    sizes = rows["n_shingles"].to_numpy()
    sketches = flatten_bytes(rows["sketch"])[0].reshape(len(rows), settings.coordinates)
    numerator, denominator = settings.threshold.as_integer_ratio()
    min_matches = settings.min_matches

    def has_enough_collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mask = denominator * np.minimum(sizes[a], sizes[b]) >= numerator * np.maximum(
            sizes[a], sizes[b]
        )
        collisions = np.count_nonzero(sketches[a[mask]] == sketches[b[mask]], axis=1)
        mask[mask] = collisions >= min_matches
        return mask

    return has_enough_collisions


def _build_jaccard_matcher(rows: pa.RecordBatch, settings: MinHashConfig) -> Callable:
    """Build a predicate for pairs that have enough collisions and meet the Jaccard threshold."""
    has_enough_collisions = _build_collision_matcher(rows, settings)
    data, offsets = flatten_bytes(rows["shingles"])
    shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    sizes = rows["n_shingles"].to_numpy()
    max_overlaps = _count_shared_shingles(shingle_sets, rows["tile"].to_numpy())
    numerator, denominator = settings.threshold.as_integer_ratio()

    def are_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    def verify_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mask = (denominator + numerator) * np.minimum(
            max_overlaps[a], max_overlaps[b]
        ) >= numerator * (sizes[a] + sizes[b])
        mask[mask] = has_enough_collisions(a[mask], b[mask])
        mask[mask] = [
            are_similar(shingle_sets[i], shingle_sets[j])
            for i, j in zip(a[mask], b[mask])
        ]
        return mask

    return verify_pairs


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], tiles: np.ndarray
) -> np.ndarray:
    """Count each set's shingles that recur in its tile, an upper bound on any pairwise overlap."""
    tile_starts = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
    shared_counts = []
    for start, end in pairwise([0, *tile_starts, len(shingle_sets)]):
        tile_sets = shingle_sets[start:end]
        distinct, counts = np.unique(np.concatenate(tile_sets), return_counts=True)
        shared_counts += [
            np.count_nonzero(counts[distinct.searchsorted(shingles)] > 1)
            for shingles in tile_sets
        ]
    return np.array(shared_counts)
