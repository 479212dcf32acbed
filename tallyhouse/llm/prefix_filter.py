"""Prefix filtering: rank posting lists and link large candidate clusters by their rare shingles.

Pages generated from the same template collide in most MinHash coordinates even when no pair meets
the similarity threshold, so signatures cannot distinguish them. Their rarest shingles can (Xiao
et al., "Efficient similarity joins for near duplicate detection", 2008).

At similarity ``t``, sets of sizes ``m`` and ``n`` have at least ``t / (1 + t) * (m + n)`` shingles
in common. If each set ranks its shingles by descending frequency, the rarest shared shingle has at
least that rank in both. Postings of lower rank can be pruned without losing an edge, which removes
the template's posting lists.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.linking import (
    PairMatcher,
    link_to_hubs,
    link_within_groups,
    with_components,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.scratch import checkpoint


def rank_shared_postings(postings: DataFrame) -> DataFrame:
    """Drop singleton posting lists (``group``) and ``rank`` the rest per document, longest first."""
    shared_groups = postings.groupBy("group").count().filter("count > 1")
    longest_first = Window.partitionBy("doc_id").orderBy(F.desc("count"), "group")
    shared_postings = salted_join(postings, shared_groups, ["group"])
    return shared_postings.select(
        *postings.columns, F.row_number().over(longest_first).alias("rank")
    )


def link_by_rare_shingles(
    unresolved_docs: DataFrame,
    shingle_sets: DataFrame,
    texts: DataFrame,
    test: PairMatcher,
    similarity: Fraction,
) -> DataFrame:
    """Return the edges needed to complete the connected components of `unresolved_docs`.

    `unresolved_docs` has ``doc_id``, ``component`` and ``load``. `shingle_sets` has those
    documents' shingle ``hashes``, and `texts` has the columns that `test` reads. Members of long
    posting lists are first compared with their hub, which resolves pages that are similar to the
    bare template but not to each other.
    """
    loads = unresolved_docs.select("doc_id", "load")
    postings = checkpoint(
        build_rare_shingle_postings(shingle_sets, similarity).join(loads, "doc_id")
    )
    hub_members = postings.select(
        F.col("hub").alias("group"), "doc_id", "load"
    ).distinct()
    hub_edges = checkpoint(link_to_hubs(hub_members, texts, test))
    known_edges = hub_edges.union(unresolved_docs.select("doc_id", "component"))
    remaining_postings = _find_cross_component_lists(
        with_components(postings, known_edges)
    )
    return hub_edges.unionByName(
        link_within_groups(checkpoint(remaining_postings), texts, test)
    )


def build_rare_shingle_postings(
    shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Index each ``doc_id`` by the shingles (``group``) that could be the rarest shared in a match.

    A posting list's ``hub`` is the smallest document that could be the smaller side of such a match.
    """
    numerator, denominator = similarity.as_integer_ratio()
    size = F.col("size")

    def meets_overlap_bound(other_size: Column) -> Column:
        return (denominator + numerator) * F.col("rank").cast("long") >= numerator * (
            size + other_size
        )

    with_sizes = shingle_sets.withColumn("size", F.size("hashes").cast("long"))
    ranked = rank_shared_postings(
        with_sizes.select("doc_id", "size", F.explode("hashes").alias("group"))
    )
    prefixes = checkpoint(
        ranked.filter(denominator * F.col("rank").cast("long") >= numerator * size)
    )
    smallest_doc = F.min(F.struct("size", "doc_id")).alias("hub")
    hubs = prefixes.filter(meets_overlap_bound(size)).groupBy("group").agg(smallest_doc)
    candidates = salted_join(prefixes, hubs, ["group"]).filter(
        meets_overlap_bound(F.col("hub.size"))
    )
    return candidates.select("group", "doc_id", F.col("hub.doc_id").alias("hub"))


def _find_cross_component_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components, deduplicated by member set."""
    group_stats = postings.groupBy("group").agg(
        (F.min("component") != F.max("component")).alias("spans"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        F.min("doc_id").alias("first"),
    )
    distinct_groups = (
        group_stats.filter("spans")
        .groupBy("members", "first")
        .agg(F.min("group").alias("group"))
    )
    members = postings.select("group", "doc_id", "load")
    return salted_join(members, distinct_groups.select("group"), ["group"], "left_semi")
