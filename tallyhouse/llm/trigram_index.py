"""A trigram index that prefilters documents for regular expression matching.

Each pattern is compiled to a Boolean query over byte trigrams that any matching text must satisfy
(Cox, "Regular expression matching with a trigram index", 2012). Queries are case-insensitive and
unsupported syntax adds no constraint, so false positives are possible but false negatives are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import id_bitmask, id_bitmap_block, create_literal_table

# Subpatterns that exceed these limits are not expanded into literals.
_MAX_EXPANSIONS = 32
_MAX_CLASS_SIZE = 8

# Syntax that Java and Python interpret differently: Unicode or comment mode, \v, octal escapes,
# and nested or intersected character classes.
_DIALECT_DIFFERENCES = re.compile(
    r"\(\?[a-z]*[ux]|\\[v0]|&&|\[\^?\]?(?:\\.|[^\]\\])*\["
)


class TrigramQuery(NamedTuple):
    """An AND (if `needs_all`) or OR of `parts`, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(needs_all=True, parts=())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that all matches of `pattern` satisfy; `MATCH_ALL` if no trigram is required."""
    if _DIALECT_DIFFERENCES.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build posting lists for the given lowercase trigrams over the full text of each document.

    Each posting list is split into bitmaps: ``documents`` marks which of the 64 ids in ``block``
    contain the ``trigram``. This keeps a trigram found in every document from becoming a hot key.
    """
    case_variants = [
        ("".join(chars), trigram)
        for trigram in sorted(trigrams)
        for chars in product(*(sorted({char, char.upper()}) for char in trigram))
    ]
    trigram_lookup = create_literal_table(
        docs.sparkSession, case_variants, "spelling string, trigram string"
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    positions = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    exploded = texts.withColumn("place", F.explode_outer(positions))
    # The join is probed once per byte of text, and Spark looks up integer keys several times faster
    # than binary keys. The hash has no collisions among inputs of up to three bytes.
    text_trigram = F.substr("bytes", "place", F.lit(3))
    join_condition = F.xxhash64(text_trigram) == F.xxhash64(
        F.col("spelling").cast("binary")
    )
    return (
        exploded.join(F.broadcast(trigram_lookup), join_condition)
        .groupBy("trigram", id_bitmap_block("doc_id").alias("block"))
        .agg(F.bit_or(id_bitmask("doc_id")).alias("documents"))
    )


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the ``names`` of the matching queries."""
    trigram_bitmaps = F.map_from_entries(
        F.collect_list(F.struct("trigram", "documents"))
    )
    blocks = postings.groupBy("block").agg(trigram_bitmaps.alias("lists"))
    query_bitmaps = F.map_from_arrays(
        F.lit(list(queries)), F.array(*map(_query_to_bitmap, queries.values()))
    )
    query_bitmaps = query_bitmaps.cast("map<string, bigint>")
    hits = blocks.select("block", F.explode(query_bitmaps).alias("name", "documents"))
    bits = hits.filter("documents != 0").withColumn(
        "bit", F.explode(F.lit(list(range(64))))
    )
    doc_id = F.shiftleft("block", 6) + F.col("bit")
    by_document = bits.filter(F.getbit("documents", "bit") == 1).groupBy(
        doc_id.alias("doc_id")
    )
    return by_document.agg(F.collect_list("name").alias("names"))


def _query_to_bitmap(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("lists", F.lit(query)), F.lit(0))
    bitwise_op = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return reduce(bitwise_op, map(_query_to_bitmap, query.parts))


def _combine_queries(
    needs_all: bool, parts: Iterable[TrigramQuery | str]
) -> TrigramQuery:
    parts = list(dict.fromkeys(parts))
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts = [part for part in parts if part != MATCH_ALL]
    is_single_query = len(parts) == 1 and isinstance(parts[0], TrigramQuery)
    return parts[0] if is_single_query else TrigramQuery(needs_all, tuple(parts))


def _any_literal_query(literals: set[str]) -> TrigramQuery:
    """Build an OR query over `literals`, dropping any that contain another one as redundant."""
    minimal_literals = sorted(
        s for s in literals if not any(other in s for other in literals - {s})
    )
    trigram_lists = (
        [s[i : i + 3] for i in range(len(s) - 2)] for s in minimal_literals
    )
    return _combine_queries(
        False, (_combine_queries(True, trigrams) for trigrams in trigram_lists)
    )


def _sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Greedily expand consecutive regex items into literal runs and AND the queries for each run."""
    clauses, current_run = [], {""}
    for item in items:
        literals = _expand_literals(item)
        if extended_run := _concatenate(current_run, literals):
            current_run = extended_run
            continue
        clauses += [
            _any_literal_query(current_run),
            MATCH_ALL if literals else _inner_query(item),
        ]
        current_run = literals or {""}
    return _combine_queries(True, [*clauses, _any_literal_query(current_run)])


def _inner_query(item: tuple) -> TrigramQuery:
    match item:
        case syntax.SUBPATTERN, (*_, body):
            return _sequence_query(body)
        case syntax.BRANCH, (_, branches):
            return _combine_queries(False, map(_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, _, body) if (
            min_count > 0
        ):
            return _sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _expand_literals(item: tuple) -> set[str] | None:
    """Return the lowercased ASCII strings that `item` matches, or None if they cannot be enumerated."""
    match item:
        case syntax.LITERAL, code if code < 0x80:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_CLASS_SIZE:
            return _expand_alternatives(
                [[(syntax.LITERAL, code)] for code in range(low, high + 1)]
            )
        case syntax.IN, members if len(members) <= _MAX_CLASS_SIZE:
            return _expand_alternatives([[member] for member in members])
        case syntax.SUBPATTERN, (*_, body):
            return _expand_alternatives([body])
        case syntax.BRANCH, (_, branches):
            return _expand_alternatives(branches)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= 3
        ):
            return _expand_alternatives(
                [list(body) * count for count in range(min_count, max_count + 1)]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return None


def _expand_alternatives(sequences: Iterable[Iterable[tuple]]) -> set[str] | None:
    expansions = [
        reduce(_concatenate, map(_expand_literals, items), {""}) for items in sequences
    ]
    return None if None in expansions else set().union(*expansions)


def _concatenate(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
