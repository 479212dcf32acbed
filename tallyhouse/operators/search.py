"""Exact substring and edit-distance matching as equi-joins.

Comparing every term with every name is a cross join. Both operators instead join on a substring
that any match must share, and then verify the candidate pairs against the full strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_LENGTH = 4


def substring_join(
    terms_df: DataFrame, term_col: str, names_df: DataFrame, name_col: str
) -> DataFrame:
    """Join each term to every name that contains it, returning each pair of rows once.

    A name that contains a term also contains the term's prefix, which is the join key. Names are
    indexed by all their n-grams up to the prefix length, so shorter terms are matched too.
    """
    name = F.col(name_col)
    start_positions = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def extract_ngrams(length: int) -> Column:
        return F.transform(
            start_positions, lambda start: F.substring(name, start, length)
        )

    ngrams = F.array_distinct(F.concat(*map(extract_ngrams, range(_PREFIX_LENGTH + 1))))
    index_df = names_df.filter(name.isNotNull()).withColumn(
        "_anchor", F.explode(ngrams)
    )
    return (
        terms_df.withColumn("_anchor", F.substring(term_col, 1, _PREFIX_LENGTH))
        .join(index_df, "_anchor")
        .filter(name.contains(F.col(term_col)))
        .drop("_anchor")
    )


def edit_distance_join(
    terms_df: DataFrame,
    term_col: str,
    names_df: DataFrame,
    name_col: str,
    max_distance: int,
) -> DataFrame:
    """Join terms and names within `max_distance` edits of each other, adding ``distance``.

    Each name is split into ``max_distance + 1`` segments, so at least one appears unchanged in any
    matching term, near its original position (Li et al., "Pass-Join", 2011). A pair is returned
    once for each matching segment.
    """
    num_segments = max_distance + 1

    def build_segment_key(
        text_col: str, name_length: Column, segment_index: Column, shift: Column
    ) -> Column:
        start = F.floor(name_length * segment_index / num_segments).cast("int")
        stop = F.floor(name_length * (segment_index + 1) / num_segments).cast("int")
        segment = F.substring(text_col, start + shift + 1, stop - start)
        return F.struct(
            name_length.alias("length"),
            segment_index.alias("number"),
            segment.alias("piece"),
        )

    index_df = names_df.withColumn(
        "_number", F.explode(F.lit(list(range(num_segments))))
    ).select(
        *names_df.columns,
        build_segment_key(
            name_col, F.length(name_col), F.col("_number"), F.lit(0)
        ).alias("_segment"),
    )

    # Some unchanged segment has no more edits than segments before it, and likewise after it.
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        [length_diff, segment_index, shift]
        for length_diff in offsets
        for segment_index in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    ]
    length_diff, segment_index, shift = (F.col("_placement")[i] for i in range(3))
    probes_df = terms_df.withColumn("_placement", F.explode(F.lit(alignments))).select(
        *terms_df.columns,
        build_segment_key(
            term_col, F.length(term_col) - length_diff, segment_index, shift
        ).alias("_segment"),
    )
    return (
        probes_df.join(index_df, "_segment")
        .withColumn("distance", F.levenshtein(term_col, name_col, max_distance))
        .filter(F.col("distance") >= 0)
        .drop("_segment")
    )
