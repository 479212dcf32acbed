"""Reproducible random samples of an exact size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, or all rows of a smaller group.

    Each row's unique `id_col` is hashed with `seed`, and the lowest hashes are selected. A first
    pass counts hashes in power-of-two buckets to find the cutoff, so only about twice
    `sample_size` rows per group are shuffled and ranked. `df` is read twice.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    hashed_df = df.withColumns(
        {"_ticket": row_hash, "_level": F.floor(F.log2(row_hash + 1.0))}
    )

    bucket_window = Window.partitionBy(*keys).orderBy("_level")
    preceding_count = F.sum("count").over(bucket_window) - F.col("count")
    candidate_buckets_df = (
        hashed_df.groupBy(*keys, "_level")
        .count()
        .withColumn("_lower", preceding_count)
        .filter(F.col("_lower") < sample_size)
        .select(*keys, "_level")
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_ticket", id_col))
    return (
        lookup_join(hashed_df, candidate_buckets_df, [*keys, "_level"], "left_semi")
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= sample_size)
        .select(*df.columns)
    )
