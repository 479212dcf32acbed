"""Joining a large, skewed table to a smaller one whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyhouse.scratch import checkpoint_with_metrics

BROADCAST_SETTING = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it has at least this share of the rows, so at most 1 / HOT_KEY_SHARE keys are salted.
HOT_KEY_SHARE = 0.002

_SALT = "_salt"


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts_df` to `lookup_df` without sending all rows of a hot key to a single task.

    The lookup is checkpointed and its size estimated. If it fits ``spark.tallyhouse.broadcastBytes``
    it is broadcast and the facts are not shuffled; otherwise the join is salted.
    """
    broadcast_threshold = int(
        facts_df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, bytes=F.sum(_estimate_row_bytes(lookup_df))
    )
    if (metrics["bytes"] or 0) <= broadcast_threshold:
        return facts_df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(facts_df, lookup_df, on, how)


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `facts_df` across all shuffle partitions.

    A first pass over the facts finds the hot keys, and only their lookup rows are replicated. A
    fact row's salt comes from its input partition ID, which unlike a random number stays the same
    when a task is retried.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    num_salts = int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *(F.col(key).cast(facts_df.schema[key].dataType) for key in on)
    )
    # Unlike an empty IN list, an empty array is not optimised away, so all inputs get the same plan.
    is_hot = F.array_contains(
        F.lit(_find_hot_values(facts_df, key_hash)).cast("array<bigint>"), key_hash
    )

    salted_df = facts_df.withColumn(
        _SALT, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt_df = lookup_df.withColumn(
        _SALT, F.when(is_hot, num_salts - 1).otherwise(0)
    )
    replicated_df = max_salt_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), _SALT))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT], how).drop(_SALT)


def _find_hot_values(df: DataFrame, value: Column) -> list[int]:
    """Return the values with at least `HOT_KEY_SHARE` of the rows, using a bounded top-k sketch.

    The sketch also retains rare values, so its results are filtered by count. Tracking four times
    the maximum number of hot values keeps the count error below half of that share.
    """
    max_hot_values = round(1 / HOT_KEY_SHARE)
    top_k = F.call_function(
        "approx_top_k", value, F.lit(max_hot_values), F.lit(4 * max_hot_values)
    )
    value_counts, total_rows = df.agg(top_k, F.count("*")).first()
    return sorted(
        item for item, count in value_counts if count >= HOT_KEY_SHARE * total_rows
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's broadcast size: hash entry, one slot per column and variable-length data."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    size = F.lit(32 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, variable_length_types):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
