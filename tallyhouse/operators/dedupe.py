"""Deduplicate rows by key and find rows with duplicate keys.

These operators use aggregations rather than window functions, so map-side partial aggregation
reduces a hot key to one row per task before the shuffle. Rows that tie on the sort order must be
exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. `aggregates` add or replace columns."""
    return _select_per_key(df, keys, order_by, F.min_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Keep the last row per key, sorted by `order_by`. `aggregates` add or replace columns."""
    return _select_per_key(df, keys, order_by, F.max_by, aggregates)


def descending(column: str) -> Column:
    """Return a descending sort key for an integer column. Unlike negation, this cannot overflow."""
    return F.bitwise_not(column)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column | str, Column | str], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Aggregating each column separately lets Spark use a hash aggregate and column pruning.
        return grouped.agg(
            *(agg_fn(name, order_by[0]).alias(name) for name in value_columns),
            *extra_aggs,
        )
    deduped_df = grouped.agg(
        agg_fn(F.struct(*value_columns), F.struct(*order_by)).alias("_picked"),
        *extra_aggs,
    )
    return deduped_df.select(*keys, "_picked.*", *aggregates)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return every row whose non-null key occurs more than once.

    Adds ``group_size`` and the `aggregates`, computed per key, to each row.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    group_stats = df.groupBy(*keys).agg(F.count("*").alias("group_size"), *extra_aggs)
    return lookup_join(df, group_stats.filter(F.col("group_size") > 1), keys)
