"""Row numbers and running aggregates without a window over a whole table or key.

A plain window sends all rows of a key to one task. Here the rows are range-partitioned by key
and sort order, so a hot key spans as many partitions as it needs. Each partition is processed
independently and then adjusted by a one-row aggregate of the preceding partitions.

The relative order of tied rows is unspecified.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

PARTITION_COL = "_slice"
ROW_INDEX_COL = "_row"

# monotonically_increasing_id stores a row's index within its partition in the lowest 33 bits.
_ROW_MASK = (1 << 33) - 1


def sort_with_partition_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df`, adding each row's partition ID and its zero-based index within the partition.

    Ties are broken by input partition, so that even a heavily duplicated row is spread over
    several partitions. Spark resamples the range boundaries each time a plan is executed, so
    checkpoint the result before reusing it.
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .withColumns(
            {PARTITION_COL: F.spark_partition_id(), ROW_INDEX_COL: row_in_partition}
        )
        .drop("_origin")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively from `start` in the given order."""
    sorted_df, metrics = checkpoint_with_metrics(
        sort_with_partition_index(df, order_by), last_slice=F.max(PARTITION_COL)
    )
    preceding_partitions = range(metrics["last_slice"] or 0)
    partition_sizes = (
        dict(sorted_df.groupBy(PARTITION_COL).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in preceding_partitions),
        initial=start,
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(PARTITION_COL)
    ]
    return sorted_df.withColumn(output_col, offset + F.col(ROW_INDEX_COL)).drop(
        PARTITION_COL, ROW_INDEX_COL
    )


def assign_surrogate_keys(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Assign dense IDs from 0 to the distinct non-null values of `column`, in sorted order."""
    return with_global_row_number(
        df.select(column).dropna().distinct(), [column], output_col
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column | str], Column] = F.sum,
    **values: Column,
) -> DataFrame:
    """Add running aggregates within each key; null is treated as a regular key value.

    For each of `values`, column ``<name>`` aggregates the key's values up to and including the
    row, and ``<name>_total`` aggregates all of them. `agg_fn` is ``F.sum``, ``F.min`` or ``F.max``.
    """
    sorted_df = checkpoint(
        sort_with_partition_index(df.withColumns(values), [*keys, *order_by])
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(PARTITION_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggs_df = (
        sorted_df.groupBy(*keys, PARTITION_COL)
        .agg(*(agg_fn(name).alias(name) for name in values))
        .select(
            *keys,
            PARTITION_COL,
            F.lit(-1).alias(ROW_INDEX_COL),
            *(agg_fn(name).over(preceding_window).alias(name) for name in values),
            *(agg_fn(name).over(key_window).alias(f"{name}_total") for name in values),
        )
    )
    # Seed each partition with the aggregate of the preceding ones, as an extra first row.
    running_window = (
        Window.partitionBy(*keys, PARTITION_COL)
        .orderBy(ROW_INDEX_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = [*values, *(f"{name}_total" for name in values)]
    return (
        sorted_df.unionByName(prefix_aggs_df, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(running_window) for name in output_cols})
        .filter(F.col(ROW_INDEX_COL) >= 0)
        .drop(PARTITION_COL, ROW_INDEX_COL)
    )
