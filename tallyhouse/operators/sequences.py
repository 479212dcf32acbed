"""Operators on ordered rows: previous values, gaps, runs and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    ROW_INDEX_COL,
    PARTITION_COL,
    sort_with_partition_index,
)
from tallyhouse.scratch import checkpoint

# Maximum number of integers that one row explodes to, or that one task handles at a time.
RANGE_BLOCK_SIZE = 1 << 16


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last`, dropping rows with an empty range.

    Long ranges are split into blocks and repartitioned, so no single range overloads a task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.col("_block")
    return (
        df.filter(first <= last)
        .withColumn(
            "_block", F.explode(F.sequence(first, last, F.lit(RANGE_BLOCK_SIZE)))
        )
        .repartition(num_partitions, block)
        .withColumn(
            output_col,
            F.explode(F.sequence(block, F.least(block + (RANGE_BLOCK_SIZE - 1), last))),
        )
        .drop("_block")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of `columns` from the key's preceding row, null for its first.

    `order_col` must be unique within a key and `bucket` a coarser form of it, such as a timestamp's
    date or the row's range partition. This bounds the window per key and bucket, and only the
    first and last row of each bucket enter the window over the whole key.
    """
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(order_col)
    values = F.struct(*columns)
    lagged_df = df.withColumns(
        {
            "previous": F.lag(values).over(bucket_window),
            "_next": F.lead(order_col).over(bucket_window),
        }
    )
    is_first_in_bucket = F.col("previous").isNull()
    cross_bucket_lag = F.lag(values).over(Window.partitionBy(*keys).orderBy(order_col))
    first_rows_df = (
        lagged_df.filter(is_first_in_bucket | F.col("_next").isNull())
        .withColumns({"_opens": is_first_in_bucket, "previous": cross_bucket_lag})
        .filter("_opens")
        .drop("_opens")
    )
    return (
        lagged_df.filter(~is_first_in_bucket).unionByName(first_rows_df).drop("_next")
    )


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Find each key's ranges of missing integers between its minimum and maximum `index_col`.

    Returns the keys, ``first_missing`` and ``last_missing``. Indexes are packed into 64-bit bitmaps
    before the shuffle, and the cost of a gap is independent of its length.
    """
    bitmaps_df = df.groupBy(*keys, F.col(index_col).bitwiseAND(-64).alias("base")).agg(
        F.expr(f"bit_or(shiftleft(1L, int(`{index_col}` & 63)))").alias("bits")
    )
    bitmaps_df = checkpoint(sort_with_partition_index(bitmaps_df, [*keys, "base"]))
    bits = F.col("bits")
    # Most bitmaps are full, in which case only bits 0 and 63 can be range boundaries.
    offsets = F.sequence(F.lit(0), F.lit(63), F.when(bits == -1, 63).otherwise(1))

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        boundary_offsets = F.filter(
            offsets, lambda bit: F.getbit(boundary_bits, bit) == 1
        )
        return F.transform(boundary_offsets, lambda bit: F.col("base") + bit)

    range_starts = find_boundaries(F.shiftleft(bits, 1)).alias("first")
    range_ends = find_boundaries(F.shiftrightunsigned(bits, 1)).alias("last")
    present_ranges_df = bitmaps_df.select(
        *keys, PARTITION_COL, F.inline(F.arrays_zip(range_starts, range_ends))
    )
    return (
        with_previous_row(
            present_ranges_df, keys, "first", F.col(PARTITION_COL), ["last"]
        )
        .filter(F.col("previous.last") + 1 < F.col("first"))
        .select(
            *keys,
            (F.col("previous.last") + 1).alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
        )
    )


def value_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with an equal, non-null `value_col` into runs.

    Returns the keys, ``run_no`` from 1, the value, ``row_count``, and ``run_start`` and
    ``next_start``: the first `order_by` column at the start of this run and the next. Rows with a
    null key are dropped, and ties in the sort order are broken by value.

    The rows are shuffled once. Spark reads `df` one more time to sample the range boundaries.
    """
    input_df = df.select(*keys, value_col, *order_by)
    for key in keys:
        input_df = input_df.filter(F.col(key).isNotNull())
    # Gaps and islands: sorting a partition by value shifts each run of a value by a distinct offset.
    partial_runs_df = checkpoint(
        sort_with_partition_index(input_df, [*keys, *order_by, value_col])
        .sortWithinPartitions(*keys, value_col, ROW_INDEX_COL)
        .withColumn("_moved", F.monotonically_increasing_id() - F.col(ROW_INDEX_COL))
        .groupBy(*keys, PARTITION_COL, value_col, "_moved")
        .agg(
            F.min(ROW_INDEX_COL).alias(ROW_INDEX_COL),
            F.min(order_by[0]).alias("_start"),
            F.count("*").alias("_rows"),
        )
    )

    # Only keys that start a partition can span partitions. All other keys' runs are already complete.
    boundary_keys_df = F.broadcast(
        partial_runs_df.filter(F.col(ROW_INDEX_COL) == 0).select(*keys)
    )
    key_window = Window.partitionBy(*keys).orderBy(ROW_INDEX_COL)
    complete_runs_df = partial_runs_df.join(
        boundary_keys_df, list(keys), "left_anti"
    ).select(
        *keys,
        F.row_number().over(key_window).cast("long").alias("run_no"),
        value_col,
        F.col("_rows").alias("row_count"),
        F.col("_start").alias("run_start"),
        F.lead("_start").over(key_window).alias("next_start"),
    )
    boundary_runs_df = partial_runs_df.join(boundary_keys_df, list(keys), "left_semi")
    return complete_runs_df.unionByName(
        _merge_runs_across_partitions(boundary_runs_df, keys, value_col)
    )


def _merge_runs_across_partitions(
    partial_runs_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `value_runs` for keys that start a partition; a partition has at most two of them."""
    # A run that crosses a partition boundary is split into partial runs, which must share a number.
    cross_partition_window = Window.partitionBy(*keys).orderBy(PARTITION_COL)
    continues_run = (
        F.col("_opening")
        .eqNullSafe(F.lag("_closing").over(cross_partition_window))
        .cast("int")
    )
    cumulative_runs = F.sum(F.col("_pieces") - F.col("_continued")).over(
        cross_partition_window
    )
    partition_offsets_df = (
        partial_runs_df.groupBy(*keys, PARTITION_COL)
        .agg(
            F.count("*").alias("_pieces"),
            F.min("_start").alias("_start"),
            F.min_by(value_col, ROW_INDEX_COL).alias("_opening"),
            F.max_by(value_col, ROW_INDEX_COL).alias("_closing"),
        )
        .withColumn("_continued", continues_run)
        .select(
            *keys,
            PARTITION_COL,
            (cumulative_runs - F.col("_pieces")).alias("_runs_before"),
            F.lead("_start").over(cross_partition_window).alias("_next_slice"),
        )
    )

    partition_window = Window.partitionBy(*keys, PARTITION_COL).orderBy(ROW_INDEX_COL)
    return (
        partial_runs_df.join(F.broadcast(partition_offsets_df), [*keys, PARTITION_COL])
        .withColumns(
            {
                "run_no": F.col("_runs_before") + F.row_number().over(partition_window),
                "_next": F.coalesce(
                    F.lead("_start").over(partition_window), "_next_slice"
                ),
            }
        )
        .groupBy(*keys, "run_no", value_col)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.min("_start").alias("run_start"),
            F.max_by("_next", PARTITION_COL).alias("next_start"),
        )
    )


def with_streak(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add ``streak``, an ID shared by a key's rows on consecutive dates.

    `df` must have one row per key and date, so the number of dates bounds the window size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("streak", F.unix_date(date_col) - row_number)


def join_as_of(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add to each row the value columns of its key's latest change on or before its date.

    Both sides must have one row per key and date, so the number of dates bounds the window size.
    No row is ever matched with more than one change.
    """
    value_cols = [name for name in changes_df.columns if name not in (*keys, date_col)]
    timeline_df = df.unionByName(
        changes_df.select(*keys, date_col, F.struct(*value_cols).alias("_change")),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_change").isNull()
    changes_first_window = Window.partitionBy(*keys).orderBy(date_col, is_left_row)
    running_window = changes_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline_df.withColumn(
            "_latest", F.last("_change", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )
