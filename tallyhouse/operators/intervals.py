"""Counting overlapping time intervals without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import DAY, epoch_seconds, from_epoch_seconds

_TICKS_PER_BLOCK = 1024


def concurrency_at_events(
    df: DataFrame, keys: Sequence[str], time_col: str, duration_seconds: int
) -> DataFrame:
    """Count concurrent events, where each event stays active for `duration_seconds`.

    Returns one row per key and distinct `time_col` with its ``event_count`` and ``load``, the
    number of active events, including those starting at that time. Events are pre-aggregated per
    second and windowed in blocks of at least a day, which bounds the window size for hot keys.
    """
    block_seconds = max(DAY, duration_seconds)
    second = F.col("_second")
    start_block = floor_div(second, block_seconds)
    end_block = floor_div(second + (duration_seconds - 1), block_seconds)
    block_window = Window.partitionBy(*keys, "_block").orderBy(second)

    def cumulative_count(offset: int) -> Column:
        return F.sum("event_count").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        df.groupBy(*keys, time_col)
        .agg(F.count("*").alias("event_count"))
        .withColumn("_second", epoch_seconds(F.col(time_col)))
        .withColumn("_block", F.explode(F.sequence(start_block, end_block)))
        .withColumn(
            "load",
            cumulative_count(0)
            - F.coalesce(cumulative_count(-duration_seconds), F.lit(0)),
        )
        .filter(F.col("_block") == start_block)
        .drop("_second", "_block")
    )


def totals_at_ticks(
    df: DataFrame,
    start_col: str,
    end_col: str,
    step_seconds: int,
    count: str,
    **weights: Column,
) -> DataFrame:
    """Count the intervals ``[start_col, end_col)`` active at each tick, `step_seconds` apart.

    Returns every covered ``instant`` with the number of intervals, in column `count`, and the sum
    of each of the integer `weights`. An interval becomes a positive and a negative delta in each
    block of ticks that it overlaps, so the cost barely grows with its length.
    """
    weights = {count: F.lit(1), **weights}

    def ceil_to_tick(time_col: str) -> Column:
        return floor_div(
            epoch_seconds(F.col(time_col)) + (step_seconds - 1), step_seconds
        )

    first = F.col("_first")
    stop = F.col("_stop")
    block = F.col("_block")
    tick = F.col("_tick")
    blocks = F.sequence(
        floor_div(first, _TICKS_PER_BLOCK), floor_div(stop - 1, _TICKS_PER_BLOCK)
    )

    def build_delta(at_tick: Column, sign: int) -> Column:
        return F.struct(
            at_tick.alias("_tick"),
            *((sign * F.col(name)).alias(name) for name in weights),
        )

    start_delta = build_delta(F.greatest(first, block * _TICKS_PER_BLOCK), 1)
    end_delta = build_delta(F.least(stop, (block + 1) * _TICKS_PER_BLOCK), -1)
    deltas_df = (
        df.withColumns(
            {
                "_first": ceil_to_tick(start_col),
                "_stop": ceil_to_tick(end_col),
                **weights,
            }
        )
        .filter(first < stop)
        .withColumn("_block", F.explode(blocks))
        .select(block, F.inline(F.array(start_delta, end_delta)))
        .groupBy(block, tick)
        .agg(*(F.sum(name).alias(name) for name in weights))
    )

    block_window = Window.partitionBy(block).orderBy(tick)
    running_totals = {name: F.sum(name).over(block_window) for name in weights}
    return (
        deltas_df.withColumns(
            {**running_totals, "_stop": F.lead(tick).over(block_window)}
        )
        .filter(F.col(count) > 0)
        .withColumn("_tick", F.explode(F.sequence(tick, stop - 1)))
        .select(from_epoch_seconds(tick * step_seconds).alias("instant"), *weights)
    )
