"""Exact quantiles of groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Here values
are counted, ranked across tasks, and only the two ranks around each quantile are selected::

    value_ranks(trips, ["hour"], "duration").groupBy("hour").agg(quantile("duration", 0.5))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_running_aggregates

VALUE_COUNT = "value_count"


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key and distinct value, to be grouped by `keys` for `quantile`.

    ``value_count`` is the number of rows with the value, ``values`` the key's cumulative count up
    to and including it, and ``values_total`` the key's total; nulls are not counted. `extra_aggs`
    are computed per value, which lets a report aggregate its other columns in the same pass.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias(VALUE_COUNT), *extra_aggs
    )
    return with_running_aggregates(
        counts_df, keys, [value_col], values=F.col(VALUE_COUNT)
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate `value_ranks` into a quantile, interpolated linearly at ``probability * (n - 1)``."""
    position = probability * (F.col("values_total") - 1)

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("values") > rank, F.col(value_col))).cast("double")

    lower = value_at_rank(F.floor(position))
    upper = value_at_rank(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
