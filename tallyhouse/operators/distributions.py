"""Frequency tables, histograms and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.operators.quantiles import VALUE_COUNT, quantile, value_ranks
from tallyhouse.operators.sequences import explode_range
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics


def value_counts(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count each non-null value and add a 1-based ``position`` by descending count, then value."""
    counts = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias(count_column))
    )
    return with_global_row_number(
        counts, [F.desc(count_column), column], "position", start=1
    )


def describe(df: DataFrame, column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles.

    Returns one row per ``statistic`` with its ``value``.
    """
    value = F.col(column).cast("double")
    weight = F.col(VALUE_COUNT)
    count = F.sum(weight)
    ranks, metrics = checkpoint_with_metrics(
        value_ranks(df, [], column), mean=F.try_divide(F.sum(value * weight), count)
    )
    mean = F.lit(metrics["mean"]).cast("double")
    statistics = {
        "count": F.coalesce(count, F.lit(0)).cast("double"),
        "mean": mean,
        "std": F.sqrt(F.try_divide(F.sum(weight * F.pow(value - mean, 2)), count - 1)),
        "min": F.min(value),
        "25%": quantile(column, 0.25),
        "50%": quantile(column, 0.5),
        "75%": quantile(column, 0.75),
        "max": F.max(value),
    }
    summary = ranks.agg(
        *(statistic.alias(name) for name, statistic in statistics.items())
    )
    return summary.unpivot([], list(statistics), "statistic", "value")


def fixed_width_counts(df: DataFrame, column: str, width: int) -> DataFrame:
    """Count the non-negative integers in `column` in bins of size `width`, starting at 0.

    Returns ``range_start``, ``count`` and ``greatest`` (the overall maximum, repeated in every
    row). Empty bins are included.
    """
    counts, metrics = checkpoint_with_metrics(
        df.filter(F.col(column) >= 0)
        .groupBy((floor_div(F.col(column), width) * width).alias("range_start"))
        .agg(F.count("*").alias("count"), F.max(column).alias("greatest")),
        greatest=F.max("greatest"),
    )
    max_value = metrics["greatest"]
    bin_starts = df.sparkSession.range(
        0, 0 if max_value is None else max_value + 1, width
    )
    return (
        bin_starts.toDF("range_start")
        .join(counts, "range_start", "left")
        .fillna(0, "count")
        .withColumn("greatest", F.lit(max_value).cast("long"))
    )


def equal_width_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute histograms of integer columns in one pass; `bins` maps each column to its bin count.

    Bins evenly divide the range from the minimum to the maximum, extended by 0.5 on each side if
    the two are equal. Each bin includes its lower edge, and the last also includes its upper edge.
    Returns ``measure``, ``bin_no``, ``lower_edge``, ``upper_edge`` and ``count``, including empty
    bins.
    """
    frequencies = checkpoint(
        df.unpivot([], list(bins), "measure", "value")
        .dropna()
        .groupBy("measure", "value")
        .count()
    )
    bins_by_measure = F.create_map(
        *(F.lit(item) for pair in bins.items() for item in pair)
    )
    value_ranges = frequencies.groupBy("measure").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        bins_by_measure[F.col("measure")].alias("bins"),
    )
    low = F.col("low")
    high = F.col("high")
    bin_count = F.col("bins")

    # Use integer arithmetic so that a value on a bin edge cannot be rounded into the previous bin.
    offset, span = (
        F.col(name).cast("decimal(20,0)") - low for name in ("value", "high")
    )
    bin_no = F.when(low == high, F.floor(bin_count / 2)).otherwise(
        F.least(F.call_function("div", offset * bin_count, span), bin_count - 1)
    )
    # There is one value range per column and one count per bin, so both are safe to broadcast.
    counts = (
        frequencies.join(F.broadcast(value_ranges), "measure")
        .groupBy("measure", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("count").alias("count"))
    )

    def compute_edge(index: Column) -> Column:
        margin = F.when(low == high, 0.5).otherwise(0.0)
        return low - margin + index * (span.cast("double") + 2 * margin) / bin_count

    return (
        value_ranges.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0), bin_count - 1))
        )
        .join(F.broadcast(counts), ["measure", "bin_no"], "left")
        .select(
            "measure",
            "bin_no",
            compute_edge(F.col("bin_no")).alias("lower_edge"),
            compute_edge(F.col("bin_no") + 1).alias("upper_edge"),
            F.coalesce("count", F.lit(0)).alias("count"),
        )
    )


def chunk_ranges(df: DataFrame, column: str, chunk_size: int) -> DataFrame:
    """Split the sorted non-null values into chunks of `chunk_size` rows and summarize each chunk.

    Returns a 0-based ``chunk_no``, ``count``, ``least`` and ``greatest``. Only the distinct values
    are sorted: each covers a range of row positions, and therefore a range of chunks.
    """
    stop = F.col("values")
    start = stop - F.col(VALUE_COUNT)
    chunk_start = F.col("chunk_no") * chunk_size
    overlap = F.least(stop, chunk_start + chunk_size) - F.greatest(start, chunk_start)
    ranks = value_ranks(df.dropna(subset=[column]), [], column)
    first_chunk = floor_div(start, chunk_size)
    last_chunk = floor_div(stop - 1, chunk_size)
    return (
        explode_range(ranks, first_chunk, last_chunk, "chunk_no")
        .groupBy("chunk_no")
        .agg(
            F.sum(overlap).alias("count"),
            F.min(column).alias("least"),
            F.max(column).alias("greatest"),
        )
    )
