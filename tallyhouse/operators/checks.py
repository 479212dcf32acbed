"""Data quality checks. Parquet enforces no constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallyhouse.scratch import checkpoint_with_metrics


class ConstraintViolation(ValueError):
    """Raised when rows to be written contain a missing value or a duplicate primary key."""


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a predicate that is true where the column is null or NaN."""
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return F.col(column).isNull() | F.isnan(column)
    return F.col(column).isNull()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, (~is_missing(df, column) for column in df.columns)))


def missing_value_counts(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Count the missing and unparseable values of every column in one pass.

    A value is unparseable if it is present but its column's entry in `conversions` returns null.
    Returns ``column_name``, ``row_count``, ``null_count`` and ``unreadable_count``.
    """

    def build_column_stats(column: str) -> Column:
        missing = is_missing(df, column)
        converted = conversions.get(column, F.col(column))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(missing).alias("null_count"),
            F.count_if(~missing & converted.isNull()).alias("unreadable_count"),
        )

    return df.agg(
        F.array(*map(build_column_stats, df.columns)).alias("reports")
    ).select(F.inline("reports"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null or NaN are ignored."""
    counts = (
        drop_incomplete_rows(df.select(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def checked(df: DataFrame, table: str, primary_key: Sequence[str] = ()) -> DataFrame:
    """Checkpoint `df`, raising `ConstraintViolation` on missing values or duplicate keys."""
    counts = {
        f"gaps_{i}": F.count_if(is_missing(df, name))
        for i, name in enumerate(df.columns)
    }
    df, metrics = checkpoint_with_metrics(df, **counts)
    if missing_counts := {
        name: metrics[key] for name, key in zip(df.columns, counts) if metrics[key]
    }:
        raise ConstraintViolation(f"{table} has missing values: {missing_counts}")
    if primary_key and (duplicate := find_duplicate_keys(df, primary_key).first()):
        raise ConstraintViolation(
            f"{table} repeats its primary key: {duplicate.asDict()}"
        )
    return df


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, weight: Column | int = 1
) -> DataFrame:
    """Find the non-null `key` values in `child` that have no match in `parent`.

    Returns ``missing_key`` and ``child_rows``, counting each child row as `weight` rows. The child
    table is aggregated first, so each of its keys enters the join only once.
    """
    non_null_df = child.filter(~is_missing(child, key))
    counts = non_null_df.groupBy(key).agg(F.sum(F.lit(weight)).alias("child_rows"))
    orphans = counts.join(parent.select(key), key, "left_anti")
    return orphans.select(F.col(key).cast("string").alias("missing_key"), "child_rows")


def cumulative_pass_flags(rules: Mapping[str, Column]) -> list[Column]:
    """Return a flag column named after each rule: 1 if the row passes it and all earlier rules."""
    passed = accumulate(rules.values(), and_)
    return [flag.cast("long").alias(name) for name, flag in zip(rules, passed)]


def summarize_funnel(stage_counts: DataFrame) -> DataFrame:
    """Sum one column per stage into ``stage_no``, ``stage``, ``rows_left``, ``rows_removed``."""
    stages = stage_counts.columns
    totals = stage_counts.agg(
        *(F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in stages)
    )
    rows = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("rows_left"),
            (F.col(prev_stage) - F.col(stage)).alias("rows_removed"),
        )
        for stage_no, (prev_stage, stage) in enumerate(
            zip([stages[0], *stages], stages)
        )
    ]
    return totals.select(F.inline(F.array(*rows)))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and row, missing and distinct counts.

    Distinct counts are exact. Cells are unpivoted into one value column per data type, which
    shuffles far narrower rows than a ``count_distinct`` per column would.
    """
    types = sorted({data_type for _, data_type in df.dtypes})
    value_columns = [f"_slot_{i}" for i in range(len(types))]
    columns = list(enumerate(df.dtypes, start=1))

    def build_cell(position: int, name: str, data_type: str) -> Column:
        values = (F.col(name) if t == data_type else F.lit(None).cast(t) for t in types)
        return F.struct(
            F.lit(position).alias("position"),
            is_missing(df, name).alias("missing"),
            *(
                value.alias(value_column)
                for value, value_column in zip(values, value_columns)
            ),
        )

    def build_column_stats(position: int, name: str, data_type: str) -> Column:
        in_column = F.col("position") == position
        missing = F.col("missing")

        def count_cells(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            count_cells(in_column).alias("row_count"),
            count_cells(in_column & missing).alias("missing_count"),
            F.count_if(in_column & ~missing).alias("distinct_count"),
        )

    cells = df.select(
        F.inline(F.array(*(build_cell(pos, *column) for pos, column in columns)))
    )
    return (
        cells.groupBy(*cells.columns)
        .count()
        .agg(
            F.array(
                *(build_column_stats(pos, *column) for pos, column in columns)
            ).alias("reports")
        )
        .select(F.inline("reports"))
    )
