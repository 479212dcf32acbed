"""Exploratory profiling of the raw trips, used to choose the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import format_fixed
from tallyhouse.functions.times import format_duration
from tallyhouse.operators.checks import drop_incomplete_rows, profile
from tallyhouse.operators.dedupe import find_duplicate_rows
from tallyhouse.operators.distributions import describe
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.plans.trips.cleaning import (
    PICKUP_COLUMNS,
    deduplicate_trips,
    parse_trips,
)
from tallyhouse.plans.trips.loads import read_trips


def _with_pickup_position(trips: DataFrame) -> DataFrame:
    return with_global_row_number(
        trips, [F.asc_nulls_last("pickup_datetime"), "row_no"], "position"
    )


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trips: row count, and each column's type, missing count and distinct count."""
    return profile(read_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first `rows` raw trips in file order."""
    return read_trips(spark, data_dir).orderBy("row_no").limit(rows)


def sort_trips_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw trip a global row number, ordered by unparsed pickup time with nulls last."""
    return _with_pickup_position(
        read_trips(spark, data_dir).select("row_no", "id", "pickup_datetime")
    )


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of exact duplicate trips, ignoring incomplete rows."""
    trips = drop_incomplete_rows(read_trips(spark, data_dir))
    duplicates = find_duplicate_rows(
        trips, trips.drop("row_no").columns, first_row_no=F.min("row_no")
    )
    return duplicates.select(
        "row_no", "id", F.col("group_size").alias("copy_count"), "first_row_no"
    )


def duplicate_trips_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete trips with duplicate timestamps and pickup location, numbered by pickup time."""
    trips = drop_incomplete_rows(read_trips(spark, data_dir))
    key_cols = ["pickup_datetime", "dropoff_datetime", *PICKUP_COLUMNS]
    duplicates = find_duplicate_rows(trips, key_cols, last_row_no=F.max("row_no"))
    return _with_pickup_position(
        duplicates["row_no", "id", "pickup_datetime", "group_size", "last_row_no"]
    )


def describe_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise durations before outlier removal, also formatting the maximum in days and hours."""
    trips = deduplicate_trips(parse_trips(read_trips(spark, data_dir)))
    value = F.col("value")
    max_duration = F.when(F.col("statistic") == "max", value).try_cast("long")
    return describe(trips, "trip_duration").withColumns(
        {"value_text": format_fixed(value), "clock_text": format_duration(max_duration)}
    )
