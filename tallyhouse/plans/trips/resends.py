"""Detection of near-duplicate trips that were resent with clock and position drift."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.proximity import Axis, proximity_groups
from tallyhouse.plans.trips.cleaning import PICKUP_COLUMNS, read_clean_trips

# Fixed-point scale: any double of at least one degree maps to an integer, so distances stay exact.
_UNITS_PER_DEGREE = float(2**52)


def group_near_duplicate_trips(
    trips: DataFrame, max_seconds: int, under_degrees: float
) -> DataFrame:
    """Group transitively matching clean trips and return the rows in groups of two or more.

    Two trips match if they have the same vendor and duration, start at most `max_seconds`
    apart, and start less than `under_degrees` apart in both longitude and latitude.
    """
    points = trips.withColumn(
        "second", epoch_seconds(F.col("pickup_datetime"))
    ).withColumns(
        {
            coordinate: F.floor(F.col(coordinate) * _UNITS_PER_DEGREE)
            for coordinate in PICKUP_COLUMNS
        }
    )
    tolerance = math.ceil(under_degrees * _UNITS_PER_DEGREE) - 1
    axes = (
        Axis("second", max_seconds),
        *(Axis(coordinate, tolerance) for coordinate in PICKUP_COLUMNS),
    )
    groups = proximity_groups(points, "row_no", ["vendor_id", "trip_duration"], axes)
    return groups.withColumnRenamed("group_id", "kept_row_no")


def resent_trip_groups(
    spark: SparkSession,
    data_dir: str,
    max_seconds: int = 30,
    under_degrees: float = 0.000205,
) -> DataFrame:
    """Group resent trips that exact deduplication misses; ``kept_row_no`` is each group's last row."""
    return group_near_duplicate_trips(
        read_clean_trips(spark, data_dir), max_seconds, under_degrees
    )
