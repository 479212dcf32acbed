"""Traffic metrics: origin-destination flows, speeds, concurrent trips and duration outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.times import HOUR, MINUTE
from tallyhouse.operators.intervals import totals_at_ticks
from tallyhouse.operators.quantiles import VALUE_COUNT, quantile, value_ranks
from tallyhouse.plans.trips.cleaning import (
    CITY_BOUNDS,
    DROPOFF_COLUMNS,
    PICKUP_COLUMNS,
    read_clean_trips,
)
from tallyhouse.scratch import checkpoint

CELLS_PER_DEGREE = 100
IQR_MULTIPLIER = 1.5
DURATION_PERCENTILES = (25, 50, 75, 90, 99)

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def trip_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and median duration per origin-destination pair of coarse grid cells."""
    cell_cols = {
        name: F.floor(F.col(coordinate) * CELLS_PER_DEGREE)
        for name, coordinate in zip(
            ("from_x", "from_y", "to_x", "to_y"), (*PICKUP_COLUMNS, *DROPOFF_COLUMNS)
        )
    }
    return (
        value_ranks(
            read_clean_trips(spark, data_dir).withColumns(cell_cols),
            [*cell_cols],
            "trip_duration",
        )
        .groupBy(*cell_cols)
        .agg(
            F.sum(VALUE_COUNT).alias("trip_count"),
            quantile("trip_duration", 0.5).alias("median_duration"),
        )
    )


def trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of trips within the city per hour of the week, using great-circle distance."""
    hour_of_week = ["weekday", "hour_of_day"]
    km = great_circle_km(*map(F.col, (*PICKUP_COLUMNS, *DROPOFF_COLUMNS)))
    trips = (
        read_clean_trips(spark, data_dir)
        .filter(
            (F.col("trip_duration") > 0)
            & CITY_BOUNDS.contains(*map(F.col, DROPOFF_COLUMNS))
        )
        .withColumns({"km": km, "hours": F.col("trip_duration") / HOUR})
        .withColumn("kmh", F.col("km") / F.col("hours"))
    )
    subtotals = F.sum("km").alias("km"), F.sum("hours").alias("hours")
    return (
        value_ranks(trips, hour_of_week, "kmh", *subtotals)
        .groupBy(*hour_of_week)
        .agg(
            F.sum(VALUE_COUNT).alias("trip_count"),
            F.sum("km").alias("total_km"),
            (F.sum("km") / F.sum("hours")).alias("overall_kmh"),
            quantile("kmh", 0.5).alias("median_kmh"),
        )
    )


def trips_in_progress(
    spark: SparkSession, data_dir: str, step_minutes: int = 15
) -> DataFrame:
    """Count active trips and their passengers every `step_minutes` minutes."""
    return totals_at_ticks(
        read_clean_trips(spark, data_dir),
        "pickup_datetime",
        "dropoff_datetime",
        step_minutes * MINUTE,
        count="trip_count",
        passenger_total=F.col("passenger_count"),
    )


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration lies outside Tukey's fences for their hour of the day."""
    trips = checkpoint(
        read_clean_trips(spark, data_dir)["row_no", "hour_of_day", "trip_duration"]
    )
    q1 = quantile("trip_duration", 0.25)
    q3 = quantile("trip_duration", 0.75)
    margin = IQR_MULTIPLIER * (q3 - q1)
    fences = (
        value_ranks(trips, ["hour_of_day"], "trip_duration")
        .groupBy("hour_of_day")
        .agg((q1 - margin).alias("lower_fence"), (q3 + margin).alias("upper_fence"))
    )
    # The fences table has at most 24 rows, so it is safe to broadcast.
    return (
        trips.join(F.broadcast(fences), "hour_of_day")
        .filter(
            ~F.col("trip_duration").between(F.col("lower_fence"), F.col("upper_fence"))
        )
        .select(*trips.columns, "lower_fence", "upper_fence")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quartiles and tail percentiles per hour of day, using mergeable sketches."""
    probabilities = [percent / 100 for percent in DURATION_PERCENTILES]
    durations = F.percentile_approx(
        "trip_duration", probabilities, _PERCENTILE_ACCURACY
    )
    percents = F.lit(list(DURATION_PERCENTILES)).alias("percent")
    return (
        read_clean_trips(spark, data_dir)
        .groupBy("hour_of_day")
        .agg(F.count("*").alias("trip_count"), durations.alias("duration"))
        .select(
            "hour_of_day", "trip_count", F.inline(F.arrays_zip(percents, "duration"))
        )
        .select("hour_of_day", "percent", "trip_count", "duration")
    )
