"""Clean raw cab trips.

Incomplete rows are dropped first. The rest are deduplicated by pickup time and location, keeping
the last row in file order. Only that row is validated: if it fails, the trip is dropped rather
than falling back to an earlier duplicate.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.geo import BoundingBox
from tallyhouse.functions.numbers import encode_flag, parse_serial
from tallyhouse.functions.times import elapsed_seconds, parse_timestamp
from tallyhouse.operators.checks import (
    drop_incomplete_rows,
    summarize_funnel,
    cumulative_pass_flags,
)
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.plans.trips.loads import read_trips
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import should_use_stored_table
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)

PICKUP_COLUMNS = ("pickup_longitude", "pickup_latitude")
DROPOFF_COLUMNS = ("dropoff_longitude", "dropoff_latitude")

# If the pickup time cannot be parsed, its raw string is used in the deduplication key.
TRIP_KEY = ("pickup_datetime", "unreadable_pickup", *PICKUP_COLUMNS)

CLEAN_COLUMNS = (
    "row_no",
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    *PICKUP_COLUMNS,
    *DROPOFF_COLUMNS,
    "store_and_fwd_flag",
    "trip_duration",
    "weekday",
    "hour_of_day",
)

# Bounding box of New York City.
CITY_BOUNDS = BoundingBox(west=-74.27, east=-73.68, south=40.49, north=40.92)


@dataclass(frozen=True)
class TripLimits:
    """Validation limits for passenger count, duration (two days by default) and pickup location."""

    max_passengers: int = 6
    duration_below: int = 172_800
    city: BoundingBox = CITY_BOUNDS

    def rules(self) -> dict[str, Column]:
        """Return the validation rules for `parse_trips` output by name, in funnel order."""
        return {
            "passengers": F.col("passenger_count") <= self.max_passengers,
            "duration": F.col("trip_duration") < self.duration_below,
            "latitude": self.city.spans_latitude(F.col("pickup_latitude")),
            "longitude": self.city.spans_longitude(F.col("pickup_longitude")),
            "times": F.col("pickup_datetime").isNotNull()
            & F.col("dropoff_datetime").isNotNull(),
        }

    def all_met(self) -> Column:
        return reduce(and_, self.rules().values())


DEFAULT_LIMITS = TripLimits()


def parse_trips(raw_trips: DataFrame) -> DataFrame:
    """Drop incomplete rows, parse timestamps, encode the id and flag, and treat 0 passengers as 1.

    Parsing runs before deduplication because numbers shuffle and aggregate faster than strings.
    """
    passenger_count = F.col("passenger_count")
    parsed = drop_incomplete_rows(raw_trips).withColumn(
        "_pickup", evaluate_once(parse_timestamp("pickup_datetime"))
    )
    typed_columns = {
        "id": parse_serial(F.col("id"), prefix="id"),
        "pickup_datetime": F.col("_pickup"),
        "unreadable_pickup": F.when(
            F.col("_pickup").isNull(), F.col("pickup_datetime")
        ),
        "dropoff_datetime": parse_timestamp("dropoff_datetime"),
        "passenger_count": F.when(passenger_count == 0, 1).otherwise(passenger_count),
        "store_and_fwd_flag": encode_flag(F.col("store_and_fwd_flag")),
        "copy_count": F.lit(1).cast("long"),
    }
    return parsed.withColumns(typed_columns).drop("_pickup")


def deduplicate_trips(parsed_trips: DataFrame) -> DataFrame:
    """Keep the last row per pickup time and location, summing ``copy_count`` over each group."""
    return last_per_key(
        parsed_trips, TRIP_KEY, ["row_no"], copy_count=F.sum("copy_count")
    )


def _with_calendar_features(trips: DataFrame) -> DataFrame:
    features = {
        "weekday": F.weekday("pickup_datetime"),
        "hour_of_day": F.hour("pickup_datetime"),
    }
    return trips.withColumns(features).select(*CLEAN_COLUMNS)


def clean_raw_trips(
    raw_trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return deduplicated trips within `limits`, with the pickup weekday (Monday = 0) and hour.

    This needs one shuffle, which carries only a validity flag and the columns used downstream.
    """
    # Duplicates share a pickup location, so the city filter can safely run before deduplication.
    city_trips = parse_trips(raw_trips).filter(
        limits.city.contains(*map(F.col, PICKUP_COLUMNS))
    )
    deduped_trips = deduplicate_trips(
        city_trips.withColumn("is_plausible", limits.all_met())
    )
    return _with_calendar_features(deduped_trips.filter("is_plausible"))


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table that `clean_trips` stored in `data_dir`, or clean the raw trips there."""
    if should_use_stored_table(
        spark, data_dir, "clean_trips", "cab_trips", "trip_lines"
    ):
        return spark.read.parquet(f"{data_dir}/clean_trips")
    return clean_raw_trips(read_trips(spark, data_dir))


def cleaning_funnel(
    raw_trips: DataFrame, deduped_trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows remaining after each cleaning step, given the raw and deduplicated trips."""
    stage_counts = deduped_trips.select(
        F.col("copy_count").alias("complete"),
        F.lit(1).alias("deduplicated"),
        *cumulative_pass_flags(limits.rules()),
    )
    raw_counts = raw_trips.select(F.lit(1).alias("raw"))
    return summarize_funnel(
        raw_counts.unionByName(stage_counts, allowMissingColumns=True)
    )


def duration_mismatches(trips: DataFrame) -> DataFrame:
    """Return clean trips whose reported duration differs from the pickup-to-drop-off time.

    The elapsed time is compared both in full and modulo 24 hours, as a meter that does not track
    the date would report it.
    """
    timestamps = F.col("pickup_datetime"), F.col("dropoff_datetime")
    elapsed = elapsed_seconds(*timestamps)
    wrapped = elapsed_seconds(*timestamps, wrap_days=True)
    reported_duration = F.col("trip_duration")
    return trips.select(
        "row_no",
        reported_duration,
        elapsed.alias("elapsed_seconds"),
        wrapped.alias("wrapped_seconds"),
        (reported_duration != elapsed).alias("differs_elapsed"),
        (reported_duration != wrapped).alias("differs_wrapped"),
    ).filter(F.col("differs_elapsed") | F.col("differs_wrapped"))


def find_unparseable_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the complete raw rows whose pickup or drop-off timestamp cannot be parsed."""
    pickup, dropoff = (
        parse_timestamp(f"{prefix}_datetime") for prefix in ("pickup", "dropoff")
    )
    return drop_incomplete_rows(raw_trips).filter(pickup.isNull() | dropoff.isNull())


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Clean the raw trips and write them for downstream jobs.

    Overwrites ``clean_trips``, ``cleaning_funnel``, ``duration_mismatches`` (whose rows also stay
    in ``clean_trips``) and ``quarantined_trips`` (rows with unparseable timestamps).
    """
    outputs = Outputs(spark, output_dir)
    raw_trips = read_trips(spark, data_dir, outputs)
    deduped_trips = checkpoint(deduplicate_trips(parse_trips(raw_trips)))
    valid_trips = _with_calendar_features(deduped_trips.filter(limits.all_met()))
    funnel = cleaning_funnel(raw_trips, deduped_trips, limits)
    stored, stages, *_ = run_concurrently(
        spark,
        lambda: outputs.replace_table("clean_trips", valid_trips),
        lambda: outputs.replace_table("cleaning_funnel", funnel).collect(),
        lambda: outputs.set_aside(
            "duration_mismatches", duration_mismatches(valid_trips)
        ),
        lambda: outputs.set_aside(
            "quarantined_trips", find_unparseable_trips(raw_trips)
        ),
    )
    for stage in sorted(stages):
        log.info("Rows left at stage %s: %d", stage.stage, stage.rows_left)
    return stored


def trip_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips remain after each successive cleaning rule."""
    raw_trips = read_trips(spark, data_dir)
    return cleaning_funnel(raw_trips, deduplicate_trips(parse_trips(raw_trips)))


def check_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean trips whose reported duration does not match their timestamps."""
    return duration_mismatches(read_clean_trips(spark, data_dir))


def vendor_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by clean trip count, including each vendor's raw row count."""
    raw_trips = read_trips(spark, data_dir)
    raw_counts = (
        raw_trips.groupBy("vendor_id").agg(F.count("*").alias("raw_count")).dropna()
    )
    clean_counts = (
        clean_raw_trips(raw_trips)
        .groupBy("vendor_id")
        .agg(F.count("*").alias("trip_count"))
    )
    counts = checkpoint(
        raw_counts.join(clean_counts, "vendor_id", "left").fillna(0, "trip_count")
    )
    return with_global_row_number(
        counts, [F.desc("trip_count"), "vendor_id"], "position", start=1
    )
