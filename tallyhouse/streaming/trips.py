"""Streaming tables built from the cab trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.times import parse_timestamp
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.plans.trips.cleaning import (
    CITY_BOUNDS,
    DEFAULT_LIMITS,
    PICKUP_COLUMNS,
    TripLimits,
    deduplicate_trips,
    parse_trips,
)
from tallyhouse.plans.trips.loads import get_trip_source
from tallyhouse.sources.batch_tables import MergeTable
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.replay import replay


class CleanTripStream:
    """Maintains the ``current_trips`` table, equivalent to batch cleaning all trips so far.

    A later duplicate replaces a trip however late it arrives. If that duplicate violates a limit,
    the trip is soft-deleted with the ``withdrawn`` flag, which preserves its ``copy_count``.
    """

    def __init__(self, outputs: Outputs, limits: TripLimits = DEFAULT_LIMITS) -> None:
        self.trips = MergeTable(
            outputs.spark,
            outputs.path("current_trips"),
            """row_no bigint, id bigint, vendor_id bigint, pickup_datetime timestamp_ntz,
            dropoff_datetime timestamp_ntz, passenger_count bigint, pickup_longitude double,
            pickup_latitude double, dropoff_longitude double, dropoff_latitude double,
            store_and_fwd_flag int, trip_duration bigint, copy_count bigint,
            unreadable_pickup string, withdrawn boolean""",
            lambda trips: deduplicate_trips(trips).withColumn(
                "withdrawn", ~limits.all_met()
            ),
        )

    def writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        """Build the stream writer that loads raw trips into the table."""
        # A row with an unparseable pickup time cannot be a clean trip or a duplicate of one.
        parsed_trips = parse_trips(raw_trips).filter(
            F.col("pickup_datetime").isNotNull()
        )
        return parsed_trips.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.trips.merge(batch_id, batch_df)
        )

    def current(self) -> DataFrame:
        """Return the clean trips as of the latest batch."""
        return (
            self.trips.read()
            .filter(~F.col("withdrawn"))
            .drop("unreadable_pickup", "withdrawn")
        )


class PickupWindowStream:
    """Maintains the ``pickup_windows`` table: pickups per vendor over a sliding one-hour window.

    Store-and-forward trips arrive days late and must still be counted, so there is no watermark.
    The state is one row per vendor and 15-minute slide, regardless of the number of trips.
    """

    def __init__(
        self, outputs: Outputs, length: str = "1 hour", slide: str = "15 minutes"
    ) -> None:
        self.length = length
        self.slide = slide
        self.windows = MergeTable(
            outputs.spark,
            outputs.path("pickup_windows"),
            "window_start timestamp_ntz, vendor_id bigint, trip_count bigint, outside_count bigint",
            lambda totals: last_per_key(
                totals, ["window_start", "vendor_id"], ["trip_count"]
            ),
        )

    def writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        """Build the stream writer that loads raw trips into the table."""
        is_outside = ~CITY_BOUNDS.contains(*map(F.col, PICKUP_COLUMNS)).eqNullSafe(True)
        totals = (
            raw_trips.withColumn(
                "pickup", evaluate_once(parse_timestamp("pickup_datetime"))
            )
            .dropna(subset=["vendor_id", "pickup"])
            .groupBy(F.window("pickup", self.length, self.slide), "vendor_id")
            .agg(
                F.count("*").alias("trip_count"),
                F.count_if(is_outside).alias("outside_count"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.windows.merge(batch_id, batch_df)
        )

    def current(self) -> DataFrame:
        """Return all windows as of the latest batch."""
        return self.windows.read()


def stream_clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw trips into the clean table; later duplicates replace or soft-delete trips.

    Maintains the ``current_trips`` table and returns each clean trip with its ``copy_count``.
    """
    outputs = Outputs(spark, output_dir)
    job = CleanTripStream(outputs)
    replay(
        get_trip_source(spark, data_dir),
        SCHEMAS["cab_trips"],
        "row_no",
        job.writer,
        outputs,
    )
    return job.current().select(
        "row_no", "pickup_datetime", "passenger_count", "trip_duration", "copy_count"
    )


def stream_pickup_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw trips into sliding hourly counts of total and out-of-city pickups per vendor.

    Maintains and returns the ``pickup_windows`` table.
    """
    outputs = Outputs(spark, output_dir)
    job = PickupWindowStream(outputs)
    # Spark keeps one state store per shuffle partition, so use few partitions for this small state.
    stream_session = spark.newSession()
    stream_session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    trip_source = get_trip_source(spark, data_dir)
    replay(
        trip_source,
        SCHEMAS["cab_trips"],
        "row_no",
        job.writer,
        Outputs(stream_session, outputs.folder),
    )
    return job.current()
