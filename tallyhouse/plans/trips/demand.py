"""Spatial and temporal taxi demand aggregates used by the demand plots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.geo import BoundingBox
from tallyhouse.operators.distributions import equal_width_histograms
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.plans.trips.cleaning import (
    DROPOFF_COLUMNS,
    PICKUP_COLUMNS,
    read_clean_trips,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import Outputs

# Bounds and resolution of the city centre grid.
CENTRE_BOUNDS = BoundingBox(west=-74.025, east=-73.92, south=40.7, north=40.82)
CELLS_PER_SIDE = 199

CALENDAR_BINS = {"weekday": 7, "hour": 24}
DURATION_BINS = 48

BAND_HOURS = 4
TRIPS_PER_BAND = 10_000


def count_by_grid_cell(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``pickup_count`` and ``dropoff_count`` per non-empty grid cell and `group_cols`."""

    def build_point(coord_cols: tuple[str, str]) -> Column:
        cell = CENTRE_BOUNDS.cell(*map(F.col, coord_cols), CELLS_PER_SIDE)
        return F.struct(
            cell.alias("cell"), F.lit(coord_cols == PICKUP_COLUMNS).alias("is_pickup")
        )

    return (
        trips.select(
            *group_cols,
            F.inline(
                F.array(build_point(PICKUP_COLUMNS), build_point(DROPOFF_COLUMNS))
            ),
        )
        .filter(F.col("cell").isNotNull())
        .groupBy(*group_cols, "cell.ix", "cell.iy")
        .agg(
            F.count_if("is_pickup").alias("pickup_count"),
            F.count_if(~F.col("is_pickup")).alias("dropoff_count"),
        )
    )


def with_hour_band(trips: DataFrame) -> DataFrame:
    """Add the pickup's ``band_start`` and an ``inside_band`` flag, false in the band's first hour."""
    hour_offset = F.col("hour_of_day") % BAND_HOURS
    return trips.withColumns(
        {
            "band_start": F.col("hour_of_day") - hour_offset,
            "inside_band": hour_offset > 0,
        }
    )


def _count_by_band(rows: DataFrame, **count_exprs: Column) -> DataFrame:
    bands = rows.sparkSession.range(0, 24, BAND_HOURS, 1).select(
        F.col("id").cast("int")
    )
    band_counts = rows.groupBy("band_start").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return bands.toDF("band_start").join(band_counts, "band_start", "left").fillna(0)


def band_samples(
    trips: DataFrame, size: int = TRIPS_PER_BAND, seed: int = 0
) -> DataFrame:
    """Sample up to `size` pickup locations per band, excluding each band's first hour."""
    eligible = (
        with_hour_band(trips)
        .filter("inside_band")
        .select("row_no", "band_start", *PICKUP_COLUMNS)
    )
    return sample_per_group(eligible, ["band_start"], "row_no", size, seed)


def _compute_histograms(trips: DataFrame, bins: dict[str, int]) -> DataFrame:
    histograms = equal_width_histograms(
        trips.withColumnRenamed("hour_of_day", "hour"), bins
    )
    return histograms.withColumnRenamed("count", "trip_count")


def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips in equal-width bins of weekday, hour and duration, including bin edges."""
    bins = {**CALENDAR_BINS, "trip_duration": DURATION_BINS}
    return _compute_histograms(read_clean_trips(spark, data_dir), bins)


def trip_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs per cell of a fine grid over the city centre."""
    return count_by_grid_cell(read_clean_trips(spark, data_dir))


def band_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs per city centre grid cell and four-hour band, without sampling.

    Trips are assigned to bands by pickup hour, including each band's first hour.
    """
    return count_by_grid_cell(
        with_hour_band(read_clean_trips(spark, data_dir)), "band_start"
    )


def hour_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips in six four-hour bands, both excluding and including each band's first hour."""
    count_exprs = {
        "open_count": F.count_if("inside_band"),
        "closed_left_count": F.count("*"),
    }
    label = F.format_string(
        "%d until %d", "band_start", F.col("band_start") + BAND_HOURS
    )
    band_counts = _count_by_band(
        with_hour_band(read_clean_trips(spark, data_dir)), **count_exprs
    )
    return band_counts.select("band_start", label.alias("band_label"), *count_exprs)


def sample_trips_per_band(
    spark: SparkSession, data_dir: str, size: int = TRIPS_PER_BAND, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of up to `size` clean trips per four-hour band, for plotting."""
    trips = read_clean_trips(spark, data_dir).select(
        "row_no", "hour_of_day", *PICKUP_COLUMNS
    )
    return band_samples(checkpoint(trips), size, seed)


def trip_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables for all demand plots from the raw trips and return their trip counts.

    Overwrites ``weekday_histogram``, ``hour_histogram``, ``pickup_grid``, ``dropoff_grid`` and
    ``band_samples``. The trips are cleaned once and reused for all five tables.
    """
    outputs = Outputs(spark, output_dir)
    plot_cols = ("row_no", "weekday", "hour_of_day", *PICKUP_COLUMNS, *DROPOFF_COLUMNS)
    trips = checkpoint(read_clean_trips(spark, data_dir).select(*plot_cols))
    writers = (_write_histograms, _write_grids, _write_samples)
    results = run_concurrently(
        spark, *(partial(writer, trips, outputs) for writer in writers)
    )
    sections = {name: df for result in results for name, df in result.items()}
    return (
        union_with_label("section", sections)
        .fillna(0, "iy")
        .select("section", "ix", "iy", "trip_count")
    )


def _write_histograms(trips: DataFrame, outputs: Outputs) -> dict[str, DataFrame]:
    histograms = checkpoint(_compute_histograms(trips, CALENDAR_BINS))

    def write_histogram(measure: str) -> DataFrame:
        histogram = histograms.filter(F.col("measure") == measure).drop("measure")
        written = outputs.replace_table(f"{measure}_histogram", histogram)
        return written.select(F.col("bin_no").alias("ix"), "trip_count")

    return {measure: write_histogram(measure) for measure in CALENDAR_BINS}


def _write_grids(trips: DataFrame, outputs: Outputs) -> dict[str, DataFrame]:
    cell_counts = checkpoint(count_by_grid_cell(trips))

    def write_grid(point_type: str) -> DataFrame:
        grid = cell_counts.select(
            "ix", "iy", F.col(f"{point_type}_count").alias("trip_count")
        )
        return outputs.replace_table(
            f"{point_type}_grid", grid.filter(F.col("trip_count") > 0)
        )

    return {
        f"{point_type}_grid": write_grid(point_type)
        for point_type in ("pickup", "dropoff")
    }


def _write_samples(trips: DataFrame, outputs: Outputs) -> dict[str, DataFrame]:
    samples = outputs.replace_table("band_samples", band_samples(trips), ["band_start"])
    sample_sizes = _count_by_band(samples, trip_count=F.count("*"))
    return {"band_sample": sample_sizes.withColumnRenamed("band_start", "ix")}
