import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.geo import EARTH_RADIUS_KM, BoundingBox, great_circle_km
from tests.compare import collect_rows
from tests.tables import make_df

BOX = BoundingBox(west=-74.025, east=-73.92, south=40.7, north=40.82)


def test_grid_cell_counts_match_numpy_histogram2d(spark):
    points = (
        np.random.default_rng(0)
        .uniform([-74.03, 40.69], [-73.91, 40.83], (3000, 2))
        .round(5)
    )
    points = np.vstack([points, [BOX.west, BOX.south], [BOX.east, BOX.north]])
    edges = [
        np.linspace(BOX.west, BOX.east, 200),
        np.linspace(BOX.south, BOX.north, 200),
    ]
    expected, *_ = np.histogram2d(*points.T, bins=edges)

    points_df = make_df(
        spark,
        "x double, y double",
        [*points.tolist(), (math.nan, 40.75), (-74.0, None)],
    )
    cells_df = points_df.select(
        BOX.cell(F.col("x"), F.col("y"), 199).alias("cell")
    ).dropna()
    counts = collect_rows(cells_df.groupBy("cell.ix", "cell.iy").count())
    assert counts == [(ix, iy, expected[ix, iy]) for ix, iy in np.argwhere(expected)]


def test_great_circle_distance_on_equator_equals_arc_length(apply):
    zero = F.lit(0.0)
    distances = apply(
        lambda lon: great_circle_km(zero, zero, lon, zero), [0, 1, 180], "double"
    )
    assert distances == pytest.approx(
        [EARTH_RADIUS_KM * math.radians(angle) for angle in (0, 1, 180)]
    )
