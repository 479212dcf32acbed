"""Spatial clustering of pickups: hot zones on the grid and demand centres for positioning cabs."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.plans.trips.cleaning import PICKUP_COLUMNS, read_clean_trips
from tallyhouse.plans.trips.demand import CELLS_PER_SIDE, CENTRE_BOUNDS
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

# The city is small enough for a planar approximation.
KM_PER_DEGREE_EAST = 84.3
KM_PER_DEGREE_NORTH = 111.2

_CELL_KM = 0.1
# Centres have converged when an update would reduce total squared distance by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_EPSILON_SQUARE_KM = 1e-18

Point = tuple[float, float]


def find_hot_zones(trips: DataFrame, density_factor: int = 2) -> DataFrame:
    """Group adjacent grid cells with at least `density_factor` times the mean pickup count into zones.

    A zone's id is its minimum cell id, where a cell id is ``ix * CELLS_PER_SIDE + iy``.
    """
    cells, totals = checkpoint_with_metrics(
        trips.select(
            CENTRE_BOUNDS.cell(*map(F.col, PICKUP_COLUMNS), CELLS_PER_SIDE).alias(
                "cell"
            )
        )
        .dropna()
        .groupBy("cell.ix", "cell.iy")
        .agg(F.count("*").alias("pickup_count")),
        cells=F.count("*"),
        pickups=F.sum("pickup_count"),
    )
    is_dense = F.col("pickup_count") * totals["cells"] >= density_factor * (
        totals["pickups"] or 0
    )
    dense_cells = cells.filter(is_dense).withColumn(
        "node", F.col("ix") * CELLS_PER_SIDE + F.col("iy")
    )

    # Cells are adjacent if they share a corner, and at most four cells share any corner.
    edges = (
        dense_cells.withColumn("corner_x", F.explode(F.array("ix", F.col("ix") + 1)))
        .withColumn("corner_y", F.explode(F.array("iy", F.col("iy") + 1)))
        .groupBy("corner_x", "corner_y")
        .agg(F.min("node").alias("a"), F.collect_list("node").alias("nodes"))
        .select("a", F.explode("nodes").alias("b"))
    )
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    zones = labelled_cells.groupBy("component").agg(
        F.min("node").alias("zone_id"), F.sum("pickup_count").alias("zone_pickups")
    )
    return labelled_cells.join(zones, "component").select(
        *cells.columns, "zone_id", "zone_pickups"
    )


def dense_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density cells of the pickup grid into hot zones."""
    return find_hot_zones(read_clean_trips(spark, data_dir))


def find_demand_centres(trips: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Find `count` centres with k-means, or one per distinct pickup location if there are fewer.

    Most k-means iterations run on pickups pre-aggregated into 100 m cells, whose number is bounded
    by the city limits. Full passes then refine the centres and count their trips; one usually suffices.
    """
    x = (F.col("pickup_longitude") * KM_PER_DEGREE_EAST).alias("x")
    y = (F.col("pickup_latitude") * KM_PER_DEGREE_NORTH).alias("y")
    points = checkpoint(trips.select(x, y))
    centres = _cluster_cells(points, count, seed)
    clusters = []
    while centres:
        clusters = _summarize_clusters(points, centres)
        cost_reduction = sum(
            row.trips * math.dist(centres[row.centre], row.mean) ** 2
            for row in clusters
        )
        tolerance = sum(
            _CONVERGENCE_TOLERANCE * row.cost + _EPSILON_SQUARE_KM * row.trips
            for row in clusters
        )
        # Reseed empty clusters at pickups that are far from their assigned centre.
        outliers = sorted((row.farthest for row in clusters), reverse=True)[
            : count - len(clusters)
        ]
        reseeded_centres = [
            (point.x, point.y) for point in outliers if point.cost > _EPSILON_SQUARE_KM
        ]
        if cost_reduction <= tolerance and not reseeded_centres:
            break
        centres = [tuple(row.mean) for row in clusters] + reseeded_centres

    sorted_centres = sorted((*centres[row.centre], row.trips) for row in clusters)
    rows = [
        (
            cluster_no,
            centre_x / KM_PER_DEGREE_EAST,
            centre_y / KM_PER_DEGREE_NORTH,
            trip_count,
        )
        for cluster_no, (centre_x, centre_y, trip_count) in enumerate(sorted_centres)
    ]
    return trips.sparkSession.createDataFrame(
        rows, "cluster_no int, longitude double, latitude double, trip_count bigint"
    )


def _cluster_cells(points: DataFrame, count: int, seed: int) -> list[Point]:
    cells, metrics = checkpoint_with_metrics(
        points.groupBy(
            F.floor(F.col("x") / _CELL_KM), F.floor(F.col("y") / _CELL_KM)
        ).agg(
            F.array(F.avg("x"), F.avg("y")).alias("mean"), F.count("*").alias("weight")
        ),
        count=F.count("*"),
    )
    if min(count, metrics["count"]) < 2:
        return [tuple(cell.mean) for cell in cells.take(1)]
    model = KMeans(k=count, seed=seed, weightCol="weight", tol=_CELL_KM / 5).fit(
        cells.withColumn("features", array_to_vector("mean"))
    )
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _summarize_clusters(points: DataFrame, centres: list[Point]) -> list[Row]:
    """Aggregate points by nearest centre, omitting empty clusters; ``cost`` is squared distance."""
    x, y = F.col("x"), F.col("y")
    costs = F.array(
        *(
            F.pow(x - centre_x, 2) + F.pow(y - centre_y, 2)
            for centre_x, centre_y in centres
        )
    )
    return (
        points.withColumn("costs", costs)
        .withColumn("cost", F.array_min("costs"))
        .groupBy((F.array_position("costs", F.col("cost")) - 1).alias("centre"))
        .agg(
            F.count("*").alias("trips"),
            F.array(F.avg(x), F.avg(y)).alias("mean"),
            F.sum("cost").alias("cost"),
            F.struct(
                F.max("cost").alias("cost"),
                F.max_by(x, "cost").alias("x"),
                F.max_by(y, "cost").alias("y"),
            ).alias("farthest"),
        )
        .collect()
    )


def cluster_pickups(
    spark: SparkSession, data_dir: str, centres: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster pickups into demand centres for positioning cabs, numbered from west to east."""
    return find_demand_centres(read_clean_trips(spark, data_dir), centres, seed)
