"""Geospatial helpers for longitude and latitude coordinates in degrees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def spans_longitude(self, longitude: Column) -> Column:
        return longitude.between(self.west, self.east)

    def spans_latitude(self, latitude: Column) -> Column:
        return latitude.between(self.south, self.north)

    def contains(self, longitude: Column, latitude: Column) -> Column:
        return self.spans_longitude(longitude) & self.spans_latitude(latitude)

    def cell(self, longitude: Column, latitude: Column, cells_per_side: int) -> Column:
        """Return the point's grid cell as ``(ix, iy)``, or null if it is outside the box.

        Cells are indexed from the south-west corner and include their lower bounds. The last cell
        on each axis also includes its upper bound.
        """

        def cell_index(value: Column, low: float, high: float) -> Column:
            position = F.floor((value - low) / (high - low) * cells_per_side)
            return F.least(position, F.lit(cells_per_side - 1)).try_cast("int")

        cell = F.struct(
            cell_index(longitude, self.west, self.east).alias("ix"),
            cell_index(latitude, self.south, self.north).alias("iy"),
        )
        return F.when(self.contains(longitude, latitude), cell)


def great_circle_km(
    from_longitude: Column,
    from_latitude: Column,
    to_longitude: Column,
    to_latitude: Column,
) -> Column:
    """Return the great-circle distance between two points in km, using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_product = F.cos(F.radians(from_latitude)) * F.cos(F.radians(to_latitude))
    latitude_term = haversine(to_latitude - from_latitude)
    longitude_term = cos_product * haversine(to_longitude - from_longitude)
    half_chord = F.sqrt(latitude_term + longitude_term)
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
