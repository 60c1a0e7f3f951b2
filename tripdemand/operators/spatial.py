"""Spatial aggregations: pickup and dropoff density grids, and a raster of all pickups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.columns import alias_columns, make_struct
from tripdemand.functions.geo import in_box, pixel_column, pixel_row
from tripdemand.operators.raw_columns import PICKUP_POSITION, select_typed_columns
from tripdemand.operators.tallies import AggregationSpec
from tripdemand.schemas import missing_columns
from tripdemand.settings import MAP_AREA, BoundingBox
from tripdemand.workspace import materialize

DENSITY_BINS = 80
RASTER_WIDTH = 2200
RASTER_HEIGHT = 1600

# RGBA channel values at intensity 0 and 1: from translucent yellow to opaque orange.
COLOUR_RAMP = {
    "red": (255, 255),
    "green": (210, 90),
    "blue": (20, 20),
    "alpha": (35, 255),
}


def select_points_in_area(
    trips: DataFrame,
    position: tuple[str, str] = PICKUP_POSITION,
    area: BoundingBox = MAP_AREA,
) -> DataFrame:
    """Select the ``position`` columns as ``lon`` and ``lat``, filtered to ``area``."""
    return (
        select_typed_columns(trips, *position)
        .toDF("lon", "lat")
        .filter(in_box(F.col("lon"), F.col("lat"), area))
    )


def density_grid(points: DataFrame, bins: int = DENSITY_BINS) -> DataFrame:
    """Count points per non-empty bin of a ``bins`` by ``bins`` grid covering their extent."""
    lon, lat = F.col("lon"), F.col("lat")
    extent = points.agg(_extent(lon, lat)).scalar()
    grouped = points.select(
        *alias_columns(_bin_columns(lon, lat, extent, bins))
    ).groupBy("bin_x", "bin_y")
    return _with_corners(grouped.agg(F.count("*").alias("trip_count")), extent, bins)


def density_grid_specs(
    trips: DataFrame,
    positions: Sequence[tuple[str, str]],
    bins: int = DENSITY_BINS,
    area: BoundingBox = MAP_AREA,
) -> list[AggregationSpec]:
    """Build a :func:`density_grid` aggregation spec for each position, computing all extents in one scan."""
    available_positions = [
        position for position in positions if not missing_columns(trips, position)
    ]
    area_filters = {
        position: in_box(*map(F.col, position), area) for position in positions
    }

    def mask_coordinates(position: tuple[str, str]) -> list[Column]:
        """Return the coordinates, or nulls if they are outside the area or their columns are missing.

        A spec with missing columns cannot be aggregated anyway.
        """
        if position not in available_positions:
            return [F.lit(None).cast("double")] * 2
        return [F.when(area_filters[position], F.col(name)) for name in position]

    endpoints = select_typed_columns(
        trips, *(name for position in available_positions for name in position)
    )
    extents = materialize(
        endpoints.agg(
            F.array(
                *(_extent(*mask_coordinates(position)) for position in positions)
            ).alias("extents")
        )
    )

    def build_spec(position: tuple[str, str], extent: Column) -> AggregationSpec:
        keys = _bin_columns(*map(F.col, position), extent, bins)
        return AggregationSpec(
            position,
            keys,
            area_filters[position],
            finish=lambda counts: _with_corners(counts, extent, bins),
        )

    return [
        build_spec(position, extents.select(F.col("extents")[index]).scalar())
        for index, position in enumerate(positions)
    ]


def _extent(lon: Column, lat: Column) -> Column:
    return make_struct(
        west=F.min(lon),
        width=F.max(lon) - F.min(lon),
        south=F.min(lat),
        height=F.max(lat) - F.min(lat),
    )


def _bin_columns(
    lon: Column, lat: Column, extent: Column, bins: int
) -> dict[str, Column]:
    def get_bin_index(offset: Column, span: Column) -> Column:
        normalized_offset = F.coalesce(F.try_divide(offset, span), F.lit(0.0))
        return F.least(F.floor(normalized_offset * bins), F.lit(bins - 1)).cast("int")

    return {
        "bin_x": get_bin_index(lon - extent.west, extent.width),
        "bin_y": get_bin_index(lat - extent.south, extent.height),
    }


def _with_corners(counts: DataFrame, extent: Column, bins: int) -> DataFrame:
    return counts.select(
        "bin_x",
        "bin_y",
        (extent.west + F.col("bin_x") * extent.width / bins).alias("lon_start"),
        (extent.south + F.col("bin_y") * extent.height / bins).alias("lat_start"),
        "trip_count",
    )


def raster_counts(
    trips: DataFrame,
    area: BoundingBox = MAP_AREA,
    width: int = RASTER_WIDTH,
    height: int = RASTER_HEIGHT,
) -> DataFrame:
    """Count pickups per non-empty pixel of a raster covering ``area``."""
    return raster_counts_spec(area, width, height).report(trips)


def raster_counts_spec(
    area: BoundingBox = MAP_AREA, width: int = RASTER_WIDTH, height: int = RASTER_HEIGHT
) -> AggregationSpec:
    lon, lat = map(F.col, PICKUP_POSITION)
    pixel_keys = {
        "x": pixel_column(lon, area, width),
        "y": pixel_row(lat, area, height),
    }
    return AggregationSpec(PICKUP_POSITION, pixel_keys, in_box(lon, lat, area))


def shade_raster(pixels: DataFrame) -> DataFrame:
    """Add each pixel's intensity, log-scaled relative to the maximum count, and its RGBA colour."""
    max_count = pixels.agg(F.max("trip_count")).scalar()
    intensity = F.log(F.col("trip_count") + 1.0) / F.log(max_count + 1.0)
    channels = {
        name: F.floor(start + (end - start) * F.col("intensity")).cast("int")
        for name, (start, end) in COLOUR_RAMP.items()
    }
    return pixels.withColumn("intensity", intensity).withColumns(channels)


def raster_summary(pixels: DataFrame) -> DataFrame:
    """Compute the map legend's statistics. An empty raster gets a maximum count of 1 to keep the scale valid."""
    return pixels.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).alias("total_points"),
        F.coalesce(F.max("trip_count"), F.lit(1)).alias("max_pixel_count"),
        F.count("*").alias("occupied_pixels"),
    )
