"""Geospatial expressions for bounding boxes, grid cells and pixel coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdemand.settings import BoundingBox


def in_box(lon: Column, lat: Column, bbox: BoundingBox) -> Column:
    """Check whether a point is within the bounding box (inclusive). Null and NaN never match."""
    return lon.between(bbox.west, bbox.east) & lat.between(bbox.south, bbox.north)


def grid_cell(coordinate: Column, cell_degrees: float) -> Column:
    """Return the index of the grid cell that contains a coordinate.

    Floating-point division can assign a boundary value to the lower cell: 40.51 maps to cell 4050.
    Stored tables and models depend on this exact mapping.
    """
    return F.floor(coordinate / cell_degrees)


def zone_corner(cell: Column, cell_degrees: float) -> Column:
    """Return the south or west edge of a cell in degrees, rounded to remove floating-point error."""
    return F.round(cell * cell_degrees, 4)


def pixel_column(lon: Column, bbox: BoundingBox, width: int) -> Column:
    return F.floor((lon - bbox.west) / (bbox.east - bbox.west) * (width - 1)).cast(
        "int"
    )


def pixel_row(lat: Column, bbox: BoundingBox, height: int) -> Column:
    """Convert a latitude to a pixel row index, increasing from north to south as in an image."""
    return F.floor((bbox.north - lat) / (bbox.north - bbox.south) * (height - 1)).cast(
        "int"
    )
