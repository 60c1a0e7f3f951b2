"""Spatial queries over the pickup and dropoff locations of the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.jobs.maps import build_raster_layer
from tripdemand.operators import sampling, spatial
from tripdemand.operators.raw_columns import DROPOFF_POSITION, PICKUP_POSITION
from tripdemand.plans import inputs
from tripdemand.workspace import generate_temp_path


def _points_sql(lon: str, lat: str) -> str:
    return f"""points AS (
        SELECT {lon} AS lon, {lat} AS lat FROM trips
        WHERE {lon} BETWEEN -7430e-2 AND -7365e-2 AND {lat} BETWEEN 4045e-2 AND 4095e-2
    )"""


def _density_grid_sql(lon: str, lat: str) -> str:
    return f"""
    WITH {_points_sql(lon, lat)},
    spanned AS (
        SELECT *, min(lon) OVER () AS west, max(lon) OVER () - west AS width,
            min(lat) OVER () AS south, max(lat) OVER () - south AS height
        FROM points
    ),
    binned AS (
        SELECT *, if(width = 0, 0, least(floor((lon - west) / width * 80), 79))::INT AS bin_x,
            if(height = 0, 0, least(floor((lat - south) / height * 80), 79))::INT AS bin_y
        FROM spanned
    )
    SELECT bin_x, bin_y, west + bin_x * width / 80 AS lon_start, south + bin_y * height / 80 AS lat_start,
        count(*) AS trip_count
    FROM binned GROUP BY ALL"""


_PIXELS = f"""{_points_sql(*PICKUP_POSITION)}, pixels AS (
    SELECT floor((lon + 7430e-2) / (7430e-2 - 7365e-2) * 2199)::INT AS x,
        floor((4095e-2 - lat) / (4095e-2 - 4045e-2) * 1599)::INT AS y, count(*) AS trip_count
    FROM points GROUP BY ALL
)"""


def pickup_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pickups in the city on an 80 by 80 grid."""
    return spatial.density_grid(
        spatial.select_points_in_area(inputs.trips(spark, data_dir), PICKUP_POSITION)
    )


PICKUP_DENSITY_GRID_SQL = _density_grid_sql(*PICKUP_POSITION)


def dropoff_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all dropoffs in the city on an 80 by 80 grid."""
    return spatial.density_grid(
        spatial.select_points_in_area(inputs.trips(spark, data_dir), DROPOFF_POSITION)
    )


DROPOFF_DENSITY_GRID_SQL = _density_grid_sql(*DROPOFF_POSITION)


def pickup_raster_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a shaded raster layer of all pickups in the city."""
    return build_raster_layer(
        spark, inputs.table_path(data_dir, "trips"), generate_temp_path(spark, "raster")
    )


PICKUP_RASTER_LAYER_SQL = f"""
WITH {_PIXELS}
SELECT *, ln(1 + trip_count) / ln(1 + max(trip_count) OVER ()) AS intensity,
    255 AS red, floor(210 - 120 * intensity)::INT AS green, 20 AS blue, floor(35 + 220 * intensity)::INT AS alpha
FROM pixels"""


def pickup_raster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the pickup map's legend."""
    return spatial.raster_summary(spatial.raster_counts(inputs.trips(spark, data_dir)))


PICKUP_RASTER_SUMMARY_SQL = f"""
WITH {_PIXELS}
SELECT coalesce(sum(trip_count), 0)::BIGINT AS total_points, coalesce(max(trip_count), 1) AS max_pixel_count,
    count(*) AS occupied_pixels
FROM pixels"""


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample pickup and dropoff points for plotting."""
    return sampling.sample_map_points(inputs.trips(spark, data_dir, with_row_id=True))


def sample_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample trips within the city for plotting pickups against dropoffs."""
    return sampling.sample_endpoints(inputs.trips(spark, data_dir, with_row_id=True))
