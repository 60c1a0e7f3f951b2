"""Demand aggregation by grid cell and time window, and feature engineering for the model.

Training and the streaming job share these definitions to prevent training-serving skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.columns import alias_columns
from tripdemand.functions.geo import grid_cell, zone_corner
from tripdemand.functions.numbers import all_of
from tripdemand.functions.times import calendar_features, floor_time
from tripdemand.schemas import CELL
from tripdemand.settings import GRID, Grid


def demand_keys(grid: Grid = GRID) -> list[Column]:
    """Return the grouping keys for a pickup event: ``window_start``, ``cell_x`` and ``cell_y``."""
    return [
        floor_time(F.col("pickup_datetime"), grid.window).alias("window_start"),
        grid_cell(F.col("start_lon"), grid.cell_degrees).alias("cell_x"),
        grid_cell(F.col("start_lat"), grid.cell_degrees).alias("cell_y"),
    ]


def count_demand(events: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Compute ``trip_count`` per cell and non-empty window. Partial aggregation avoids shuffle skew from busy cells."""
    return events.groupBy(*demand_keys(grid)).agg(F.count("*").alias("trip_count"))


def window_end(grid: Grid = GRID) -> Column:
    return F.timestamp_seconds(
        F.unix_seconds("window_start") + grid.window_seconds
    ).alias("window_end")


def zone_corners(grid: Grid = GRID) -> list[Column]:
    """``zone_lon`` and ``zone_lat``, the south-west corner by which the model and the maps know a cell."""
    return [
        zone_corner(F.col("cell_x"), grid.cell_degrees).alias("zone_lon"),
        zone_corner(F.col("cell_y"), grid.cell_degrees).alias("zone_lat"),
    ]


def zone_demand(events: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Run :func:`count_demand` and add each window's end time and each cell's corner coordinates."""
    return count_demand(events, grid).select(
        "window_start", window_end(grid), *CELL, *zone_corners(grid), "trip_count"
    )


def lag_by_windows(column: str, steps: int, grid: Grid = GRID) -> Column:
    """Return the cell's value of ``column`` exactly ``steps`` windows earlier, or null if that window has no row.

    Uses a range frame because ``lag()`` would skip empty windows. A cell has at most one row per window
    regardless of volume, about 35,000 a year, so partitioning by cell cannot create a hot partition.
    """
    offset_seconds = -steps * grid.window_seconds
    return F.max(column).over(
        Window.partitionBy(*CELL)
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(offset_seconds, offset_seconds)
    )


def build_lag_columns(grid: Grid = GRID) -> dict[str, Column]:
    """Return the lag feature expressions, keyed by column name."""
    return {
        name: lag_by_windows("trip_count", steps, grid)
        for name, steps in zip(grid.lag_columns, grid.lag_steps, strict=True)
    }


def with_lags(demand: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Add each cell's lagged trip counts. An empty window gives null and is never zero-filled or forward-filled."""
    return demand.withColumns(build_lag_columns(grid))


def has_lags(grid: Grid = GRID) -> Column:
    return all_of(F.col(name).isNotNull() for name in grid.lag_columns)


def feature_columns(grid: Grid = GRID) -> list[Column]:
    """Return the training table's column expressions. The input demand must already have its lag columns."""
    return [
        F.col("window_start"),
        window_end(grid),
        *zone_corners(grid),
        F.col("trip_count"),
        *alias_columns(calendar_features(F.col("window_start"))),
        *(F.col(name).cast("double").alias(name) for name in grid.lag_columns),
    ]


def demand_features(events: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Build the training table, with one row per zone and non-empty window that has no missing lags."""
    return (
        with_lags(count_demand(events, grid), grid)
        .filter(has_lags(grid))
        .select(*feature_columns(grid))
    )


def lag_coverage(demand: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Count, per cell, the windows and trips that have no missing lags and can therefore be scored."""
    scorable_trips = F.sum(F.when(has_lags(grid), F.col("trip_count")).otherwise(0))
    return (
        with_lags(demand, grid)
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(has_lags(grid)).alias("scorable_windows"),
            F.sum("trip_count").alias("trip_count"),
            scorable_trips.alias("scorable_trips"),
            (scorable_trips / F.sum("trip_count")).alias("scorable_share"),
        )
    )


def demand_by_calendar(demand: DataFrame) -> DataFrame:
    """Aggregate demand by day of week and hour, including the calendar flags used as model features."""
    return (
        demand.withColumns(calendar_features(F.col("window_start")))
        .groupBy("dayofweek", "hour", "is_weekend", "is_rush_hour", "is_late_night")
        .agg(
            F.count("*").alias("zone_windows"),
            F.sum("trip_count").alias("trip_count"),
            F.avg("trip_count").alias("mean_demand"),
            F.max("trip_count").alias("max_demand"),
        )
    )


def demand_dispersion(demand: DataFrame) -> DataFrame:
    """Compute the mean and dispersion of ``trip_count``. A Poisson model assumes a variance-to-mean ratio near 1."""
    mean = F.avg("trip_count")
    variance = F.var_samp("trip_count")
    return demand.agg(
        F.count("trip_count").alias("zone_windows"),
        mean.alias("mean_demand"),
        F.sqrt(variance).alias("stddev_demand"),
        variance.alias("variance_demand"),
        F.try_divide(variance, mean).alias("variance_to_mean"),
    )
