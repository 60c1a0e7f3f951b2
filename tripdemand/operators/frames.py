"""Build animated map frames from predictions: one frame per window, with actual and predicted demand per zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.numbers import decimal_units, round_half_up, rounded_ratio
from tripdemand.functions.times import TIME_FORMAT, TIMELINE_FORMAT
from tripdemand.operators.ordering import add_row_numbers
from tripdemand.schemas import ZONE
from tripdemand.settings import GRID, Grid
from tripdemand.workspace import broadcast_if_small, materialize

ENTRY_FIELDS = ("lon", "lat", "real", "pred")

# Frames with more entries than this are split into multiple parts to bound row and group sizes.
ENTRIES_PER_PART = 5_000


def _to_display_entries(predictions: DataFrame) -> DataFrame:
    """Round values for display: coordinates to two decimals and demand to one."""
    return predictions.select(
        "window_start",
        F.round("zone_lon", 2).alias("lon"),
        F.round("zone_lat", 2).alias("lat"),
        round_half_up(F.col("trip_count"), 1).alias("real"),
        round_half_up(F.col("prediction"), 1).alias("pred"),
    )


def _display_mae() -> Column:
    """Compute the MAE of the displayed values to two decimals. Summing integer tenths is exact in any order."""
    abs_error_tenths = decimal_units(F.abs(F.col("real") - F.col("pred")), 1)
    return rounded_ratio(F.sum(abs_error_tenths), F.count("*") * 10, 2).alias("mae")


def window_mae(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error per window from the rounded values shown on the map."""
    return (
        _to_display_entries(predictions)
        .groupBy("window_start")
        .agg(F.count("*").alias("zone_count"), _display_mae())
    )


def build_frame_index(
    predictions: DataFrame, entries_per_part: int = ENTRIES_PER_PART
) -> DataFrame:
    """Materialize one row per window with its ``frame_time``, ``entry_count``, ``part_count`` and ``mae``."""
    return materialize(
        window_mae(predictions).select(
            "window_start",
            F.date_format("window_start", TIME_FORMAT).alias("frame_time"),
            F.col("zone_count").alias("entry_count"),
            F.ceil(F.col("zone_count") / entries_per_part).alias("part_count"),
            "mae",
        )
    )


def build_demand_frames(
    predictions: DataFrame,
    entries_per_part: int = ENTRIES_PER_PART,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each window's ``frame_time``, ``mae`` and sorted ``entries``, in parts of at most ``entries_per_part``.

    Each row includes its ``part`` number, the ``part_count`` and the ``first_position`` of its entries in the frame.
    Pass ``index`` to reuse a :func:`build_frame_index` result. Entries are grouped by frame in a single shuffle;
    only entries of multi-part frames are sorted and numbered first.
    """
    index = build_frame_index(predictions, entries_per_part) if index is None else index
    is_single_part = F.col("part_count") == 1
    single_part_count, multi_part_count = index.agg(
        F.count_if(is_single_part), F.count_if(~is_single_part)
    ).first()
    entries = _to_display_entries(predictions).join(
        broadcast_if_small(index), "window_start"
    )

    parts = _collect_entries_by_part(
        entries.filter(is_single_part & F.lit(single_part_count > 0)),
        F.lit(0).cast("long"),
        entries_per_part,
    )
    if multi_part_count:
        numbered = add_row_numbers(
            entries.filter(~is_single_part), ["window_start", *ENTRY_FIELDS], "number"
        )
        first_row_numbers = broadcast_if_small(
            numbered.groupBy("window_start").agg(F.min("number").alias("first_number"))
        )
        part_index = F.floor(
            (F.col("number") - F.col("first_number")) / entries_per_part
        )
        parts = parts.union(
            _collect_entries_by_part(
                numbered.join(first_row_numbers, "window_start"),
                part_index,
                entries_per_part,
            )
        )
    return parts


def _collect_entries_by_part(
    entries: DataFrame, part_index: Column, entries_per_part: int
) -> DataFrame:
    first_position = (part_index * entries_per_part + 1).alias("first_position")
    grouped = entries.groupBy(
        "frame_time",
        "mae",
        (part_index + 1).alias("part"),
        "part_count",
        first_position,
    )
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct(*ENTRY_FIELDS))).alias("entries")
    )


def explode_frame_entries(frames: DataFrame) -> DataFrame:
    """Explode :func:`build_demand_frames` output into one row per entry, with its ``position`` in the frame."""
    exploded = frames.select(
        "frame_time",
        "mae",
        "first_position",
        F.posexplode("entries").alias("index", "entry"),
    )
    return exploded.select(
        "frame_time",
        (F.col("first_position") + F.col("index")).alias("position"),
        "entry.*",
        "mae",
    )


def frame_summary(prediction_log: DataFrame) -> DataFrame:
    """Build the playback timeline. With one row per window (about 35,000 a year), a single task can number it."""
    timeline_window = Window.orderBy("window_start")
    unbounded_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        prediction_log.groupBy("window_start")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct(*ZONE).alias("active_zones"),
        )
        .select(
            "window_start",
            (F.row_number().over(timeline_window) - 1)
            .cast("long")
            .alias("frame_index"),
            F.date_format("window_start", TIMELINE_FORMAT).alias("frame_label"),
            "entry_count",
            "active_zones",
            F.min("window_start").over(unbounded_window).alias("first_window"),
            F.max("window_start").over(unbounded_window).alias("last_window"),
        )
    )


def build_heatmap_points(predictions: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Return zone centres weighted by actual and predicted demand, on a scale shared by both maps and all frames."""
    entries = _to_display_entries(predictions)
    max_demand = entries.agg(
        F.greatest(F.max("real"), F.max("pred"), F.lit(0.0))
    ).scalar()
    return entries.withColumn("scale", max_demand).select(
        "window_start",
        (F.col("lon") + grid.cell_degrees / 2).alias("center_lon"),
        (F.col("lat") + grid.cell_degrees / 2).alias("center_lat"),
        F.try_divide("real", "scale").alias("real_weight"),
        F.try_divide("pred", "scale").alias("pred_weight"),
    )
