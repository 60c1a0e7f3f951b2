"""Map exports: the pickup raster and frames comparing actual and predicted demand."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tripdemand.operators.frames import (
    ENTRIES_PER_PART,
    ENTRY_FIELDS,
    build_demand_frames,
    build_frame_index,
)
from tripdemand.operators.predictions import deduplicate_predictions
from tripdemand.operators.spatial import raster_counts, raster_summary, shade_raster
from tripdemand.schemas import DOUBLE, LONG, STRING, schema
from tripdemand.sources import files
from tripdemand.sources.tables import overwrite, read_predictions
from tripdemand.sources.trip_files import read_trips

log = logging.getLogger(__name__)

_ENTRY = schema(**dict.fromkeys(ENTRY_FIELDS, DOUBLE))
_FRAME = schema(
    frame_time=STRING,
    mae=DOUBLE,
    part=LONG,
    part_count=LONG,
    first_position=LONG,
    entries=ArrayType(_ENTRY),
)


def build_raster_layer(spark: SparkSession, raw_path: str, output: str) -> DataFrame:
    """Write the shaded raster of all pickups, with its legend in ``_legend.json``, and return the pixels."""
    layer = overwrite(shade_raster(raster_counts(read_trips(spark, raw_path))), output)
    legend = raster_summary(layer).first().asDict()
    files.write_json(spark, f"{output}/_legend.json", legend)
    log.info("Saved the pickup layer to %s: %s", output, legend)
    return layer


def export_frames(
    spark: SparkSession,
    predictions_path: str,
    output: str,
    latest_only: bool = False,
    entries_per_part: int = ENTRIES_PER_PART,
) -> None:
    """Overwrite the JSON export of a prediction log, using all rows or only each zone's latest revision.

    ``frames`` has one line per frame part. ``timeline`` has one line per frame, with its label, entry count and
    part count, and is in chronological order when its files are read in filename order.
    """
    predictions = read_predictions(spark, predictions_path)
    export_df = deduplicate_predictions(predictions) if latest_only else predictions
    index = build_frame_index(export_df, entries_per_part)
    frames_path = f"{output}/frames"
    timeline_path = f"{output}/timeline"
    with files.own_output(spark, frames_path), files.own_output(spark, timeline_path):
        build_demand_frames(export_df, entries_per_part, index).write.mode(
            "overwrite"
        ).json(frames_path)
        index.orderBy("window_start").drop("window_start").write.mode("overwrite").json(
            timeline_path
        )


def read_frames(spark: SparkSession, export: str) -> DataFrame:
    """Read the frames written by :func:`export_frames`."""
    return spark.read.schema(_FRAME).json(
        files.require_path(spark, f"{export}/frames", "exported frames")
    )
