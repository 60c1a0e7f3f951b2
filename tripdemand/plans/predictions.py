"""Reports and exports built from a scoring stream's prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.numbers import quantile_bucket
from tripdemand.jobs.maps import export_frames, read_frames
from tripdemand.operators import frames, predictions
from tripdemand.plans import inputs, sql
from tripdemand.sources import files
from tripdemand.sources.segments import append_segments
from tripdemand.streaming.upsert import (
    PARTITION_COLUMNS,
    read_current_table,
    start_upsert,
)
from tripdemand.workspace import generate_temp_path

# Number of batches of consecutive epochs used to replay the prediction log.
LOG_DELIVERIES = 3

_LOG = f"log AS (SELECT * REPLACE ({sql.utc_timestamp('window_start')} AS window_start) FROM prediction_log)"

_LATEST = f"""{_LOG}, latest AS (
    SELECT window_start, zone_lon, zone_lat, epoch_id, trip_count, prediction FROM log
    QUALIFY row_number() OVER (
        PARTITION BY window_start, zone_lon, zone_lat ORDER BY epoch_id DESC, trip_count DESC, prediction DESC
    ) = 1
)"""

_ERRORS = "prediction - trip_count AS error, abs(prediction - trip_count) AS abs_error"
_TENTHS = "floor(10 * trip_count + 5e-1)::BIGINT AS real_tenths, floor(10 * prediction + 5e-1)::BIGINT AS pred_tenths"


def _load_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.deduplicate_predictions(inputs.prediction_log(spark, data_dir))


def evaluate_stream_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row and window counts, time range and accuracy metrics for the full prediction log."""
    return predictions.evaluate_predictions(inputs.prediction_log(spark, data_dir))


EVALUATE_STREAM_OUTPUT_SQL = f"""
WITH {_LOG}
SELECT count(*) AS row_count, count(DISTINCT window_start) AS window_count, min(window_start) AS first_window,
    max(window_start) AS last_window, {sql.RMSE}, {sql.MAE}, {sql.R2}
FROM log"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per zone and window, with its errors and revision count."""
    return predictions.latest_predictions_with_errors(
        inputs.prediction_log(spark, data_dir)
    )


LATEST_PREDICTIONS_SQL = f"""
WITH {_LATEST},
revisions AS (SELECT window_start, zone_lon, zone_lat, count(DISTINCT epoch_id) AS revision_count FROM log GROUP BY ALL)
SELECT latest.*, {_ERRORS}, revision_count FROM latest JOIN revisions USING (window_start, zone_lon, zone_lat)"""


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log by zone and window, resuming the stream from its checkpoint for each replayed batch."""
    work_dir = generate_temp_path(spark, "upsert")
    source_path = f"{work_dir}/log"
    table_path = files.make_folder(spark, f"{work_dir}/table")
    prediction_log = inputs.prediction_log(spark, data_dir)
    min_epoch, max_epoch = prediction_log.agg(
        F.min("epoch_id"), F.max("epoch_id")
    ).first()
    if min_epoch is not None:
        boundaries = (
            min_epoch + (max_epoch - min_epoch) * index // LOG_DELIVERIES
            for index in range(1, LOG_DELIVERIES)
        )
        batch_index = quantile_bucket(F.col("epoch_id"), map(F.lit, boundaries))
        for _ in append_segments(prediction_log, batch_index, source_path):
            start_upsert(
                spark, source_path, table_path, f"{work_dir}/checkpoint"
            ).awaitTermination()
    return read_current_table(spark, table_path).drop(*PARTITION_COLUMNS)


STREAM_UPSERT_PREDICTIONS_SQL = f"WITH {_LATEST} SELECT *, {_ERRORS} FROM latest"


def daily_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's daily accuracy metrics against final trip counts."""
    return predictions.accuracy_by_day(_load_current_predictions(spark, data_dir))


DAILY_PREDICTION_METRICS_SQL = f"""
WITH {_LATEST}
SELECT window_start::DATE AS window_date, count(*) AS row_count, {sql.RMSE}, {sql.MAE}, {sql.R2}
FROM latest GROUP BY ALL"""


def prediction_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's error metrics by hour of day."""
    return predictions.accuracy_by_hour(_load_current_predictions(spark, data_dir))


PREDICTION_ERROR_BY_HOUR_SQL = f"""
WITH {_LATEST}
SELECT hour, is_rush_hour, count(*) AS row_count, {sql.BIAS}, {sql.MAE}, {sql.RMSE}, {sql.R2}
FROM (SELECT *, {sql.CALENDAR} FROM latest) GROUP BY ALL"""


def prediction_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's bias, MAE and RMSE by zone."""
    return predictions.accuracy_by_zone(_load_current_predictions(spark, data_dir))


PREDICTION_ERROR_BY_ZONE_SQL = f"""
WITH {_LATEST}
SELECT zone_lon, zone_lat, count(*) AS window_count, avg(trip_count) AS mean_demand, {sql.BIAS}, {sql.MAE}, {sql.RMSE}
FROM latest GROUP BY ALL"""


def logged_error_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's MAE by quartile of actual demand."""
    return predictions.accuracy_by_demand(_load_current_predictions(spark, data_dir))


LOGGED_ERROR_BY_QUARTILE_SQL = f"""
WITH {_LATEST}, cut AS (SELECT *, quantile_disc(trip_count, [0.25, 0.5, 0.75]) OVER () AS cuts FROM latest)
SELECT (cuts[1] < trip_count)::INT + (cuts[2] < trip_count)::INT + (cuts[3] < trip_count)::INT AS bucket,
    count(*) AS row_count, avg(trip_count) AS mean_demand, {sql.MAE}
FROM cut GROUP BY ALL"""


def first_prediction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest prediction windows and the total window count."""
    return predictions.get_earliest_windows(inputs.prediction_log(spark, data_dir))


FIRST_PREDICTION_WINDOWS_SQL = f"""
WITH {_LOG}
SELECT (row_number() OVER (ORDER BY window_start))::INT AS position, window_start, count(*) OVER () AS window_count
FROM (SELECT DISTINCT window_start FROM log) QUALIFY position <= 5"""


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 zone-window pairs with the highest predicted demand."""
    return predictions.get_top_predictions(_load_current_predictions(spark, data_dir))


TOP_PREDICTIONS_SQL = f"""
WITH {_LATEST}
SELECT (row_number() OVER (ORDER BY prediction DESC, window_start, zone_lon, zone_lat))::INT AS position, *
FROM latest QUALIFY position <= 20"""


def prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 rows of the prediction log."""
    return predictions.preview_predictions(inputs.prediction_log(spark, data_dir))


PREDICTION_LISTING_SQL = f"""
WITH {_LOG}
SELECT (row_number() OVER (ORDER BY window_start, prediction DESC, zone_lon, zone_lat, epoch_id, trip_count))::INT
    AS position, window_start, zone_lon, zone_lat, epoch_id, trip_count, prediction
FROM log QUALIFY position <= 20"""


def export_demand_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prediction log as JSON map frames and read their entries back."""
    export_path = generate_temp_path(spark, "frames")
    export_frames(spark, inputs.table_path(data_dir, "prediction_log"), export_path)
    return frames.explode_frame_entries(read_frames(spark, export_path))


EXPORT_DEMAND_FRAMES_SQL = f"""
WITH {_LOG}, shown AS (SELECT window_start, round(zone_lon, 2) AS lon, round(zone_lat, 2) AS lat, {_TENTHS} FROM log)
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS frame_time,
    row_number() OVER (frame ORDER BY lon, lat, real_tenths, pred_tenths) AS position,
    lon, lat, real_tenths / 1e1 AS real, pred_tenths / 1e1 AS pred,
    ((20 * sum(abs(real_tenths - pred_tenths)) OVER frame + count(*) OVER frame) // (2 * count(*) OVER frame)) / 1e2
        AS mae
FROM shown WINDOW frame AS (PARTITION BY window_start)"""


def window_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE per window as displayed on the map, using each zone's latest revision."""
    return frames.window_mae(_load_current_predictions(spark, data_dir))


WINDOW_MAE_SQL = f"""
WITH {_LATEST}
SELECT window_start, count(*) AS zone_count,
    ((20 * sum(abs(real_tenths - pred_tenths)) + count(*)) // (2 * count(*))) / 1e2 AS mae
FROM (SELECT window_start, {_TENTHS} FROM latest) GROUP BY ALL"""


def frame_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's index, label and active zone count for the playback timeline."""
    return frames.frame_summary(inputs.prediction_log(spark, data_dir))


FRAME_SUMMARY_SQL = f"""
WITH {_LOG}
SELECT window_start, row_number() OVER (ORDER BY window_start) - 1 AS frame_index,
    strftime(window_start, '%m-%d %H:%M') AS frame_label, count(*) AS entry_count,
    count(DISTINCT (zone_lon, zone_lat)) AS active_zones,
    min(window_start) OVER () AS first_window, max(window_start) OVER () AS last_window
FROM log GROUP BY window_start"""


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap points at zone centres, with actual and predicted demand normalized to the same scale."""
    return frames.build_heatmap_points(inputs.prediction_log(spark, data_dir))


HEAT_POINTS_SQL = f"""
WITH {_LOG}, shown AS (SELECT *, {_TENTHS} FROM log),
scaled AS (SELECT *, nullif(max(greatest(real_tenths, pred_tenths, 0)) OVER (), 0) / 1e1 AS scale FROM shown)
SELECT window_start, round(zone_lon, 2) + 5e-3 AS center_lon, round(zone_lat, 2) + 5e-3 AS center_lat,
    real_tenths / 1e1 / scale AS real_weight, pred_tenths / 1e1 / scale AS pred_weight
FROM scaled"""
