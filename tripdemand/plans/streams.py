"""Streaming jobs run against the archived topic as a full backlog, a daily replay, or across a restart."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.jobs.training import train_family
from tripdemand.models.store import load_model
from tripdemand.operators.demand import has_lags, window_end
from tripdemand.plans import inputs, sql
from tripdemand.schemas import CELL, CELL_WINDOW, ZONE, ZONE_WINDOW
from tripdemand.settings import PREDICT_FROM, WARMUP, utc
from tripdemand.sources.topics import EARLIEST, LATEST, FolderTopic
from tripdemand.streaming import counts, features, lateness, replay, scoring
from tripdemand.streaming.consumer import Consumer, get_latest_revisions
from tripdemand.workspace import generate_temp_path

# Arrival times in the archive at which the second delivery or run starts, and at which a new consumer subscribes.
RESTART_AT = utc("2009-01-29 00:00:00")
JOIN_AT = utc("2009-01-29 12:00:00")

_LOGGED_COLUMNS = (
    "window_start",
    "window_end",
    *ZONE,
    "trip_count",
    "prediction",
    "error",
    "abs_error",
)


def _number_sql(field: str) -> str:
    is_number = f"json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN (body->>'$.{field}')::DOUBLE END"


# DuckDB's parser accepts unquoted NaN and Infinity, which are not valid JSON.
_IS_JSON = r"""json_valid(msg_value)
    AND NOT regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')"""

_PARSED = f"""parsed AS (
    SELECT *, arrived_at::DATE AS delivery_date,
        coalesce(pickup_datetime IS NOT NULL AND isfinite(start_lon) AND isfinite(start_lat), false) AS valid
    FROM (
        SELECT msg_offset, {sql.utc_timestamp("arrived_at")} AS arrived_at,
            {sql.parse_timestamp("body->>'$.pickup_datetime'")} AS pickup_datetime,
            {_number_sql("start_lon")} AS start_lon, {_number_sql("start_lat")} AS start_lat
        FROM (SELECT *, CASE WHEN {_IS_JSON} THEN msg_value::JSON END AS body FROM trip_messages)
    )
)"""

_BACKLOG = f"{_PARSED}, pickups AS (SELECT * FROM parsed WHERE valid), {sql.DEMAND}"

_TIMED = f"""{_PARSED},
deliveries AS (
    SELECT delivery_date, max(max(pickup_datetime) FILTER (valid)) OVER (
        ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 2 HOUR AS watermark
    FROM parsed GROUP BY delivery_date
),
timed AS (
    SELECT *,
        coalesce(time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE <= watermark, false) AS late
    FROM parsed JOIN deliveries USING (delivery_date)
)"""

_UPDATES = f"""{_TIMED}, updates AS (
    SELECT * EXCLUDE (added),
        (sum(added) OVER (PARTITION BY window_start, cell_x, cell_y ORDER BY delivery_date))::BIGINT AS trip_count
    FROM (SELECT delivery_date, {sql.DEMAND_KEYS}, count(*) AS added FROM timed WHERE valid AND NOT late GROUP BY ALL)
)"""

_REVISIONS = f"""{_UPDATES}, revisions AS (
    SELECT now.*, max(one.trip_count) AS lag_1, max(two.trip_count) AS lag_2
    FROM updates now
    LEFT JOIN updates one ON one.cell_x = now.cell_x AND one.cell_y = now.cell_y
        AND one.window_start = now.window_start - INTERVAL 15 MINUTE AND one.delivery_date <= now.delivery_date
    LEFT JOIN updates two ON two.cell_x = now.cell_x AND two.cell_y = now.cell_y
        AND two.window_start = now.window_start - INTERVAL 30 MINUTE AND two.delivery_date <= now.delivery_date
    GROUP BY ALL
),
scored AS (
    SELECT delivery_date, window_start, cell_x, cell_y, trip_count, {sql.LAG_BLEND} AS prediction
    FROM revisions WHERE {sql.IS_AFTER_WARMUP} AND {sql.HAS_LAGS}
)"""

_TWO_DELIVERIES = f"""{_PARSED},
first_delivery AS (SELECT * FROM parsed WHERE valid AND arrived_at < TIMESTAMP '2009-01-29'),
pickups AS (
    SELECT * FROM first_delivery
    UNION ALL SELECT * FROM parsed WHERE valid AND arrived_at >= TIMESTAMP '2009-01-29' AND coalesce(
        time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 135 MINUTE
            > (SELECT max(pickup_datetime) FROM first_delivery),
        true
    )
),
{sql.DEMAND}"""

_LOGGED_SCORES = f"""
SELECT window_start, {sql.WINDOW_END}, {sql.ZONE_CORNERS}, trip_count::DOUBLE AS trip_count,
    {sql.LAG_BLEND} AS prediction, prediction - trip_count AS error, abs(prediction - trip_count) AS abs_error
FROM lagged WHERE {sql.IS_AFTER_WARMUP} AND {sql.HAS_LAGS}"""

_CELL_SCORES = f"""
SELECT window_start, cell_x, cell_y, trip_count, lag_1::DOUBLE AS lag_1, lag_2::DOUBLE AS lag_2,
    {sql.LAG_BLEND} AS prediction
FROM lagged WHERE {sql.HAS_LAGS}"""


def _get_archive_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(inputs.table_path(data_dir, "trip_messages"))


def _consume_archive(
    spark: SparkSession, data_dir: str, start: replay.StreamStarter
) -> Consumer:
    return replay.consume_backlog(
        spark, _get_archive_topic(data_dir), generate_temp_path(spark, "stream"), start
    )


def _replay_by_day(
    spark: SparkSession, data_dir: str, start: replay.StreamStarter
) -> tuple[Consumer, Column]:
    return replay.replay_days(
        inputs.messages(spark, data_dir), generate_temp_path(spark, "stream"), start
    )


def _score_by_day(spark: SparkSession, data_dir: str) -> tuple[Consumer, Column]:
    start = partial(
        scoring.start_scoring,
        model=inputs.save_lag_blend(spark),
        emit=features.Emit.ON_COUNT_CHANGE,
    )
    return _replay_by_day(spark, data_dir, start)


def _trip_count_as_long() -> Column:
    return F.col("trip_count").cast("long").alias("trip_count")


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message stream into typed pickup events, dropping malformed messages."""
    return counts.read_decoded_events(
        spark, _consume_archive(spark, data_dir, counts.start_decoding).output
    )


STREAM_DECODE_EVENTS_SQL = f"""
WITH {_PARSED} SELECT msg_offset, pickup_datetime, start_lon, start_lat FROM parsed WHERE valid"""


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pickup count per zone and 15-minute window after consuming the backlog."""
    consumer = _consume_archive(spark, data_dir, counts.start_count_updates)
    totals = get_latest_revisions(counts.read_count_updates(spark, consumer.output))
    return totals.select("window_start", window_end(), *CELL, "trip_count")


STREAM_ZONE_DEMAND_SQL = f"""
WITH {_BACKLOG} SELECT window_start, {sql.WINDOW_END}, cell_x, cell_y, trip_count FROM demand"""


def stream_demand_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per zone and window for each daily batch that updates it."""
    consumer, delivery_date = _replay_by_day(
        spark, data_dir, counts.start_count_updates
    )
    return counts.read_count_updates(spark, consumer.output).select(
        delivery_date, *CELL_WINDOW, "trip_count"
    )


STREAM_DEMAND_UPDATES_SQL = f"WITH {_UPDATES} SELECT * FROM updates"


def stream_closed_window_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count per zone and window, emitted once when the watermark passes the window end."""
    consumer, _ = _replay_by_day(spark, data_dir, counts.start_closed_windows)
    return counts.read_closed_windows(spark, consumer.output)


STREAM_CLOSED_WINDOW_DEMAND_SQL = f"""
WITH {_UPDATES}
SELECT window_start, cell_x, cell_y, max(trip_count) AS trip_count FROM updates
WHERE window_start + INTERVAL 135 MINUTE <= (SELECT max(pickup_datetime) FROM parsed WHERE valid) GROUP BY ALL"""


def stream_late_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, late and accepted messages in each daily batch."""
    consumer, delivery_date = _replay_by_day(
        spark, data_dir, lateness.start_lateness_monitor
    )
    return lateness.read_lateness_metrics(spark, consumer.output).select(
        delivery_date, *lateness.LATENESS_METRICS_SCHEMA.names
    )


STREAM_LATE_MESSAGE_COUNTS_SQL = f"""
WITH {_TIMED}
SELECT delivery_date, watermark, count(*) AS message_count, count(*) FILTER (NOT valid) AS invalid_count,
    count(*) FILTER (valid AND late) AS late_count, count(*) FILTER (valid AND NOT late) AS accepted_count
FROM timed GROUP BY ALL"""


def _compute_stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.read_current_features(
        spark, _consume_archive(spark, data_dir, features.start_features).output
    )


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features from the stream alone, matching the training table's schema."""
    return (
        _compute_stream_features(spark, data_dir)
        .filter(has_lags())
        .drop(*CELL, "status")
    )


STREAM_LAG_FEATURES_SQL = f"WITH {_BACKLOG} {sql.FEATURE_ROWS}"


def stream_warmup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each streamed zone and window: scorable, or the reason it is skipped."""
    return _compute_stream_features(spark, data_dir).select(
        *CELL_WINDOW, "trip_count", "status"
    )


STREAM_WARMUP_STATUS_SQL = f"""
WITH {_BACKLOG}
SELECT window_start, cell_x, cell_y, trip_count,
    CASE WHEN NOT {sql.IS_AFTER_WARMUP} THEN 'before_start' WHEN {sql.HAS_LAGS} THEN 'scorable' ELSE 'missing_lag' END AS status
FROM lagged"""


def stream_demand_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message backlog with a saved model and return the prediction per zone and window."""
    consumer = _consume_archive(
        spark,
        data_dir,
        partial(scoring.start_scoring, model=inputs.save_lag_blend(spark)),
    )
    return scoring.read_current_scores(spark, consumer.output).select(*_LOGGED_COLUMNS)


STREAM_DEMAND_SCORING_SQL = f"WITH {_BACKLOG} {_LOGGED_SCORES}"


def live_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in two deliveries to the long-running scoring job, using its ten-second trigger.

    Stop the job once both deliveries are scored and return the latest prediction per zone and window.
    ``tripdemand score-stream --brokers ...`` runs the same job against Kafka until it is interrupted.
    """
    delivery_id = (F.col("arrived_at") >= F.lit(RESTART_AT)).cast("int")
    start = partial(scoring.start_scoring, model=inputs.save_lag_blend(spark))
    consumer = replay.replay_live(
        inputs.messages(spark, data_dir),
        delivery_id,
        generate_temp_path(spark, "stream"),
        start,
    )
    return scoring.read_current_scores(spark, consumer.output).select(*_LOGGED_COLUMNS)


LIVE_TOPIC_SCORING_SQL = f"WITH {_TWO_DELIVERIES} {_LOGGED_SCORES}"


def stream_scoring_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ridge model on the stored history, then score the stream with it."""
    model_path = generate_temp_path(spark, "model")
    train_family(
        spark, inputs.table_path(data_dir, "demand_history"), model_path, "linear"
    )
    consumer = _consume_archive(
        spark, data_dir, partial(scoring.start_scoring, model=model_path)
    )
    return scoring.read_current_scores(spark, consumer.output).select(
        *ZONE_WINDOW, _trip_count_as_long(), "prediction"
    )


def stream_prediction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a provisional prediction for each daily batch that changes a window's count."""
    consumer, delivery_date = _score_by_day(spark, data_dir)
    revisions = scoring.read_revisions(spark, consumer.output)
    return revisions.select(
        delivery_date, *CELL_WINDOW, _trip_count_as_long(), "prediction", "error"
    )


STREAM_PREDICTION_REVISIONS_SQL = (
    f"WITH {_REVISIONS} SELECT *, prediction - trip_count AS error FROM scored"
)


def stream_final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per zone and window, emitted on window close, for consumers that cannot handle updates."""
    start = partial(
        scoring.start_scoring,
        model=inputs.save_lag_blend(spark),
        emit=features.Emit.ON_CLOSE,
    )
    return scoring.read_revisions(
        spark, _consume_archive(spark, data_dir, start).output
    ).select(*_LOGGED_COLUMNS)


STREAM_FINAL_PREDICTIONS_SQL = f"""{STREAM_DEMAND_SCORING_SQL}
    AND window_start + INTERVAL 135 MINUTE <= (SELECT max(pickup_datetime) FROM pickups)"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring stream's metrics per daily batch: scored windows, their MAE, and skipped windows."""
    consumer, delivery_date = _score_by_day(spark, data_dir)
    reports = scoring.read_batch_reports(spark, consumer.checkpoint)
    return reports.select(
        delivery_date, "before_start_count", "missing_lag_count", "scored_count", "mae"
    )


STREAM_BATCH_METRICS_SQL = f"""
WITH {_REVISIONS}
SELECT delivery_date, count(*) FILTER (NOT {sql.IS_AFTER_WARMUP}) AS before_start_count,
    count(*) FILTER ({sql.IS_AFTER_WARMUP} AND NOT ({sql.HAS_LAGS})) AS missing_lag_count,
    count(*) FILTER ({sql.IS_AFTER_WARMUP} AND {sql.HAS_LAGS}) AS scored_count,
    avg(abs({sql.LAG_BLEND} - trip_count)) FILTER ({sql.IS_AFTER_WARMUP}) AS mae
FROM deliveries LEFT JOIN revisions USING (delivery_date) GROUP BY ALL"""


def stream_batch_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone-window pairs by predicted demand in each daily batch."""
    consumer, delivery_date = _score_by_day(spark, data_dir)
    reports = scoring.read_batch_reports(spark, consumer.checkpoint)
    zones = reports.select(
        delivery_date, F.posexplode("top_zones").alias("index", "zone")
    )
    return zones.select(
        "delivery_date", (F.col("index") + 1).alias("position"), "zone.*"
    ).drop(*ZONE)


STREAM_BATCH_TOP_ZONES_SQL = f"""
WITH {_REVISIONS}
SELECT delivery_date,
    (row_number() OVER (PARTITION BY delivery_date ORDER BY prediction DESC, window_start, cell_x, cell_y))::INT
        AS position,
    * EXCLUDE (delivery_date)
FROM scored QUALIFY position <= 10"""


def _score_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    second_run_at: datetime,
    starting_offsets: str,
    predict_from: datetime,
) -> DataFrame:
    """Append messages that arrived before ``second_run_at`` and run scoring, then append the rest and restart it."""
    work_dir = generate_temp_path(spark, "stream")
    topic = replay.create_topic(spark, work_dir)
    consumer = replay.create_backlog_consumer(topic, work_dir, starting_offsets)
    messages = inputs.messages(spark, data_dir)
    model = load_model(spark, inputs.save_lag_blend(spark))
    in_first_run = F.col("arrived_at") < F.lit(second_run_at)
    for arrival_filter in (in_first_run, ~in_first_run):
        topic.append(messages.filter(arrival_filter))
        scoring.start_scoring(spark, consumer, model, predict_from).awaitTermination()
    latest_scores = scoring.read_current_scores(spark, consumer.output)
    return latest_scores.select(
        *CELL_WINDOW, _trip_count_as_long(), *consumer.grid.lag_columns, "prediction"
    )


def stream_scoring_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score part of the archive, restart from the checkpoint for the rest, and return the final predictions."""
    return _score_in_two_runs(spark, data_dir, RESTART_AT, EARLIEST, PREDICT_FROM)


STREAM_SCORING_RESTART_SQL = (
    f"WITH {_TWO_DELIVERIES} {_CELL_SCORES} AND {sql.IS_AFTER_WARMUP}"
)


def stream_scoring_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a topic from the latest offset and start predicting once the stream has populated both lags."""
    return _score_in_two_runs(spark, data_dir, JOIN_AT, LATEST, JOIN_AT + WARMUP)


STREAM_SCORING_FROM_LATEST_SQL = f"""
WITH {_PARSED}, pickups AS (SELECT * FROM parsed WHERE valid AND arrived_at >= TIMESTAMP '2009-01-29 12:00:00'),
{sql.DEMAND} {_CELL_SCORES} AND window_start >= TIMESTAMP '2009-01-29 12:45:00'"""
