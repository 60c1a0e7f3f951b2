"""Queries that transform trips into pickup events, messages, zone demand and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.jobs.demand_table import DemandTable
from tripdemand.jobs.events import prepare_events, publish_events
from tripdemand.jobs.features import build_features
from tripdemand.operators import demand, messages
from tripdemand.operators.cleaning import clean_trips, split_forwarded
from tripdemand.plans import inputs, sql
from tripdemand.sources.tables import read_events, read_messages
from tripdemand.sources.topics import FolderTopic
from tripdemand.workspace import generate_temp_path


def prepare_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips and write the test period's pickup events for replay."""
    output_path = generate_temp_path(spark, "events")
    prepare_events(spark, inputs.table_path(data_dir, "trips"), output_path)
    return read_events(spark, output_path)


PREPARE_TEST_EVENTS_SQL = f"""
WITH {sql.CLEAN_EVENTS} SELECT pickup_datetime, start_lon, start_lat FROM pickups WHERE period"""


def earliest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50,000 earliest pickup events for a short replay."""
    return messages.get_earliest_events(inputs.events(spark, data_dir))


EARLIEST_EVENTS_SQL = f"""
WITH {sql.STORED_EVENTS}
SELECT row_number() OVER (ORDER BY pickup_datetime, start_lon, start_lat) AS position, *
FROM pickups QUALIFY position <= 50000"""


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored pickup events in event-time order and read the messages back from the topic."""
    topic = FolderTopic(generate_temp_path(spark, "topic"))
    publish_events(spark, inputs.table_path(data_dir, "pickup_events"), topic)
    published_df = messages.with_payload(read_messages(spark, topic.path))
    return published_df.select(
        F.col("msg_offset").alias("send_order"), "msg_key", "payload.*"
    )


PUBLISH_EVENT_MESSAGES_SQL = f"""
WITH {sql.STORED_EVENTS}
SELECT row_number() OVER (ORDER BY pickups.pickup_datetime, start_lon, start_lat) AS send_order,
    concat(floor(100 * start_lon + 5e-1) / 100, ':', floor(100 * start_lat + 5e-1) / 100) AS msg_key,
    strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime, start_lon, start_lat
FROM pickups"""


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and 15-minute window."""
    return demand.zone_demand(inputs.events(spark, data_dir))


ZONE_DEMAND_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.DEMAND}
SELECT window_start, {sql.WINDOW_END}, cell_x, cell_y, {sql.ZONE_CORNERS}, trip_count FROM demand"""


def zone_demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone demand with lag features from exactly one and two windows earlier."""
    return demand.with_lags(demand.count_demand(inputs.events(spark, data_dir)))


ZONE_DEMAND_LAGS_SQL = f"WITH {sql.STORED_EVENTS}, {sql.DEMAND} SELECT * FROM lagged"


def zone_lag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each zone's demand that has both lag features required for scoring."""
    return demand.lag_coverage(demand.count_demand(inputs.events(spark, data_dir)))


ZONE_LAG_COVERAGE_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.DEMAND}
SELECT cell_x, cell_y, count(*) AS window_count, count(*) FILTER ({sql.HAS_LAGS}) AS scorable_windows,
    sum(trip_count)::BIGINT AS trip_count, sum(if({sql.HAS_LAGS}, trip_count, 0))::BIGINT AS scorable_trips,
    scorable_trips / sum(trip_count)::DOUBLE AS scorable_share
FROM lagged GROUP BY cell_x, cell_y"""


def demand_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone demand by day of week and hour, with the model's calendar flags."""
    return demand.demand_by_calendar(
        demand.count_demand(inputs.events(spark, data_dir))
    )


DEMAND_BY_CALENDAR_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.DEMAND}
SELECT dayofweek, hour, is_weekend, is_rush_hour, is_late_night, count(*) AS zone_windows,
    sum(trip_count)::BIGINT AS trip_count, avg(trip_count) AS mean_demand, max(trip_count) AS max_demand
FROM (SELECT trip_count, {sql.CALENDAR} FROM demand) GROUP BY ALL"""


def build_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table: demand per zone and 15-minute window with calendar and lag features."""
    return build_features(
        spark,
        inputs.table_path(data_dir, "trips"),
        generate_temp_path(spark, "features"),
    )


BUILD_DEMAND_FEATURES_SQL = f"WITH {sql.CLEAN_EVENTS}, {sql.DEMAND} {sql.FEATURE_ROWS}"


def merge_forwarded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load demand from on-time trips, merge late-arriving store-and-forward trips, and return the changed rows."""
    on_time_trips, forwarded_trips = split_forwarded(inputs.trips(spark, data_dir))
    table = DemandTable(spark, generate_temp_path(spark, "demand"))
    table.merge(clean_trips(on_time_trips), "sent-at-once")
    return table.merge(clean_trips(forwarded_trips), "held-back")


MERGE_FORWARDED_TRIPS_SQL = f"""
WITH {sql.CLEAN_EVENTS}, {sql.DEMAND},
first_load AS (
    SELECT {sql.DEMAND_KEYS}, count(*) AS trip_count
    FROM pickups WHERE store_and_forward IS DISTINCT FROM 1 GROUP BY ALL
),
altered AS (SELECT * FROM lagged EXCEPT ({sql.with_lags("first_load")}))
SELECT window_start, cell_x, cell_y, if(first_load.trip_count IS NULL, 'insert', 'update') AS change,
    altered.trip_count, lag_1, lag_2
FROM altered LEFT JOIN first_load USING (window_start, cell_x, cell_y)"""
