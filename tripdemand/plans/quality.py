"""Data quality checks and exploratory analysis of the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.jobs.exploration import explore_trips
from tripdemand.operators import cleaning, profiling, sampling
from tripdemand.plans import inputs, sql
from tripdemand.schemas import ROW_ID
from tripdemand.settings import TEST_PERIOD
from tripdemand.workspace import generate_temp_path


def explore_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all exploration reports and list which were written or skipped due to missing columns."""
    return explore_trips(
        spark,
        inputs.table_path(data_dir, "trips"),
        generate_temp_path(spark, "exploration"),
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trip column: null counts, approximate distinct counts, ranges and summary statistics."""
    return profiling.column_profile(inputs.trips(spark, data_dir))


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per trip column to identify columns too sparse to use."""
    return profiling.null_profile(inputs.trips(spark, data_dir))


TRIP_NULL_PROFILE_SQL = """
WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips) ON COLUMNS(*) INTO NAME column_name VALUE filled),
counted AS (SELECT column_name, (SELECT count(*) FROM trips) AS total_rows, filled FROM filled)
SELECT column_name, total_rows, total_rows - filled AS null_count,
    ((20000 * null_count + total_rows) // nullif(2 * total_rows, 0)) / 1e2 AS null_percentage,
    (rank() OVER (ORDER BY filled))::INT AS null_rank
FROM counted"""


def trip_exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts and quartiles of the numeric trip columns."""
    return profiling.exact_quartiles(inputs.trips(spark, data_dir))


TRIP_EXACT_QUARTILES_SQL = """
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (vendor_name, trip_pickup_datetime, trip_dropoff_datetime, payment_type))::DOUBLE
    FROM trips
),
names AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM numbers) ON COLUMNS(*) INTO NAME column_name VALUE filled),
cells AS (SELECT * FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE v) WHERE isfinite(v))
SELECT column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_count,
    quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS median, quantile_disc(v, 0.75) AS q3
FROM names LEFT JOIN cells USING (column_name) GROUP BY ALL"""


def trip_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of duplicate trips (total rows minus distinct rows)."""
    return profiling.count_duplicates(inputs.trips(spark, data_dir))


TRIP_DUPLICATE_COUNT_SQL = """
WITH counted AS (
    SELECT (SELECT count(*) FROM trips) AS total_rows, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trips)
)
SELECT *, total_rows - distinct_rows AS duplicate_count FROM counted"""


def trip_duplicate_count_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicates in a 10% sample to avoid shuffling all trips."""
    return sampling.sampled_duplicate_count(
        inputs.trips(spark, data_dir, with_row_id=True)
    )


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 10% sample of the trips, reproducible for the same files on any cluster."""
    return sampling.sample_rows(inputs.trips(spark, data_dir, with_row_id=True)).drop(
        ROW_ID
    )


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps and derive duration, speed and tip percentage for every trip."""
    return cleaning.normalize_trips(inputs.trips(spark, data_dir))


NORMALIZE_TRIPS_SQL = f"""
WITH {sql.TIMED_TRIPS}
SELECT pickup AS pickup_datetime, dropoff AS dropoff_datetime, start_lon, start_lat, trip_distance,
    seconds / 6e1 AS duration_minutes, trip_distance / (nullif(seconds, 0) / 36e2) AS speed_mph,
    tip_amt / nullif(fare_amt, 0) * 100 AS tip_pct
FROM timed"""


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected by each cleaning rule when preparing the test period's events."""
    return cleaning.audit_cleaning(inputs.trips(spark, data_dir), TEST_PERIOD)


CLEANING_RULE_AUDIT_SQL = f"""
WITH {sql.CHECKED_TRIPS}
SELECT 1 AS step, 'distance' AS rule_name,
    count(*) FILTER (NOT distance) AS failed_count, count(*) FILTER (distance) AS remaining_count FROM checked
UNION ALL SELECT 2, 'time_order', count(*) FILTER (NOT time_order),
    count(*) FILTER (distance AND time_order) FROM checked
UNION ALL SELECT 3, 'area', count(*) FILTER (NOT area),
    count(*) FILTER (distance AND time_order AND area) FROM checked
UNION ALL SELECT 4, 'duration', count(*) FILTER (NOT duration),
    count(*) FILTER (distance AND time_order AND area AND duration) FROM checked
UNION ALL SELECT 5, 'period', count(*) FILTER (NOT period),
    count(*) FILTER (distance AND time_order AND area AND duration AND period) FROM checked"""
