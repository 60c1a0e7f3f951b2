"""Trip patterns by pickup time, passenger count and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.operators import patterns
from tripdemand.plans import inputs, sql


def _load_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.hourly_pickups(inputs.trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by hour of day."""
    return patterns.trips_by_hour(_load_hourly_pickups(spark, data_dir))


TRIPS_BY_HOUR_SQL = f"""
WITH {sql.TIMED_TRIPS}
SELECT slot::INT AS hour, count(pickup) AS trip_count
FROM range(24) slots(slot) LEFT JOIN timed ON hour(pickup) = slot GROUP BY ALL"""


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by day of week, starting on Monday."""
    return patterns.trips_by_weekday(_load_hourly_pickups(spark, data_dir))


TRIPS_BY_WEEKDAY_SQL = f"""
WITH {sql.TIMED_TRIPS}
SELECT slot::INT AS day_order, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][slot] AS day_name,
    (slot % 7 + 1)::INT AS dayofweek, count(pickup) AS trip_count
FROM range(1, 8) slots(slot) LEFT JOIN timed ON isodow(pickup) = slot GROUP BY ALL"""


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by calendar month, which also reveals incorrect meter dates."""
    return patterns.trips_by_month(_load_hourly_pickups(spark, data_dir))


TRIPS_BY_MONTH_SQL = f"""
WITH {sql.TIMED_TRIPS}
SELECT strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS trip_count FROM timed GROUP BY ALL"""


def trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by calendar year."""
    return patterns.trips_by_year(_load_hourly_pickups(spark, data_dir))


TRIPS_BY_YEAR_SQL = f"""
WITH {sql.TIMED_TRIPS} SELECT year(pickup)::INT AS pickup_year, count(*) AS trip_count FROM timed GROUP BY ALL"""


def passenger_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by number of passengers, from one to six."""
    return patterns.passenger_frequency(inputs.trips(spark, data_dir))


PASSENGER_FREQUENCY_SQL = """
SELECT passenger_count::INT AS passenger_count, count(*) AS trip_count
FROM trips WHERE trips.passenger_count BETWEEN 1 AND 6 GROUP BY ALL"""


def payment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw payment type values by trip count."""
    return patterns.payment_frequency(inputs.trips(spark, data_dir))


PAYMENT_FREQUENCY_SQL = """
SELECT payment_type, count(*) AS trip_count, rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM trips WHERE payment_type IS NOT NULL GROUP BY payment_type"""


def payment_frequency_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by payment method after trimming and lowercasing the labels."""
    return patterns.payment_methods(inputs.trips(spark, data_dir))


PAYMENT_FREQUENCY_MERGED_SQL = """
SELECT lower(trim(payment_type, ' ')) AS payment_method, count(*) AS trip_count,
    count(DISTINCT payment_type) AS spelling_count
FROM trips WHERE trim(payment_type, ' ') <> '' GROUP BY ALL"""


def tip_pct_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip percentage by pickup hour."""
    return patterns.tip_percentage_by_hour(inputs.trips(spark, data_dir))


TIP_PCT_BY_HOUR_SQL = f"""
WITH {sql.TIMED_TRIPS}
SELECT hour(pickup)::INT AS hour, avg(tip_amt / fare_amt * 100) FILTER (isfinite(tip_amt)) AS avg_tip_pct
FROM timed WHERE isfinite(fare_amt) AND fare_amt > 0 GROUP BY ALL"""
