"""Distance, duration, fare and speed distributions of the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.operators import distributions
from tripdemand.plans import inputs, sql


def _histogram_sql(value: str, predicate: str, upper: str, bins: int) -> str:
    return f"""
    WITH {sql.TIMED_TRIPS},
    kept AS (SELECT {value} AS v FROM timed WHERE {predicate}),
    marked AS (SELECT v, {upper} AS top, top / {bins} AS width, quantile_disc(v, 0.5) OVER () AS median FROM kept),
    binned AS (SELECT floor(v / width) AS slot, width, median FROM marked WHERE top > 0 AND v <= top)
    SELECT slot::INT AS bin, count(*) AS trip_count, slot * width AS bin_start,
        slot * width + width / 2 AS bin_center, median
    FROM binned WHERE slot < {bins} GROUP BY ALL"""


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin trip distance histogram up to the 99th percentile, with the median."""
    return distributions.distance_histogram(inputs.trips(spark, data_dir))


DISTANCE_HISTOGRAM_SQL = _histogram_sql(
    "trip_distance", "isfinite(v) AND v >= 0", "quantile_disc(v, 0.99) OVER ()", 50
)


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin fare histogram up to the 99th percentile, with the median."""
    return distributions.fare_histogram(inputs.trips(spark, data_dir))


FARE_HISTOGRAM_SQL = _histogram_sql(
    "fare_amt", "isfinite(v) AND v >= 0", "quantile_disc(v, 0.99) OVER ()", 50
)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trip duration histogram in three-minute bins up to three hours, with the median."""
    return distributions.duration_histogram(inputs.trips(spark, data_dir))


DURATION_HISTOGRAM_SQL = _histogram_sql(
    "seconds / 6e1", "v > 0 AND v <= 180", "18e1", 60
)


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of average trip speeds in 2 mph bins up to 100 mph, with the median."""
    return distributions.speed_histogram(inputs.trips(spark, data_dir))


SPEED_HISTOGRAM_SQL = _histogram_sql(
    "trip_distance / (nullif(seconds, 0) / 36e2)", "v > 0 AND v <= 100", "1e2", 50
)


def trip_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 99th percentile of distance, fare, duration and speed."""
    return distributions.measure_quantiles(inputs.trips(spark, data_dir))


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median fare per one-mile distance bucket."""
    return distributions.fare_by_distance(inputs.trips(spark, data_dir))


FARE_BY_DISTANCE_SQL = """
SELECT least(floor(trip_distance), 50)::INT AS mile, count(*) AS trip_count, avg(fare_amt) AS mean_fare,
    quantile_disc(fare_amt, 0.5) AS median_fare
FROM trips WHERE isfinite(trip_distance) AND trip_distance >= 0 AND isfinite(fare_amt) AND fare_amt >= 0
GROUP BY ALL"""
