"""Trip patterns by pickup time, passenger count and payment. All reports run on raw, uncleaned trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.measures import tip_percentage
from tripdemand.functions.numbers import finite_or_null, is_finite
from tripdemand.functions.times import MONTH_FORMAT, floor_time
from tripdemand.operators.literals import fill_missing_keys, create_literal_table
from tripdemand.operators.ordering import rank_by_count
from tripdemand.operators.raw_columns import PICKUP_TIME
from tripdemand.operators.tallies import AggregationSpec
from tripdemand.schemas import INT, STRING, schema

# Weekdays in report order, mapped to Spark's dayofweek values.
WEEKDAYS = {"Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7, "Sun": 1}

MAX_PASSENGERS = 6


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per hourly bucket (null if unparseable). The four calendar reports roll up this single scan."""
    return hourly_pickups_spec().report(trips)


def hourly_pickups_spec() -> AggregationSpec:
    return AggregationSpec(
        [PICKUP_TIME],
        {"pickup_hour": floor_time(F.col(PICKUP_TIME), timedelta(hours=1))},
    )


def _roll_up_counts(hourly: DataFrame, group_key: Column) -> DataFrame:
    return hourly.groupBy(group_key).agg(F.sum("trip_count").alias("trip_count"))


def trips_by_hour(hourly: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_pickups` by hour of day, including all 24 hours."""
    hours = hourly.sparkSession.range(0, 24, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    return fill_missing_keys(
        hours,
        _roll_up_counts(hourly, F.hour("pickup_hour").alias("hour")),
        "hour",
        "trip_count",
    )


def trips_by_weekday(hourly: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_pickups` by day of week, including all seven days, Monday first."""
    weekdays = create_literal_table(
        hourly.sparkSession,
        [
            (day_order, day_name, day_of_week)
            for day_order, (day_name, day_of_week) in enumerate(
                WEEKDAYS.items(), start=1
            )
        ],
        schema(day_order=INT, day_name=STRING, dayofweek=INT),
    )
    counts = _roll_up_counts(hourly, F.dayofweek("pickup_hour").alias("dayofweek"))
    return fill_missing_keys(weekdays, counts, "dayofweek", "trip_count")


def trips_by_month(hourly: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_pickups` by calendar month; unparseable timestamps are grouped under null."""
    return _roll_up_counts(
        hourly, F.date_format("pickup_hour", MONTH_FORMAT).alias("pickup_month")
    )


def trips_by_year(hourly: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_pickups` by calendar year; unparseable timestamps are grouped under null."""
    return _roll_up_counts(hourly, F.year("pickup_hour").alias("pickup_year"))


def passenger_frequency(
    trips: DataFrame, max_passengers: int = MAX_PASSENGERS
) -> DataFrame:
    """Count trips by passenger count, from 1 to ``max_passengers``."""
    return passenger_frequency_spec(max_passengers).report(trips)


def passenger_frequency_spec(max_passengers: int = MAX_PASSENGERS) -> AggregationSpec:
    passenger_count = F.col("passenger_count")
    return AggregationSpec(
        ["passenger_count"],
        {"passenger_count": passenger_count.cast("int")},
        passenger_count.between(1, max_passengers),
    )


def payment_frequency(trips: DataFrame) -> DataFrame:
    """Count trips per raw payment label, most frequent first."""
    return rank_payments(payment_frequency_spec().report(trips))


def payment_frequency_spec() -> AggregationSpec:
    payment_type = F.col("payment_type")
    return AggregationSpec(
        ["payment_type"], {"payment_type": payment_type}, payment_type.isNotNull()
    )


def rank_payments(labels: DataFrame) -> DataFrame:
    """Rank payment labels by trip count. Labels are free text, so cardinality may be high."""
    return rank_by_count(labels, "trip_count", "count_rank").orderBy(
        "count_rank", "payment_type"
    )


def payment_methods(trips: DataFrame) -> DataFrame:
    """Count trips per payment method, merging labels that differ only in case or surrounding spaces."""
    return (
        payment_frequency_spec()
        .report(trips)
        .filter(F.trim("payment_type") != "")
        .groupBy(F.lower(F.trim("payment_type")).alias("payment_method"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.count("*").alias("spelling_count"),
        )
    )


def tip_percentage_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the mean per-trip tip percentage of paid trips by pickup hour, not weighted by fare."""
    return tip_percentage_spec().report(trips)


def tip_percentage_spec() -> AggregationSpec:
    fare = F.col("fare_amt")
    return AggregationSpec(
        [PICKUP_TIME, "fare_amt", "tip_amt"],
        keys={"hour": F.hour(PICKUP_TIME)},
        where=is_finite(fare) & (fare > 0),
        means={"avg_tip_pct": tip_percentage(finite_or_null(F.col("tip_amt")), fare)},
        finish=lambda df: df.drop("trip_count"),
    )
