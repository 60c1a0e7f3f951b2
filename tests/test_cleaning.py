"""Test type casting and cleaning of raw trips."""

import math

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import collect_dicts, collect_tuples
from tests.samples import LAT, LON, NAN, TRIPS_SCHEMA, make_timestamp, make_trip
from tripdemand.operators import cleaning
from tripdemand.schemas import MissingColumnsError
from tripdemand.settings import TEST_PERIOD

VALID_TRIPS = {
    "usual": make_trip(),
    "just far enough": make_trip(trip_distance=0.11),
    "failed odometer": make_trip(trip_distance=NAN),
    "exactly three hours": make_trip(seconds=10_800),
    "three hours in whole seconds": make_trip(seconds=10_800.5),
    "half a second": make_trip(seconds=0.5),
    "south-west corner": make_trip(start_lon=-74.3, start_lat=40.5),
    "north-east corner": make_trip(start_lon=-73.7, start_lat=40.9),
    "first second of the period": make_trip(make_timestamp("00:00")),
    "no fare, passengers or dropoff position": make_trip(
        fare_amt=-1.0, passenger_count=0, end_lon=None
    ),
}
INVALID_TRIPS = {
    "too short": make_trip(trip_distance=0.1),
    "no distance": make_trip(trip_distance=None),
    "no duration": make_trip(seconds=0),
    "backwards": make_trip(seconds=-1),
    "over three hours": make_trip(seconds=10_801),
    "on the map but outside the service area": make_trip(start_lon=-73.675),
    "no fix": make_trip(start_lat=NAN),
    "first second after the period": make_trip(make_timestamp("00:00", 32)),
    "unreadable pickup": make_trip(trip_pickup_datetime="soon"),
}


@pytest.mark.parametrize("case", [*VALID_TRIPS, *INVALID_TRIPS])
def test_cleaning_drops_invalid_trips_and_preserves_duplicates(spark, case):
    duplicated_df = samples.table(
        spark, TRIPS_SCHEMA, [(VALID_TRIPS | INVALID_TRIPS)[case]] * 2
    )
    assert cleaning.clean_trips(duplicated_df, TEST_PERIOD).count() == (
        2 if case in VALID_TRIPS else 0
    )


def test_audit_counts_independent_failures_and_rows_remaining_after_each_rule(spark):
    trips = samples.table(spark, TRIPS_SCHEMA, (VALID_TRIPS | INVALID_TRIPS).values())
    assert collect_tuples(cleaning.audit_cleaning(trips, TEST_PERIOD)) == [
        (1, "distance", 2, 17),
        (2, "time_order", 3, 14),
        (3, "area", 2, 12),
        (4, "duration", 2, 11),
        (5, "period", 2, len(VALID_TRIPS)),
    ]


@pytest.mark.parametrize("distance", ["Trip_Distance", "Trip_distance"])
def test_cleaning_accepts_different_column_casing_and_types(spark, distance):
    raw_df = samples.table(spark, TRIPS_SCHEMA, [make_trip()]).select(
        F.col("trip_pickup_datetime")
        .cast("timestamp_ntz")
        .alias("Trip_Pickup_DateTime"),
        F.col("trip_dropoff_datetime").cast("timestamp").alias("Trip_Dropoff_DateTime"),
        F.col("trip_distance").cast("int").alias(distance),
        F.col("start_lon").cast("string").alias("Start_Lon"),
        F.col("start_lat").alias("Start_Lat"),
    )
    assert collect_tuples(cleaning.clean_trips(raw_df)) == [
        (make_timestamp("08:00"), LON, LAT)
    ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="trip_distance, tip_amt"):
        cleaning.normalize_trips(
            samples.table(spark, TRIPS_SCHEMA, [make_trip()]).drop(
                "trip_distance", "tip_amt"
            )
        )


def test_derived_metrics_are_null_for_zero_divisor_and_propagate_nan(spark):
    rows = [
        make_trip(seconds=600.9),
        make_trip(seconds=0, fare_amt=0.0),
        make_trip(trip_distance=NAN, tip_amt=None),
    ]
    valid_row, zero_row, nan_row = collect_dicts(
        cleaning.normalize_trips(samples.table(spark, TRIPS_SCHEMA, rows))
    )
    assert (
        valid_row["duration_minutes"],
        valid_row["speed_mph"],
        valid_row["tip_pct"],
    ) == (10.0, 12.0, 10.0)
    assert (
        zero_row["duration_minutes"],
        zero_row["speed_mph"],
        zero_row["tip_pct"],
    ) == (0.0, None, None)
    assert math.isnan(nan_row["speed_mph"]) and nan_row["tip_pct"] is None


def test_missing_store_and_forward_flag_is_treated_as_not_forwarded(spark):
    trips = samples.table(
        spark,
        TRIPS_SCHEMA,
        [make_trip(store_and_forward=flag) for flag in (None, 0.0, NAN, 1.0)],
    )
    assert [split_df.count() for split_df in cleaning.split_forwarded(trips)] == [3, 1]
