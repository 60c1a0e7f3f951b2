"""Test named queries against hand-computed results, covering ties, boundary values and empty groups."""

from datetime import date, datetime

import pytest

from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    CELL_X,
    CELL_Y,
    INF,
    NAN,
    QUARTER_HOUR,
    make_timestamp,
    event,
    make_history_row,
    make_prediction_row,
    make_trip,
)
from tripdemand.plans import demand, distributions, patterns, predictions, training

WEST, EAST, LAT = -74.0, -73.99, 40.75

# After deduplication, the errors are +1 and -1 in the west zone, and +4 and (a day later) -2 in the east zone.
PREDICTION_LOG_ROWS = [
    make_prediction_row(1, make_timestamp("08:00"), 1, 9, WEST),
    make_prediction_row(2, make_timestamp("08:00"), 2, 3, WEST),
    make_prediction_row(2, make_timestamp("08:00"), 2, 3, WEST),
    make_prediction_row(2, make_timestamp("08:45"), 4, 3, WEST),
    make_prediction_row(3, make_timestamp("10:00"), 6, 7, EAST),
    make_prediction_row(3, make_timestamp("10:00"), 6, 10, EAST),
    make_prediction_row(9, make_timestamp("08:00", 28), 6, 4, EAST),
]


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: collect_tuples(
        query(spark, samples.write_tables(tmp_path, **tables))
    )


def test_lag_coverage(result):
    busy_zone_events = [
        event(make_timestamp(time_str))
        for time_str in (
            "08:00",
            "08:15",
            "08:30",
            "08:31",
            "08:44:59",
            "09:00",
            "09:15",
            "09:16",
        )
    ]
    actual = result(
        demand.zone_lag_coverage,
        pickup_events=[
            *busy_zone_events,
            event(make_timestamp("08:30"), lon=-73.975),
            event(None),
        ],
    )
    assert_same_rows(
        actual,
        [(CELL_X, CELL_Y, 5, 1, 8, 3, 0.375), (CELL_X + 1, CELL_Y, 1, 0, 1, 0, 0.0)],
    )


def test_demand_by_calendar(result):
    tuesday_events = [
        *[event(make_timestamp("09:00"))] * 4,
        event(make_timestamp("09:59:59")),
        event(make_timestamp("09:00", 20), lon=-73.975),
    ]
    actual = result(
        demand.demand_by_calendar,
        pickup_events=[
            *tuesday_events,
            event(make_timestamp("10:00")),
            event(make_timestamp("03:59", 25)),
        ],
    )
    expected = [
        (3, 9, 0, 1, 0, 3, 6, 2.0, 4),
        (3, 10, 0, 0, 0, 1, 1, 1.0, 1),
        (1, 3, 1, 0, 1, 1, 1, 1.0, 1),
    ]
    assert_same_rows(actual, expected)


def test_distance_histogram_excludes_values_at_or_above_p99(result):
    miles = [0.0] * 49 + [0.5] + [0.99] * 47 + [24.9, 25.0, 900.0, -1.0, NAN, INF, None]
    actual = result(
        distributions.distance_histogram,
        trips=[make_trip(trip_distance=value) for value in miles],
    )
    assert_same_rows(
        actual,
        [(0, 49, 0.0, 0.25, 0.5), (1, 48, 0.5, 0.75, 0.5), (49, 1, 24.5, 24.75, 0.5)],
    )


def test_speed_histogram_includes_100_mph_in_median_only(result):
    valid_cases = [(1, 3600), (2, 3600), (-6, -1800), (50, 1800), (50, 1800)]
    cases = [*valid_cases, (0, 3600), (5, 0), (101, 3600), (-1, 3600), (NAN, 3600)]
    trips = [
        make_trip(seconds=seconds, trip_distance=float(miles))
        for miles, seconds in cases
    ]
    expected = [
        (0, 1, 0.0, 1.0, 12.0),
        (1, 1, 2.0, 3.0, 12.0),
        (6, 1, 12.0, 13.0, 12.0),
    ]
    assert_same_rows(result(distributions.speed_histogram, trips=trips), expected)


def test_fare_by_distance(result):
    cases = [
        (0, 2),
        (0.5, 4),
        (0.9, 5),
        (0.99, 9),
        (1, 0),
        (50, 100),
        (700, 300),
        (3, -1),
        (NAN, 5),
        (-1, 5),
        (3, INF),
    ]
    trips = [
        make_trip(trip_distance=float(miles), fare_amt=float(fare))
        for miles, fare in cases
    ]
    expected = [(0, 4, 5.0, 4.0), (1, 1, 0.0, 0.0), (50, 2, 200.0, 100.0)]
    assert_same_rows(result(distributions.fare_by_distance, trips=trips), expected)


def test_passenger_frequency(result):
    trips = [
        make_trip(passenger_count=count) for count in (0, 1, 1, 6, 7, None, 2**32 + 1)
    ]
    assert_same_rows(
        result(patterns.passenger_frequency, trips=trips), [(1, 2), (6, 1)]
    )


def test_trips_by_year(result):
    trips = [
        make_trip(datetime(2008, 12, 31, 23, 59, 59)),
        make_trip(make_timestamp("00:00", 1)),
        make_trip(),
        make_trip(trip_pickup_datetime="2009"),
    ]
    assert_same_rows(
        result(patterns.trips_by_year, trips=trips), [(2008, 1), (2009, 2), (None, 1)]
    )


def test_split_counts_include_empty_splits(result):
    history = [
        make_history_row(start, 1, 1, 1)
        for start in (
            make_timestamp("08:00", 2),
            make_timestamp("23:45", 21),
            make_timestamp("00:00", 22),
        )
    ]
    actual = result(
        training.split_counts,
        demand_history=history + samples.make_incomplete_history(),
    )
    assert_same_rows(
        actual, [("train", 2), ("validation", 1), ("test", 0), ("train+validation", 3)]
    )


def test_baseline_metrics(result):
    cases = [(2, 1, 9), (3, 5, 9), (22, 2, 3), (23, 10, 9), (27, 4, 6)]
    history = [
        make_history_row(make_timestamp("00:00", day), count, prev_count, 0)
        for day, count, prev_count in cases
    ]
    expected = [
        ("last_window", "validation", 2, 1.0, 1.0, 1 - 1 / 16),
        ("last_window", "test", 1, 2.0, 2.0, None),
        ("train_mean", "validation", 2, 5.0, 4.0, 1 - 25 / 16),
        ("train_mean", "test", 1, 1.0, 1.0, None),
    ]
    assert_same_rows(
        result(training.baseline_model_metrics, demand_history=history), expected
    )


def test_frame_summary_skips_missing_windows_and_counts_distinct_zones(result):
    time_range = (make_timestamp("08:00"), make_timestamp("08:00", 28))
    expected = [
        (make_timestamp("08:00"), 0, "01-27 08:00", 4, 2, *time_range),
        (make_timestamp("08:45"), 1, "01-27 08:45", 1, 1, *time_range),
        (make_timestamp("10:00"), 2, "01-27 10:00", 2, 1, *time_range),
        (make_timestamp("08:00", 28), 3, "01-28 08:00", 1, 1, *time_range),
    ]
    log_rows = [
        *PREDICTION_LOG_ROWS,
        make_prediction_row(1, make_timestamp("08:00"), 1, 1, EAST),
    ]
    assert_same_rows(
        result(predictions.frame_summary, prediction_log=log_rows), expected
    )


def test_first_prediction_windows_returns_earliest_five(result):
    log_rows = [
        make_prediction_row(1, make_timestamp("08:00") + offset * QUARTER_HOUR, 1, 1)
        for offset in (9, 0, 0, 2, 1, 7, 5, 30)
    ]
    expected_times = ("08:00", "08:15", "08:30", "09:15", "09:45")
    expected = [
        (row_number, make_timestamp(time_str), 7)
        for row_number, time_str in enumerate(expected_times, start=1)
    ]
    assert_same_rows(
        result(predictions.first_prediction_windows, prediction_log=log_rows), expected
    )


def test_top_predictions_use_latest_revision_and_break_ties_by_window(result):
    low_predictions = [
        make_prediction_row(1, make_timestamp("12:00") + offset * QUARTER_HOUR, 1, -1)
        for offset in range(30)
    ]
    actual = sorted(
        result(
            predictions.top_predictions,
            prediction_log=PREDICTION_LOG_ROWS + low_predictions,
        )
    )
    assert actual[:4] == [
        (1, make_timestamp("10:00"), EAST, LAT, 3, 6.0, 10.0),
        (2, make_timestamp("08:00", 28), EAST, LAT, 9, 6.0, 4.0),
        (3, make_timestamp("08:00"), WEST, LAT, 2, 2.0, 3.0),
        (4, make_timestamp("08:45"), WEST, LAT, 2, 4.0, 3.0),
    ]
    assert actual[-1][:2] == (20, make_timestamp("15:45"))


def test_prediction_listing_keeps_revisions_and_duplicates_up_to_twenty_rows(result):
    actual = sorted(
        result(
            predictions.prediction_listing,
            prediction_log=PREDICTION_LOG_ROWS
            + [make_prediction_row(4, make_timestamp("09:00"), 1, 1)] * 30,
        )
    )
    assert actual[:4] == [
        (1, make_timestamp("08:00"), WEST, LAT, 1, 1.0, 9.0),
        (2, make_timestamp("08:00"), WEST, LAT, 2, 2.0, 3.0),
        (3, make_timestamp("08:00"), WEST, LAT, 2, 2.0, 3.0),
        (4, make_timestamp("08:45"), WEST, LAT, 2, 4.0, 3.0),
    ]
    assert actual[4:] == [
        (row_number, make_timestamp("09:00"), EAST, LAT, 4, 1.0, 1.0)
        for row_number in range(5, 21)
    ]


def test_daily_metrics(result):
    expected = [
        (date(2009, 1, 27), 3, 6**0.5, 2.0, 1 - 6 / (8 / 3)),
        (date(2009, 1, 28), 1, 2.0, 2.0, None),
    ]
    assert_same_rows(
        result(
            predictions.daily_prediction_metrics, prediction_log=PREDICTION_LOG_ROWS
        ),
        expected,
    )


def test_error_by_hour(result):
    expected = [
        (8, 1, 3, -2 / 3, 4 / 3, 2**0.5, 1 - 2 / (8 / 3)),
        (10, 0, 1, 4.0, 4.0, 4.0, None),
    ]
    assert_same_rows(
        result(
            predictions.prediction_error_by_hour, prediction_log=PREDICTION_LOG_ROWS
        ),
        expected,
    )


def test_error_by_zone(result):
    expected = [
        (WEST, LAT, 2, 3.0, 0.0, 1.0, 1.0),
        (EAST, LAT, 2, 6.0, 1.0, 3.0, 10**0.5),
    ]
    assert_same_rows(
        result(
            predictions.prediction_error_by_zone, prediction_log=PREDICTION_LOG_ROWS
        ),
        expected,
    )
