"""Edge case tests for column expressions."""

from datetime import datetime

from pyspark.sql import functions as F

from tests import samples
from tests.compare import collect_tuples
from tests.samples import INF, NAN, QUARTER_HOUR, make_timestamp
from tripdemand.functions import geo, numbers, times
from tripdemand.functions.columns import quoted
from tripdemand.settings import MAP_AREA


def evaluate(spark, expression, values):
    """Apply ``expression`` to each value and return the results as a list."""
    return [
        row[0]
        for row in collect_tuples(
            samples.columns(spark, x=values).select(expression(F.col("x")))
        )
    ]


def test_parse_time_accepts_iso_format_variants(spark):
    timestamp_strings = [
        "2009-01-27 08:15:00",
        "2009-01-27T08:15:00",
        "  2009-01-27 08:15:00 ",
        "2009-01-27 08:15:00.000",
    ]
    assert (
        evaluate(spark, times.parse_time, timestamp_strings)
        == [make_timestamp("08:15")] * 4
    )


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    assert set(
        evaluate(spark, times.parse_time, [*samples.INVALID_TIMESTAMPS, None])
    ) == {None}


def test_floor_time_uses_half_open_windows_before_and_after_unix_epoch(spark):
    timestamps = [
        make_timestamp("08:15"),
        make_timestamp("08:29:59.999999"),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    window_starts = evaluate(
        spark, lambda timestamp: times.floor_time(timestamp, QUARTER_HOUR), timestamps
    )
    assert window_starts == [
        make_timestamp("08:15"),
        make_timestamp("08:15"),
        datetime(1969, 12, 31, 23, 45),
    ]


def test_calendar_flags_over_full_week(spark):
    week_df = samples.columns(
        spark,
        x=[
            make_timestamp(f"{hour:02}:30", day)
            for day in range(25, 32)
            for hour in range(24)
        ],
    )
    features = week_df.withColumns(times.calendar_features(F.col("x"))).collect()
    assert [row.dayofweek for row in features[::24]] == [1, 2, 3, 4, 5, 6, 7]
    assert {row.dayofweek for row in features if row.is_weekend} == {1, 7}
    assert {row.hour for row in features if row.is_rush_hour} == {7, 8, 9, 17, 18, 19}
    assert {row.hour for row in features if row.is_late_night} == {22, 23, 0, 1, 2, 3}


def test_grid_cell_floors_double_precision_division(spark):
    cells = evaluate(
        spark,
        lambda degrees: geo.grid_cell(degrees, 0.01),
        [-73.985, 40.755, 40.51, 0.0, -0.001],
    )
    assert cells == [-7399, 4075, 4050, 0, -1]
    assert evaluate(spark, lambda cell: geo.zone_corner(cell, 0.01), cells) == [
        -73.99,
        40.75,
        40.5,
        0.0,
        -0.01,
    ]


def test_map_corners_project_to_first_and_last_pixels(spark):
    assert evaluate(
        spark, lambda lon: geo.pixel_column(lon, MAP_AREA, 2200), [-74.30, -73.65]
    ) == [0, 2199]
    assert evaluate(
        spark, lambda lat: geo.pixel_row(lat, MAP_AREA, 1600), [40.95, 40.45]
    ) == [0, 1599]


def test_non_finite_values_become_null(spark):
    assert evaluate(spark, numbers.finite_or_null, [1e308, NAN, INF, -INF, None]) == [
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_round_half_up_handles_ties_and_large_values(spark):
    rounded = evaluate(
        spark,
        lambda value: numbers.round_half_up(value, 1),
        [0.25, -0.25, 10.04, 1e300],
    )
    assert rounded == [0.3, -0.2, 10.0, 1e300]


def test_rounded_ratio_rounds_exact_half_up(spark):
    assert evaluate(
        spark, lambda count: numbers.rounded_ratio(F.lit(201), count, 2), [200, 0]
    ) == [1.01, None]


def test_duplicate_quantile_boundaries_leave_empty_bucket(spark):
    boundaries = [F.lit(1), F.lit(2), F.lit(2)]
    assert evaluate(
        spark, lambda value: numbers.quantile_bucket(value, boundaries), [1, 2, 3]
    ) == [0, 1, 3]


def test_quoted_handles_dots_and_backticks_in_column_names(spark):
    assert collect_tuples(spark.range(1).toDF("a.`b").select(quoted("a.`b"))) == [(0,)]
