"""Tests for the time pattern, distribution, payment and map reports, and the job that writes them."""

import pyarrow as pa
import pytest

from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_tuples,
)
from tests.samples import NAN, TRIPS_SCHEMA, make_timestamp, make_trip
from tripdemand.jobs import exploration
from tripdemand.jobs.exploration import explore_trips
from tripdemand.jobs.maps import build_raster_layer
from tripdemand.operators import distributions, patterns, spatial
from tripdemand.plans import distributions as distribution_queries
from tripdemand.plans import maps, quality
from tripdemand.plans import patterns as pattern_queries
from tripdemand.sources import files


def trips(spark, *rows):
    return samples.table(spark, TRIPS_SCHEMA, rows)


def test_hour_and_weekday_counts_are_zero_filled_and_month_counts_include_null(spark):
    hourly_df = patterns.hourly_pickups(
        trips(
            spark,
            make_trip(),
            make_trip(make_timestamp("08:59", 25)),
            make_trip(trip_pickup_datetime=""),
        )
    )
    assert collect_tuples(patterns.trips_by_hour(hourly_df)) == [
        (hour, 2 if hour == 8 else 0) for hour in range(24)
    ]
    weekday_rows = collect_tuples(patterns.trips_by_weekday(hourly_df))
    assert (len(weekday_rows), weekday_rows[0], weekday_rows[1], weekday_rows[6]) == (
        7,
        (1, "Mon", 2, 0),
        (2, "Tue", 3, 1),
        (7, "Sun", 1, 1),
    )
    assert dict(collect_tuples(patterns.trips_by_month(hourly_df))) == {
        "2009-01": 2,
        None: 1,
    }


def test_tip_percentage_is_mean_of_ratios(spark):
    rows = [
        make_trip(fare_amt=fare, tip_amt=tip)
        for fare, tip in [(10.0, 1.0), (100.0, 30.0), (0.0, 5.0), (5.0, NAN)]
    ]
    assert collect_tuples(patterns.tip_percentage_by_hour(trips(spark, *rows))) == [
        (8, 20.0)
    ]


def test_payment_labels_are_lowercased_and_trimmed_but_keep_accents(spark):
    labels = ["Cash", " CASH ", "Cash", "CRÉDITO", "credito", "  ", None]
    methods_df = patterns.payment_methods(
        trips(spark, *(make_trip(payment_type=label) for label in labels))
    )
    assert sorted(collect_tuples(methods_df)) == [
        ("cash", 3, 2),
        ("credito", 1, 1),
        ("crédito", 1, 1),
    ]


def test_max_valid_duration_is_included_in_median_but_excluded_from_bins(spark):
    rows = [
        make_trip(seconds=60 * minutes) for minutes in (0, 2.5, 3, 179, 180, 180, 181)
    ]
    assert sorted(
        collect_tuples(distributions.duration_histogram(trips(spark, *rows)))
    ) == [
        (0, 1, 0.0, 1.5, 179.0),
        (1, 1, 3.0, 4.5, 179.0),
        (59, 1, 177.0, 178.5, 179.0),
    ]


def test_zero_width_histogram_has_no_bins(spark):
    assert distributions.fare_histogram(
        trips(spark, make_trip(fare_amt=0.0), make_trip(fare_amt=-3.0))
    ).isEmpty()


def test_density_grid_puts_upper_bound_in_last_bin_and_constant_axis_in_one_bin(spark):
    points_df = spatial.select_points_in_area(
        trips(
            spark,
            make_trip(start_lon=-74.0),
            make_trip(start_lon=-73.75),
            make_trip(start_lon=0.0),
        )
    )
    assert sorted(collect_tuples(spatial.density_grid(points_df, bins=2))) == [
        (0, 0, -74.0, samples.LAT, 1),
        (1, 0, -73.875, samples.LAT, 1),
    ]


def test_raster_is_written_with_legend_and_densest_pixel_is_opaque(spark, tmp_path):
    rows = [
        *[make_trip(start_lon=-74.3, start_lat=40.95)] * 3,
        make_trip(),
        make_trip(start_lon=NAN),
    ]
    layer_df = build_raster_layer(
        spark, samples.write(tmp_path / "raw", TRIPS_SCHEMA, rows), f"{tmp_path}/layer"
    )
    densest_pixel, other_pixel = sorted(collect_tuples(layer_df))
    assert (densest_pixel, other_pixel[2:]) == (
        (0, 0, 3, 1.0, 255, 90, 20, 255),
        (1, 0.5, 255, 150, 20, 145),
    )
    legend = files.read_json(spark, f"{tmp_path}/layer/_legend.json")
    assert legend == {"total_points": 4, "max_pixel_count": 3, "occupied_pixels": 2}


def test_exploration_reports_match_standalone_queries(spark, awkward_tables, tmp_path):
    report_index = collect_by_key(
        explore_trips(spark, f"{awkward_tables}/trips.parquet", str(tmp_path)), "report"
    )
    assert {row["status"] for row in report_index.values()} == {"written"}
    assert {row["section"] for row in report_index.values()} == {
        "quality",
        "time",
        "distributions",
        "payments",
        "maps",
    }
    for report, reference_sql in {
        "null_profile": quality.TRIP_NULL_PROFILE_SQL,
        "trips_by_month": pattern_queries.TRIPS_BY_MONTH_SQL,
        "passenger_frequency": pattern_queries.PASSENGER_FREQUENCY_SQL,
        "payment_frequency": pattern_queries.PAYMENT_FREQUENCY_SQL,
        "distance_histogram": distribution_queries.DISTANCE_HISTOGRAM_SQL,
        "duration_histogram": distribution_queries.DURATION_HISTOGRAM_SQL,
        "fare_histogram": distribution_queries.FARE_HISTOGRAM_SQL,
        "fare_by_distance": distribution_queries.FARE_BY_DISTANCE_SQL,
        "pickup_density": maps.PICKUP_DENSITY_GRID_SQL,
        "trips_by_weekday": pattern_queries.TRIPS_BY_WEEKDAY_SQL,
        "tip_pct_by_hour": pattern_queries.TIP_PCT_BY_HOUR_SQL,
        "speed_histogram": distribution_queries.SPEED_HISTOGRAM_SQL,
        "dropoff_density": maps.DROPOFF_DENSITY_GRID_SQL,
        "pickup_raster": maps.PICKUP_RASTER_LAYER_SQL,
    }.items():
        report_df = spark.read.parquet(f"{tmp_path}/{report}")
        assert_matches_sql(report_df, reference_sql, awkward_tables)
        assert report_index[report]["row_count"] == report_df.count()
    for report, query in {
        "sampled_duplicates": quality.trip_duplicate_count_sampled,
        "map_points": maps.sample_map_points,
        "trip_endpoints": maps.sample_trip_endpoints,
    }.items():
        assert_same_rows(
            collect_tuples(spark.read.parquet(f"{tmp_path}/{report}")),
            collect_tuples(query(spark, awkward_tables)),
        )


def test_exploration_scans_trips_four_times(
    spark, awkward_tables, tmp_path, monkeypatch
):
    trips_df = exploration.read_trips(
        spark, f"{awkward_tables}/trips.parquet", with_row_id=True
    )
    tracked_df, get_scan_count = samples.track_scans(trips_df)
    monkeypatch.setattr(exploration, "read_trips", lambda *_, **__: tracked_df)
    explore_trips(spark, "", str(tmp_path))
    assert get_scan_count() == 4


def test_exploration_skips_only_reports_with_missing_columns(spark, tmp_path):
    samples.write(
        tmp_path / "trips.parquet",
        pa.schema([TRIPS_SCHEMA.field("fare_amt")]),
        [make_trip()],
    )
    report_index = collect_by_key(
        quality.explore_trips_report(spark, str(tmp_path)), "report"
    )
    written_reports = {
        name for name, row in report_index.items() if row["status"] == "written"
    }
    assert written_reports == {
        "column_profile",
        "null_profile",
        "sampled_duplicates",
        "fare_histogram",
    }
    assert (
        report_index["tip_pct_by_hour"]["missing_columns"]
        == "trip_pickup_datetime, tip_amt"
    )


def test_exploration_raises_without_input_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw trip files"):
        explore_trips(spark, f"{tmp_path}/*.parquet", f"{tmp_path}/reports")
