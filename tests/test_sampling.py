"""Test that samples have the expected size, are subsets of their input and are deterministic on any cluster."""

import math
from collections import Counter

import pytest

from tests import samples
from tests.compare import collect_tuples
from tests.samples import NAN, TRIPS_SCHEMA, make_trip
from tripdemand.operators import sampling
from tripdemand.operators.raw_columns import DROPOFF_POSITION, PICKUP_POSITION
from tripdemand.plans import inputs, maps, quality
from tripdemand.session import temporary_settings
from tripdemand.sources.trip_files import read_trips

SHARE = 10_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write three equal-sized groups: distinct valid trips, duplicates of one valid trip, and trips with a NaN dropoff."""
    distinct_trips = [
        make_trip(start_lon=-74 + index / 1e5, end_lon=-73.9 + index / 1e5)
        for index in range(SHARE)
    ]
    invalid_trips = [
        row | {"vendor_name": None, "end_lat": NAN} for row in distinct_trips
    ]
    rows = [*distinct_trips, *[make_trip(vendor_name="copies")] * SHARE, *invalid_trips]
    return samples.write_tables(tmp_path_factory.mktemp("sampled"), trips=rows)


def approx_sample_size(row_count, fraction):
    return pytest.approx(
        row_count * fraction, abs=5 * math.sqrt(row_count * fraction * (1 - fraction))
    )


def collect_multiset(df):
    return Counter(map(repr, collect_tuples(df)))


def test_duplicate_and_invalid_rows_are_sampled_independently(spark, folder):
    sample_df = quality.sample_trips(spark, folder)
    vendor_counts = dict(collect_tuples(sample_df.groupBy("vendor_name").count()))
    assert vendor_counts == dict.fromkeys(
        ["A", "copies", None], approx_sample_size(SHARE, 0.1)
    )
    assert collect_multiset(sample_df) <= collect_multiset(inputs.trips(spark, folder))


def test_sample_is_independent_of_input_partitioning(spark, folder):
    expected = collect_multiset(quality.sample_trips(spark, folder))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert collect_multiset(quality.sample_trips(spark, folder)) == expected


def test_duplicate_files_are_sampled_independently_regardless_of_root_path(
    spark, tmp_path
):
    rows = [make_trip(fare_amt=float(fare)) for fare in range(SHARE)]
    counts = set()
    for root in ("here", "moved there"):
        for subdir in ("x", "y"):
            samples.write(tmp_path / root / subdir, TRIPS_SCHEMA, rows)
        trips_df = read_trips(
            spark, f"{tmp_path}/{root}/*/part-0.parquet", with_row_id=True
        )
        counts.update(collect_tuples(sampling.sampled_duplicate_count(trips_df)))
    assert list(counts) == [
        (approx_sample_size(2 * SHARE, 0.1), approx_sample_size(SHARE, 0.01))
    ]


def test_different_seeds_produce_independent_samples(spark):
    first_df, second_df = (
        sampling.sample_rows(spark.range(SHARE), 0.5, seed, key="id") for seed in (1, 2)
    )
    assert first_df.intersect(second_df).count() == approx_sample_size(SHARE, 0.25)


def test_sampled_duplicate_count_matches_duplicates_in_sample(spark, folder):
    sample = collect_multiset(quality.sample_trips(spark, folder))
    actual = collect_tuples(quality.trip_duplicate_count_sampled(spark, folder))
    assert actual == [(sample.total(), sample.total() - len(sample))]


def test_each_map_layer_samples_only_eligible_points(spark, folder):
    points_df = maps.sample_map_points(spark, folder)
    expected_sizes = {
        "pickup": approx_sample_size(3 * SHARE, 0.01),
        "marker": approx_sample_size(3 * SHARE, 0.01),
        "dropoff": approx_sample_size(2 * SHARE, 0.01),
    }
    assert dict(collect_tuples(points_df.groupBy("layer").count())) == expected_sizes
    dropoffs_df = inputs.trips(spark, folder).select(*DROPOFF_POSITION).dropna()
    assert collect_multiset(
        points_df.filter("layer = 'dropoff'").drop("layer")
    ) <= collect_multiset(dropoffs_df)


def test_sampled_endpoints_are_both_within_city_bounds(spark, folder):
    sample = collect_multiset(maps.sample_trip_endpoints(spark, folder))
    assert sample.total() == approx_sample_size(2 * SHARE, 0.01)
    assert sample <= collect_multiset(
        inputs.trips(spark, folder).select(*PICKUP_POSITION, *DROPOFF_POSITION).dropna()
    )


def test_capped_samples_match_row_limit_exactly(spark, folder):
    trips_df = inputs.trips(spark, folder, with_row_id=True)
    assert sampling.sample_endpoints(trips_df, cap=70, fraction=0.5).count() == 70
    layers = {
        "few": sampling.MapLayer(PICKUP_POSITION, 1),
        "more": sampling.MapLayer(DROPOFF_POSITION, 900),
    }
    points_df = sampling.sample_map_points(trips_df, layers, fraction=0.5)
    assert dict(collect_tuples(points_df.groupBy("layer").count())) == {
        "few": 1,
        "more": 900,
    }


def test_fraction_above_one_is_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(spark.range(1), 10, key="id")
