"""Tests for data quality reports, checked against NumPy and hand-computed values."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import collect_by_key, collect_tuples
from tests.samples import NAN, TRIPS_SCHEMA, make_timestamp, make_trip
from tripdemand.functions import sketches
from tripdemand.operators import profiling
from tripdemand.plans.distributions import trip_measure_quantiles
from tripdemand.plans.quality import profile_trip_columns

NUMERIC_STATISTICS = ("min_value", "q1", "median", "q3", "max_value", "mean", "stddev")


def compute_expected_statistics(values):
    finite_values = [value for value in values if math.isfinite(value)]
    quantiles = np.quantile(
        finite_values, [0, 0.25, 0.5, 0.75, 1], method="inverted_cdf"
    )
    return [*quantiles, np.mean(finite_values), np.std(finite_values, ddof=1)]


@pytest.mark.parametrize("tasks_per_group", [1, sketches.TASKS_PER_GROUP])
def test_column_profile_matches_brute_force_reference(
    spark, awkward_tables, monkeypatch, tasks_per_group
):
    monkeypatch.setattr(sketches, "TASKS_PER_GROUP", tasks_per_group)
    profile = collect_by_key(profile_trip_columns(spark, awkward_tables), "column_name")
    assert list(profile) == TRIPS_SCHEMA.names
    for name, values in (
        pq.read_table(f"{awkward_tables}/trips.parquet").to_pydict().items()
    ):
        row, non_null_values = profile[name], [
            value for value in values if value is not None
        ]
        assert (row["total_rows"], row["non_null_count"]) == (
            len(values),
            len(non_null_values),
        )
        assert row["null_percentage"] == pytest.approx(
            100 * values.count(None) / len(values), abs=0.005
        )
        assert row["distinct_count_approx"] == pytest.approx(
            len(set(non_null_values)), rel=0.06, abs=1
        )
        numeric_stats = [row[key] for key in NUMERIC_STATISTICS]
        text_stats = (row["min_text"], row["max_text"])
        if row["data_type"] == "string":
            assert (set(numeric_stats), text_stats) == (
                {None},
                (min(non_null_values), max(non_null_values)),
            )
        else:
            assert (numeric_stats, text_stats) == (
                pytest.approx(compute_expected_statistics(non_null_values)),
                (None, None),
            )


def test_quartile_rank_error_is_bounded_when_input_exceeds_sketch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_GROUP", 4)
    num_rows = 1_000_003
    permuted_df = spark.range(0, num_rows, numPartitions=16).select(
        (F.col("id") * 7919 % num_rows).alias("x")
    )
    row = profiling.column_profile(permuted_df).first()
    assert [row.q1, row.median, row.q3] == pytest.approx(
        [num_rows / 4, num_rows / 2, 3 * num_rows / 4], abs=num_rows / 1000
    )


def test_column_profile_supports_arbitrary_schemas(spark):
    df = samples.columns(
        spark,
        **{
            "a.b": [1.5, None],
            "when": [make_timestamp("08:00"), make_timestamp("07:00")],
            "tags": [[1], None],
        },
    )
    profile = collect_by_key(profiling.column_profile(df), "column_name")
    assert (profile["a.b"]["median"], profile["a.b"]["stddev"]) == (1.5, None)
    assert profile["when"]["min_text"] == "2009-01-27 07:00:00"
    assert (profile["tags"]["null_count"], profile["tags"]["min_text"]) == (1, None)


def test_reports_list_every_column_and_measure_for_empty_table(spark, empty_tables):
    profile_df = profile_trip_columns(spark, empty_tables)
    assert collect_tuples(
        profile_df.select("total_rows", "distinct_count_approx", "median")
    ) == [(0, 0, None)] * len(TRIPS_SCHEMA)
    assert (
        collect_tuples(trip_measure_quantiles(spark, empty_tables).drop("measure"))
        == [(0, None, None)] * 4
    )


def test_null_profile_treats_nan_and_empty_string_as_non_null_and_ranks_ties_equally(
    spark,
):
    df = samples.columns(spark, a=[NAN, 1.0, 2.0], b=["", None, "x"], c=[None, 1, 2])
    assert collect_tuples(profiling.null_profile(df)) == [
        ("b", 3, 1, 33.33, 1),
        ("c", 3, 1, 33.33, 1),
        ("a", 3, 0, 0, 3),
    ]


def test_duplicate_count_matches_nulls_nans_and_signed_zeros_but_is_case_sensitive(
    spark,
):
    df = samples.columns(
        spark,
        x=[NAN, NAN, NAN, 0.0, -0.0, 1.0, 1.0],
        label=[None] * 5 + ["Cash", "CASH"],
    )
    assert collect_tuples(profiling.count_duplicates(df)) == [(7, 4, 3)]


def test_quantiles_filter_invalid_values_per_measure(spark, tmp_path):
    rng = random.Random(3)
    trip_values = [
        (rng.uniform(-1, 30), rng.uniform(-5, 80), rng.randrange(-500, 12_000))
        for _ in range(777)
    ]
    trip_values += [(NAN, NAN, 600), (1.0, 0.0, 0), (0.0, 5.0, 10_800)]
    rows = [
        make_trip(seconds=seconds, trip_distance=miles, fare_amt=fare)
        for miles, fare, seconds in trip_values
    ]
    speeds = (miles / (seconds / 3600) for miles, _, seconds in trip_values if seconds)
    expected = {
        "distance": [miles for miles, _, _ in trip_values if miles >= 0],
        "fare": [fare for _, fare, _ in trip_values if fare >= 0],
        "duration": [
            seconds / 60 for _, _, seconds in trip_values if 0 < seconds <= 10_800
        ],
        "speed": [speed for speed in speeds if 0 < speed <= 100],
    }
    assert collect_tuples(
        trip_measure_quantiles(spark, samples.write_tables(tmp_path, trips=[*rows, {}]))
    ) == [
        (name, len(values), *np.quantile(values, [0.5, 0.99], method="inverted_cdf"))
        for name, values in expected.items()
    ]
