"""Tests for exact quantiles, row numbers and ranks across multiple partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tripdemand.operators import ordering
from tripdemand.operators.quantiles import Distribution

pytestmark = pytest.mark.usefixtures("many_partitions")

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}


def make_skewed_values(seed, count):
    rng = random.Random(seed)
    return [
        5.0 if rng.random() < 1 / 3 else round(rng.gauss(5, 4), 2) for _ in range(count)
    ]


def test_grouped_quantiles_match_numpy(spark):
    groups = {
        "large": make_skewed_values(1, 1_501),
        "small": make_skewed_values(2, 7),
        "one": [3.0],
        None: [1.0, 2.0],
    }
    names, values = zip(
        *((name, value) for name, values in groups.items() for value in [*values, None])
    )
    distribution = Distribution.of(
        samples.columns(spark, name=names, x=values).repartition(4), "x", ["name"]
    )
    expected = [
        (
            name,
            *np.quantile(
                values, list(QUANTILES.values()), method="inverted_cdf"
            ).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(collect_tuples(distribution.quantiles(QUANTILES)), expected)


def test_quantiles_at_exact_ranks_are_unaffected_by_floating_point_error(spark):
    distribution = Distribution.of(spark.range(1, 101), "id")
    assert collect_tuples(
        distribution.quantiles({"p7": 0.07, "p55": 0.55, "p99": 0.99})
    ) == [(7, 55, 99)]
    with pytest.raises(ValueError, match="between 0 and 1"):
        distribution.quantiles({"p99": 99})


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = make_skewed_values(3, 900)
    numbered_df = ordering.add_row_numbers(
        samples.columns(spark, x=values).repartition(5), [F.desc("x")], "position"
    )
    assert sorted(collect_tuples(numbered_df)) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_tied_counts_share_a_rank_and_leave_a_gap(spark):
    counts_df = samples.columns(spark, label=list("abcd"), size=[9, 5, 5, 1])
    ranked_df = ordering.rank_by_count(counts_df, "size", "rank")
    assert sorted(collect_tuples(ranked_df)) == [
        ("a", 9, 1),
        ("b", 5, 2),
        ("c", 5, 2),
        ("d", 1, 4),
    ]


def test_top_row_per_key_preserves_all_columns(spark):
    df = samples.columns(spark, note=["z", "a", "m"], key=[1, 1, 2], version=[1, 2, 1])
    assert_same_rows(
        collect_tuples(ordering.get_top_row_per_key(df, ["key"], ["version"])),
        [("a", 1, 2), ("m", 2, 1)],
    )
