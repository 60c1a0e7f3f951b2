"""Tests that models are fitted concurrently only when their combined cached data fits in memory."""

import threading
import time
from dataclasses import replace

import pytest

from tests import samples
from tests.samples import HISTORY_SCHEMA, make_timestamp, make_history_row
from tripdemand import session
from tripdemand.jobs.retraining import backtest_retraining
from tripdemand.models import families
from tripdemand.models.baselines import lag_blend_model
from tripdemand.models.dataset import Splits, build_model_frame
from tripdemand.models.families import TrainingSet
from tripdemand.models.selection import compare_models
from tripdemand.models.tuning import SearchGrid, cross_validate
from tripdemand.sources.tables import read_features


def tune(spark, features, _):
    cross_validate(
        build_model_frame(read_features(spark, features)),
        {"gbt": SearchGrid("maxDepth", (3,))},
    )


def compare(spark, features, _):
    compare_models(
        Splits.of(read_features(spark, features)),
        {"decision_tree": {}, "random_forest": {}, "gbt": {}},
    )


def backtest(spark, features, output):
    backtest_retraining(spark, features, output, family="gbt")


@pytest.mark.parametrize("job", [tune, compare, backtest])
@pytest.mark.parametrize(("size", "at_once"), [(1_000, 3), (10**10, 1)])
def test_small_fits_run_concurrently_and_large_fits_run_sequentially(
    spark, tmp_path, monkeypatch, job, size, at_once
):
    rows = [
        make_history_row(make_timestamp("08:00", day), day, 1, 1)
        for day in (2, 9, 16, 22, 23, 24)
    ]
    features = samples.write(tmp_path / "features", HISTORY_SCHEMA, rows)
    original_factory = TrainingSet.of
    barrier = threading.Barrier(at_once)
    active_fits = []
    concurrency_levels = []

    def fake_fit(_, family, params):
        active_fits.append(family)
        barrier.wait(timeout=60)
        time.sleep(0.3)
        concurrency_levels.append(len(active_fits))
        active_fits.remove(family)
        return lag_blend_model()

    monkeypatch.setattr(
        TrainingSet, "of", lambda df: replace(original_factory(df), size=size)
    )
    monkeypatch.setattr(TrainingSet, "fit", fake_fit)
    job(spark, features, f"{tmp_path}/output")
    assert (len(concurrency_levels), max(concurrency_levels)) == (3, at_once)


@pytest.mark.parametrize(
    ("needs", "at_once"),
    [([], 1), ([500, 1], 1), ([1, 60, 1, 40], 2), ([30] * 20, 3), ([0] * 20, 8)],
)
def test_largest_fits_determine_max_concurrency(spark, monkeypatch, needs, at_once):
    monkeypatch.setattr(families, "cache_capacity", lambda _: 100)
    assert families.max_concurrent_fits(spark, needs) == at_once


def test_cache_estimate_grows_with_tree_count_and_is_zero_for_linear_models():
    small_forest_bytes, large_forest_bytes = (
        families.estimate_cache_bytes(1_000, "random_forest", {"numTrees": num_trees})
        for num_trees in (20, 80)
    )
    assert (
        0
        < families.estimate_cache_bytes(1_000, "decision_tree")
        < small_forest_bytes
        < large_forest_bytes
    )
    assert (
        families.estimate_cache_bytes(1_000, "linear")
        == families.estimate_cache_bytes(1_000, "poisson")
        == 0
    )


def test_cache_capacity_includes_driver_memory_only_in_local_mode(spark, monkeypatch):
    spark.range(1).count()
    assert (
        0 < session.cache_capacity(spark) < spark._jvm.Runtime.getRuntime().maxMemory()
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert session.cache_capacity(spark) == 0
