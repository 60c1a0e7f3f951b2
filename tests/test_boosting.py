"""Test that boosting on blocks of binned rows, used for large tables, produces the same model as MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tripdemand.models import boosting, families, store
from tripdemand.models.dataset import (
    FEATURES,
    LABEL,
    build_assembler,
    build_model_frame,
)
from tripdemand.models.families import TrainingSet
from tripdemand.models.scoring import predict


def create_demand_df(spark, num_rows, first=0):
    """Create synthetic demand windows with more zones and lag values than bins, a constant flag and a very rare flag."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    features = {
        "window_start": F.timestamp_seconds(F.col("id") * 900),
        "zone_lon": -74 + hash_bucket(1, 50) / 100,
        "zone_lat": 40 + hash_bucket(2, 5) / 100,
        "hour": hash_bucket(3, 24),
        "dayofweek": hash_bucket(4, 7) + 1,
        "is_weekend": F.lit(0),
        "is_rush_hour": hash_bucket(5, 2),
        "is_late_night": (hash_bucket(6, 400) == 0).cast("int"),
        "lag_1": hash_bucket(7, 300) * 1.0,
        "lag_2": hash_bucket(8, 200) * 1.0,
    }
    signal_expr = "lag_1 * (zone_lon + 74) + lag_2 / 3 + hour * dayofweek + 40 * is_rush_hour + 500 * is_late_night"
    df = spark.range(first, first + num_rows).withColumns(features)
    return build_model_frame(
        df.withColumn(
            "trip_count", F.expr(signal_expr).cast("long") + hash_bucket(9, 20)
        )
    )


def fit_with_block_boosting(monkeypatch, training_set, params):
    with monkeypatch.context() as patch:
        patch.setattr(families, "_BLOCK_BOOSTING_ROWS", 1)
        patch.setattr(
            GBTRegressor,
            "fit",
            lambda *_: pytest.fail("The rows were boosted one by one"),
        )
        return training_set.fit("gbt", params)


def test_block_boosting_matches_mllib_before_and_after_reload(
    spark, monkeypatch, tmp_path
):
    training_set = TrainingSet.of(create_demand_df(spark, 20_000))
    params = {"maxIter": 13, "maxDepth": 3, "stepSize": 0.3}
    mllib_model = training_set.fit("gbt", params)
    block_model = fit_with_block_boosting(monkeypatch, training_set, params)
    store.save_model(spark, block_model, f"{tmp_path}/model", family="gbt")
    test_df = create_demand_df(spark, 2_000, first=20_000)
    for model in (block_model, store.load_model(spark, f"{tmp_path}/model")):
        predictions = predict(
            model, predict(mllib_model, test_df, "expected")
        ).toPandas()
        np.testing.assert_allclose(
            predictions.prediction, predictions.expected, atol=1e-9
        )
        gbt = model.stages[1]
        expected_gbt = mllib_model.stages[1]
        assert (gbt.treeWeights, gbt.totalNumNodes) == (
            expected_gbt.treeWeights,
            expected_gbt.totalNumNodes,
        )
        assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getSeed()) == (13, 3, 42)
        np.testing.assert_allclose(
            gbt.featureImportances.toArray(), expected_gbt.featureImportances.toArray()
        )


@pytest.mark.parametrize("size", [1, 20])
def test_constant_label_produces_no_splits_and_leaves_no_cached_rdds(
    spark, monkeypatch, size
):
    df = create_demand_df(spark, size).withColumn(LABEL, F.lit(7.0))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    model = fit_with_block_boosting(monkeypatch, TrainingSet.of(df), {"maxIter": 4})
    assert (
        model.stages[1].totalNumNodes == 4 and set(get_cached_rdds()) <= initial_rdd_ids
    )
    assert [row.prediction for row in predict(model, df).collect()] == [7] * size


def test_handles_more_split_thresholds_than_requested(spark, monkeypatch):
    df = create_demand_df(spark, 200).withColumn(
        LABEL, (F.col("lag_1") > 160).cast("double")
    )
    monkeypatch.setattr(
        boosting, "_thresholds", lambda *_: [5.0 * step for step in range(33)]
    )
    predictions = predict(
        fit_with_block_boosting(monkeypatch, TrainingSet.of(df), {"maxIter": 1}), df
    ).toPandas()
    assert set(predictions.label) == {0, 1} and list(predictions.prediction) == list(
        predictions.label
    )


def test_mllib_only_params_are_honoured_on_large_tables(spark):
    df = create_demand_df(spark, 200)
    params = {"maxIter": 2, "maxDepth": 2, "minInstancesPerNode": 60}
    training_set = replace(TrainingSet.of(df), size=families._BLOCK_BOOSTING_ROWS)
    gbt = families.build_estimator("gbt", params).fit(
        training_set._stored_vectors(FEATURES)
    )
    expected_df = predict(PipelineModel([build_assembler(), gbt]), df)
    assert collect_tuples(
        predict(training_set.fit("gbt", params), df)
    ) == collect_tuples(expected_df)
