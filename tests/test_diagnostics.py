"""Tests for feature permutation and permutation importance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key, collect_tuples
from tripdemand.models import diagnostics
from tripdemand.models.baselines import lag_blend_model
from tripdemand.models.dataset import FEATURES, Splits
from tripdemand.plans import inputs, training


@pytest.fixture
def validation(spark, awkward_tables):
    return Splits.of(inputs.read_demand_history(spark, awkward_tables)).validation


def test_permutation_preserves_values_and_removes_correlation(
    spark, awkward_tables, validation
):
    permuted_pdf = training.permute_feature_column(spark, awkward_tables).toPandas()
    assert sorted(permuted_pdf.lag_1_permuted) == sorted(validation.toPandas().lag_1)
    assert abs(permuted_pdf.lag_1.corr(permuted_pdf.lag_1_permuted)) < 4 / np.sqrt(
        len(permuted_pdf)
    )


def test_large_permutation_is_valid_and_independent_of_input_partitioning(
    spark, many_partitions
):
    def build_permuted_df(num_partitions, seed=42):
        df = spark.range(0, 20_000, numPartitions=num_partitions).withColumn(
            "x", F.nullif(F.col("id"), F.lit(5))
        )
        return diagnostics.permute_column(df, "x", ["id"], seed).orderBy("id")

    permuted_values = [value for _, _, value in collect_tuples(build_permuted_df(1))]
    assert len(permuted_values) == 20_000 and set(permuted_values) == set(
        range(20_000)
    ) - {5} | {None}
    assert abs(build_permuted_df(1).corr("id", "x_permuted")) < 0.03
    assert (
        collect_tuples(build_permuted_df(6))
        == collect_tuples(build_permuted_df(1))
        != collect_tuples(build_permuted_df(1, seed=43))
    )


def test_permutation_importance_matches_brute_force_reference(
    spark, awkward_tables, validation
):
    validation_pdf = validation.toPandas()
    errors = (
        0.75 * validation_pdf.lag_1
        + 0.25 * validation_pdf.lag_2
        - validation_pdf.trip_count
    ).to_numpy()
    importance = collect_by_key(
        training.saved_model_permutation_importance(spark, awkward_tables), "feature"
    )
    assert set(importance) == set(FEATURES)
    for feature, weight in {
        **dict.fromkeys(FEATURES, 0.0),
        "lag_1": 0.75,
        "lag_2": 0.25,
    }.items():
        values = validation_pdf[feature].to_numpy(float)
        pairwise_errors = errors[:, None] + weight * (values[None, :] - values[:, None])
        tolerance = 2 / np.sqrt(len(validation_pdf)) if weight else 1e-9
        assert importance[feature]["baseline_rmse"] == pytest.approx(
            np.sqrt(np.mean(errors**2))
        )
        assert importance[feature]["permuted_rmse_mean"] == pytest.approx(
            np.sqrt(np.mean(pairwise_errors**2)), rel=tolerance
        )


@pytest.mark.parametrize("metric", ["mae", "r2"])
def test_importance_is_positive_regardless_of_metric_direction(validation, metric):
    importance = collect_by_key(
        diagnostics.permutation_importance(
            {"blend": lag_blend_model()}, validation, metric, 1
        ),
        "feature",
    )
    assert (
        importance["lag_1"]["importance_rank"] == 1
        and importance["lag_1"]["importance"] > 0
    )


def test_rejects_unknown_metric(validation):
    with pytest.raises(ValueError, match="rmse, mae, r2"):
        diagnostics.permutation_importance(
            {"blend": lag_blend_model()}, validation, "auc"
        )


@pytest.mark.parametrize(
    "query",
    [training.permute_feature_column, training.saved_model_permutation_importance],
)
def test_empty_validation_set_returns_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
