"""Model training on the stored feature table: data splits, fitting, model selection and diagnostics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tripdemand.jobs.training import score_features, train_best_model, tune_models
from tripdemand.models import diagnostics
from tripdemand.models.baselines import baseline_metrics
from tripdemand.models.dataset import FEATURES, LABEL, Splits, feature_arrays
from tripdemand.models.families import TrainingSet
from tripdemand.models.scoring import predict, repartition_for_scoring
from tripdemand.models.store import load_model
from tripdemand.operators import demand
from tripdemand.operators.predictions import get_top_predictions
from tripdemand.plans import inputs, sql
from tripdemand.schemas import ZONE_WINDOW
from tripdemand.workspace import generate_temp_path

# The diagnostics compare these two model families because they are the closest in overall accuracy.
CONTENDERS = ("linear", "gbt")

_FRAME = f"""frame AS (
    SELECT *, trip_count::DOUBLE AS label,
        CASE WHEN window_start < TIMESTAMP '2009-01-22' THEN 'train'
            WHEN window_start < TIMESTAMP '2009-01-27' THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT * REPLACE ({sql.utc_timestamp("window_start")} AS window_start, {sql.utc_timestamp("window_end")} AS window_end)
        FROM demand_history
    )
    WHERE NOT isnan(trip_count + {" + ".join(FEATURES)})
)"""


def _load_splits(spark: SparkSession, data_dir: str) -> Splits:
    return Splits.of(inputs.read_demand_history(spark, data_dir))


def model_frame_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that have no missing values, with their label and chronological split."""
    return _load_splits(spark, data_dir).rows.select(
        "window_start", *FEATURES, LABEL, "split"
    )


MODEL_FRAME_SPLITS_SQL = (
    f"WITH {_FRAME} SELECT window_start, {', '.join(FEATURES)}, label, split FROM frame"
)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows available for training, validation, testing and the final refit."""
    return _load_splits(spark, data_dir).counts()


SPLIT_COUNTS_SQL = f"""
WITH {_FRAME},
members(name, split) AS (
    VALUES ('train', 'train'), ('validation', 'validation'), ('test', 'test'),
        ('train+validation', 'train'), ('train+validation', 'validation')
)
SELECT name AS split, count(label) AS row_count FROM members LEFT JOIN frame USING (split) GROUP BY name"""


def train_validation_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors of the training and validation rows used for the final refit."""
    return feature_arrays(_load_splits(spark, data_dir).train_validation)


TRAIN_VALIDATION_VECTORS_SQL = f"""
WITH {_FRAME}
SELECT window_start, zone_lon, zone_lat, [{", ".join(FEATURES)}]::DOUBLE[] AS features, label
FROM frame WHERE split <> 'test'"""


def demand_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overdispersion of demand to check whether a Poisson model is appropriate."""
    return demand.demand_dispersion(inputs.read_demand_history(spark, data_dir))


DEMAND_DISPERSION_SQL = """
SELECT count(trip_count) AS zone_windows, avg(trip_count) AS mean_demand, stddev_samp(trip_count) AS stddev_demand,
    var_samp(trip_count) AS variance_demand, var_samp(trip_count) / avg(trip_count) AS variance_to_mean
FROM demand_history"""


def baseline_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baselines any model must beat: the previous window's count and the training mean."""
    return baseline_metrics(_load_splits(spark, data_dir))


BASELINE_MODEL_METRICS_SQL = f"""
WITH {_FRAME}, guesses AS (
    SELECT 'last_window' AS baseline, split, trip_count, lag_1 AS prediction FROM frame
    UNION ALL SELECT 'train_mean', split, trip_count, (SELECT avg(label) FROM frame WHERE split = 'train') FROM frame
)
SELECT baseline, split, count(*) AS row_count, {sql.RMSE}, {sql.MAE}, {sql.R2}
FROM guesses WHERE split <> 'train' AND prediction IS NOT NULL GROUP BY ALL"""


def _fit_and_predict(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    splits = _load_splits(spark, data_dir)
    model = TrainingSet.of(splits.train).fit_or_abstain(family)
    predictions = predict(
        model, repartition_for_scoring(splits.train_validation, model)
    )
    return predictions.select(*ZONE_WINDOW, "split", "trip_count", "prediction")


def fit_linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression and return predictions for the training and validation splits."""
    return _fit_and_predict(spark, data_dir, "linear")


def fit_poisson_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression and return predictions for the training and validation splits."""
    return _fit_and_predict(spark, data_dir, "poisson")


def fit_decision_tree_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree and return predictions for the training and validation splits."""
    return _fit_and_predict(spark, data_dir, "decision_tree")


def fit_random_forest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return predictions for the training and validation splits."""
    return _fit_and_predict(spark, data_dir, "random_forest")


def fit_boosted_trees_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return predictions for the training and validation splits."""
    return _fit_and_predict(spark, data_dir, "gbt")


def tune_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate two hyperparameter sets per model family on the training split and save the better one."""
    params_path = f"{generate_temp_path(spark, 'tuning')}/params.json"
    return tune_models(
        spark, inputs.table_path(data_dir, "demand_history"), params_path
    )


def train_select_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five model families, then refit, test and save the one with the lowest validation error."""
    return train_best_model(
        spark,
        inputs.table_path(data_dir, "demand_history"),
        generate_temp_path(spark, "model"),
    )


def refit_top_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the GBT model on the training and validation splits and return its 20 highest test predictions."""
    splits = _load_splits(spark, data_dir)
    model = TrainingSet.of(splits.train_validation).fit_or_abstain("gbt")
    predictions = predict(model, repartition_for_scoring(splits.test, model))
    return get_top_predictions(
        predictions.select(*ZONE_WINDOW, "trip_count", "prediction")
    )


def saved_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved lag-blend model and score the test split with it."""
    return score_features(
        spark,
        inputs.table_path(data_dir, "demand_history"),
        inputs.save_lag_blend(spark),
    )


SAVED_MODEL_BATCH_SCORING_SQL = f"""
WITH {_FRAME}
SELECT window_start, window_end, zone_lon, zone_lat, label AS trip_count, {sql.LAG_BLEND} AS prediction,
    prediction - label AS error, abs(prediction - label) AS abs_error
FROM frame WHERE split = 'test'"""


def permute_feature_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation split with ``lag_1`` permuted across rows."""
    validation_df = _load_splits(spark, data_dir).validation.select(
        *ZONE_WINDOW, "trip_count", "lag_1"
    )
    return diagnostics.permute_column(validation_df, "lag_1")


def _fit_candidate_models(splits: Splits) -> dict[str, PipelineModel]:
    training_set = TrainingSet.of(splits.train)
    return {family: training_set.fit_or_abstain(family) for family in CONTENDERS}


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear and GBT models' features by permutation importance (increase in validation RMSE)."""
    splits = _load_splits(spark, data_dir)
    return diagnostics.permutation_importance(
        _fit_candidate_models(splits), splits.validation
    )


def saved_model_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for a saved model, using only its predictions."""
    models = {"saved": load_model(spark, inputs.save_lag_blend(spark))}
    importances = diagnostics.permutation_importance(
        models, _load_splits(spark, data_dir).validation
    )
    return importances.drop("family", "importance_rank")


def error_by_demand_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of the linear and GBT models per demand quartile, from lowest to highest."""
    splits = _load_splits(spark, data_dir)
    return diagnostics.error_by_quantile(
        _fit_candidate_models(splits), splits.validation
    )
