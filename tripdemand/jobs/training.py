"""Tuning, training, diagnostics and batch scoring over the stored feature table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.models import diagnostics, store, tuning
from tripdemand.models.dataset import TEST, Splits, build_model_frame
from tripdemand.models.families import FAMILIES, TrainingSet, with_defaults
from tripdemand.models.scoring import score, repartition_for_scoring
from tripdemand.models.selection import select_model
from tripdemand.schemas import ZONE, require_columns
from tripdemand.settings import SPLIT_BOUNDS, SplitBounds
from tripdemand.sources.tables import read_features

log = logging.getLogger(__name__)


def tune_models(
    spark: SparkSession,
    features_path: str,
    params_path: str,
    grids: Mapping[str, tuning.SearchGrid] = tuning.DEFAULT_GRIDS,
    fold_ends: Sequence[datetime] = tuning.DEFAULT_FOLD_ENDS,
) -> DataFrame:
    """Cross-validate, write each family's best parameters for :func:`train_best_model`, and return all trials."""
    trials = tuning.cross_validate(
        build_model_frame(read_features(spark, features_path)), grids, fold_ends
    )
    store.write_params(
        spark,
        params_path,
        {
            name: trial.params
            for name, trial in tuning.select_best_trials(trials).items()
        },
    )
    return tuning.build_trial_table(spark, trials)


def train_best_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    params_path: str | None = None,
    bounds: SplitBounds = SPLIT_BOUNDS,
    families: Sequence[str] = tuple(FAMILIES),
) -> DataFrame:
    """Compare model ``families``, refit and save the best model with its metadata, and return the comparison."""
    tuned_params = store.read_params(spark, params_path)
    params = {
        family: with_defaults(family, tuned_params.get(family)) for family in families
    }
    selection = select_model(
        Splits.of(read_features(spark, features_path), bounds), params
    )
    final = selection.final
    store.save_model(
        spark,
        final.model,
        model_path,
        family=final.family,
        params=final.params,
        validation_from=bounds.validation_from.isoformat(),
        test_from=bounds.test_from.isoformat(),
        test_metrics=final.metrics[TEST],
        refit_seconds=final.fit_seconds,
        fit_seconds={fit.family: fit.fit_seconds for fit in selection.candidates},
    )
    log.info(
        "Saved %s to %s; on the test period: %s",
        final.family,
        model_path,
        final.metrics[TEST],
    )
    return selection.table(spark)


def train_family(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    family: str,
    cutoff: datetime = SPLIT_BOUNDS.test_from,
) -> None:
    """Train a model of the given family on all windows before ``cutoff``, and save it with its metadata."""
    params = with_defaults(family)
    df = build_model_frame(read_features(spark, features_path))
    training = TrainingSet.of(df.filter(F.col("window_start") < F.lit(cutoff)))
    model = training.fit_or_abstain(family, params)
    store.save_model(
        spark,
        model,
        model_path,
        family=family,
        params=params,
        test_from=cutoff.isoformat(),
        train_rows=training.size,
    )


def diagnose_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    bounds: SplitBounds = SPLIT_BOUNDS,
) -> tuple[DataFrame, DataFrame]:
    """Return a saved model's ranked feature importances and error by demand quartile on the validation split."""
    models = {"saved": store.load_model(spark, model_path)}
    validation = Splits.of(read_features(spark, features_path), bounds).validation
    importance = diagnostics.permutation_importance(models, validation).orderBy(
        "importance_rank"
    )
    return importance.drop("family"), diagnostics.error_by_quantile(
        models, validation
    ).drop("family").orderBy("bucket")


def score_features(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    since: datetime = SPLIT_BOUNDS.test_from,
) -> DataFrame:
    """Return a saved model's predictions and errors for stored windows starting at or after ``since``."""
    model = store.load_model(spark, model_path)
    df = build_model_frame(
        require_columns(read_features(spark, features_path), ["window_end"])
    )
    scored = score(
        model,
        repartition_for_scoring(
            df.filter(F.col("window_start") >= F.lit(since)), model
        ),
    )
    return scored.select(
        "window_start",
        "window_end",
        *ZONE,
        "trip_count",
        "prediction",
        "error",
        "abs_error",
    )
