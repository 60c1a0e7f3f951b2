"""Hyperparameter tuning with blocked time series cross-validation.

Adjacent windows share lag values, so assigning individual rows to folds would leak evaluation data
into training. Each fold is therefore one contiguous time period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tripdemand.functions.accuracy import accuracy_metrics
from tripdemand.models.dataset import LABEL
from tripdemand.models.families import (
    EmptySplitError,
    Params,
    TrainingSet,
    build_estimator,
    estimate_cache_bytes,
    max_concurrent_fits,
    with_defaults,
)
from tripdemand.models.scoring import predict
from tripdemand.models.selection import error_sort_key
from tripdemand.operators.literals import create_literal_table
from tripdemand.schemas import DOUBLE, STRING, schema
from tripdemand.session import run_concurrently
from tripdemand.settings import VALIDATION_FROM, utc


@dataclass(frozen=True)
class SearchGrid:
    """The candidate values for one MLlib hyperparameter.

    ``held`` parameters apply to both the search and final training; ``search_only`` ones just reduce trial cost.
    """

    parameter: str
    values: Sequence[float]
    held: Params = field(default_factory=dict)
    search_only: Params = field(default_factory=dict)

    def params(self, value: float) -> Params:
        return {**self.held, self.parameter: value}

    def trial_params(self, value: float) -> Params:
        return {**self.params(value), **self.search_only}


# Ensembles are kept small during the search, because every setting is fitted once per fold.
DEFAULT_GRIDS = {
    "linear": SearchGrid("regParam", (0.1, 10.0)),
    "poisson": SearchGrid("regParam", (0.1, 10.0)),
    "decision_tree": SearchGrid("maxDepth", (6, 12)),
    "random_forest": SearchGrid("maxDepth", (6, 12), search_only={"numTrees": 20}),
    "gbt": SearchGrid(
        "maxDepth", (3, 6), held={"stepSize": 0.1}, search_only={"maxIter": 20}
    ),
}

# One fold for each of the three weeks in the training period.
DEFAULT_FOLD_ENDS = (utc("2009-01-08"), utc("2009-01-15"), VALIDATION_FROM)


@dataclass(frozen=True)
class Trial:
    """One hyperparameter setting for a family, with its final training ``params`` and MAE on each held-out fold."""

    family: str
    setting: float
    params: Params
    fold_errors: tuple[float, ...]

    @property
    def mean_error(self) -> float:
        return fmean(self.fold_errors)


def _assign_folds(df: DataFrame, fold_ends: Sequence[datetime]) -> DataFrame:
    """Filter to rows before the last fold's end and add a zero-based ``fold`` column."""
    if len(fold_ends) < 2 or list(fold_ends) != sorted(set(fold_ends)):
        raise ValueError(
            "Cross-validation needs at least two fold ends, in ascending order"
        )
    window_start = F.col("window_start")
    fold = sum((window_start >= F.lit(end)).cast("int") for end in fold_ends[:-1])
    folds_df = df.filter(window_start < F.lit(fold_ends[-1])).withColumn("fold", fold)
    non_empty_folds = set(folds_df.agg(F.collect_set("fold")).first()[0])
    empty_fold_ends = [
        f"{end:%Y-%m-%d %H:%M}"
        for index, end in enumerate(fold_ends)
        if index not in non_empty_folds
    ]
    if empty_fold_ends:
        raise EmptySplitError(
            f"The folds ending at {', '.join(empty_fold_ends)} have no complete rows"
        )
    return folds_df


def cross_validate(
    df: DataFrame,
    grids: Mapping[str, SearchGrid] = DEFAULT_GRIDS,
    fold_ends: Sequence[datetime] = DEFAULT_FOLD_ENDS,
) -> list[Trial]:
    """Evaluate every grid setting on every fold of a model frame. Rows at or after the last fold's end are ignored."""
    settings = [
        (family, value) for family, grid in grids.items() for value in grid.values
    ]
    for family, value in settings:
        build_estimator(family, grids[family].trial_params(value))

    spark = df.sparkSession
    folds_df = _assign_folds(df, fold_ends)
    folds = range(len(fold_ends))
    training_sets = run_concurrently(
        spark,
        lambda fold: TrainingSet.of(folds_df.filter(F.col("fold") != fold)),
        folds,
    )

    def evaluate_fold(run: tuple[tuple[str, float], int]) -> float:
        (family, value), fold = run
        model = training_sets[fold].fit(family, grids[family].trial_params(value))
        predictions = predict(model, folds_df.filter(F.col("fold") == fold))
        return predictions.agg(*accuracy_metrics("mae", actual=LABEL)).first().mae

    # The most expensive families come last in the grids. Schedule them first so shorter fits can fill idle slots.
    runs = list(product(reversed(settings), folds))
    cache_estimates = (
        estimate_cache_bytes(
            training_sets[fold].size, family, grids[family].trial_params(value)
        )
        for (family, value), fold in runs
    )
    errors = dict(
        zip(
            runs,
            run_concurrently(
                spark, evaluate_fold, runs, max_concurrent_fits(spark, cache_estimates)
            ),
            strict=True,
        )
    )
    return [
        Trial(
            family,
            value,
            with_defaults(family, grids[family].params(value)),
            tuple(errors[(family, value), fold] for fold in folds),
        )
        for family, value in settings
    ]


def select_best_trials(trials: Sequence[Trial]) -> dict[str, Trial]:
    """Return the trial with the lowest mean error for each family, breaking ties by the smaller setting."""
    return {
        family: min(
            (trial for trial in trials if trial.family == family),
            key=lambda trial: (error_sort_key(trial.mean_error), trial.setting),
        )
        for family in dict.fromkeys(trial.family for trial in trials)
    }


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its per-fold MAEs (``mae_1``, ...), their mean and a best-in-family flag."""
    best_trials = select_best_trials(trials)
    fold_columns = {
        f"mae_{fold_number}": DOUBLE
        for fold_number in range(1, len(trials[0].fold_errors) + 1)
    }
    table_schema = schema(
        family=STRING,
        setting=DOUBLE,
        **fold_columns,
        cv_mae=DOUBLE,
        is_best=BooleanType(),
    )
    rows = [
        (
            trial.family,
            trial.setting,
            *trial.fold_errors,
            trial.mean_error,
            trial is best_trials[trial.family],
        )
        for trial in trials
    ]
    return create_literal_table(spark, rows, table_schema)
