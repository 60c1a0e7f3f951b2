"""Model selection: compare the families, select the best and evaluate it once on the test split."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tripdemand.functions.accuracy import accuracy_metrics
from tripdemand.models.dataset import VALIDATION, Splits
from tripdemand.models.families import (
    DEFAULT_PARAMS,
    EmptySplitError,
    Params,
    TrainingSet,
    build_estimator,
    estimate_cache_bytes,
    max_concurrent_fits,
    with_defaults,
)
from tripdemand.models.scoring import predict, repartition_for_scoring
from tripdemand.operators.literals import create_literal_table
from tripdemand.schemas import DOUBLE, LONG, STRING, schema
from tripdemand.session import run_concurrently

log = logging.getLogger(__name__)

METRICS = schema(row_count=LONG, rmse=DOUBLE, mae=DOUBLE, r2=DOUBLE)


@dataclass(frozen=True)
class Candidate:
    """A fitted model with its ``METRICS`` by split."""

    family: str
    params: Params
    model: PipelineModel
    fit_seconds: float
    metrics: Mapping[str, Mapping[str, float]]


@dataclass(frozen=True)
class SelectionResult:
    """All candidates, plus the best one refitted on the combined training and validation splits."""

    candidates: Sequence[Candidate]
    final: Candidate

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row of metrics per fitted model and evaluated split, ordered by split and MAE."""
        rows = [
            (
                candidate.family,
                split,
                *(metrics[name] for name in METRICS.names),
                candidate.family == self.final.family,
            )
            for candidate in (*self.candidates, self.final)
            for split, metrics in candidate.metrics.items()
        ]
        table_schema = schema(
            schema(family=STRING, split=STRING), METRICS, selected=BooleanType()
        )
        return create_literal_table(spark, rows, table_schema).orderBy("split", "mae")


def _fit_and_evaluate(
    family: str, params: Params, training_set: TrainingSet, eval_df: DataFrame
) -> Candidate:
    start_time = time.perf_counter()
    model = training_set.fit(family, params)
    fit_seconds = time.perf_counter() - start_time
    log.info("Fitted %s on %d rows in %.1f s", family, training_set.size, fit_seconds)

    metrics_df = (
        predict(model, repartition_for_scoring(eval_df, model))
        .groupBy("split")
        .agg(*accuracy_metrics(*METRICS.names))
    )
    metrics = {
        row.split: {name: row[name] for name in METRICS.names}
        for row in metrics_df.collect()
    }
    return Candidate(family, with_defaults(family, params), model, fit_seconds, metrics)


def compare_models(
    splits: Splits, params: Mapping[str, Params] = DEFAULT_PARAMS
) -> list[Candidate]:
    """Fit each family in ``params`` on the training split and evaluate it on the training and validation splits.

    A tree ensemble leaves most cores idle between its many short jobs, so the families are fitted concurrently,
    as far as memory allows.
    """
    for family, overrides in params.items():
        build_estimator(family, overrides)
    spark = splits.rows.sparkSession
    training_set = TrainingSet.of(splits.train)
    return run_concurrently(
        spark,
        lambda family: _fit_and_evaluate(
            family, params[family], training_set, splits.train_validation
        ),
        params,
        max_concurrent_fits(
            spark,
            (
                estimate_cache_bytes(training_set.size, family, overrides)
                for family, overrides in params.items()
            ),
        ),
    )


def error_sort_key(error: float) -> float:
    """Map a NaN error to infinity so that diverged models sort last."""
    return math.inf if math.isnan(error) else error


def select_best(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the lowest validation MAE (in trips per zone and window), breaking ties by name."""
    return min(
        candidates,
        key=lambda candidate: (
            error_sort_key(candidate.metrics[VALIDATION]["mae"]),
            candidate.family,
        ),
    )


def refit_and_test(best: Candidate, splits: Splits) -> Candidate:
    """Refit the best candidate on the training and validation splits, and evaluate it on the test split."""
    return _fit_and_evaluate(
        best.family, best.params, TrainingSet.of(splits.train_validation), splits.test
    )


def select_model(
    splits: Splits, params: Mapping[str, Params] = DEFAULT_PARAMS
) -> SelectionResult:
    """Compare the families, then refit and test the best. Test data never affects training or selection."""
    row_counts = dict(splits.counts().collect())
    log.info("Rows per split: %s", row_counts)
    empty_splits = [split for split, count in row_counts.items() if not count]
    if empty_splits:
        raise EmptySplitError(
            f"These splits have no complete rows: {', '.join(empty_splits)}"
        )
    candidates = compare_models(splits, params)
    return SelectionResult(candidates, refit_and_test(select_best(candidates), splits))
