"""Backtest daily retraining against a frozen baseline model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.accuracy import accuracy_metrics
from tripdemand.models.dataset import build_model_frame
from tripdemand.models.families import (
    Params,
    TrainingSet,
    estimate_cache_bytes,
    max_concurrent_fits,
    with_defaults,
)
from tripdemand.models.scoring import predict, repartition_for_scoring
from tripdemand.models.selection import METRICS
from tripdemand.models.store import save_model
from tripdemand.operators.literals import create_literal_table
from tripdemand.schemas import DATE, LONG, STRING, schema
from tripdemand.session import run_concurrently
from tripdemand.settings import VALIDATION_FROM
from tripdemand.sources.tables import overwrite, read_features

log = logging.getLogger(__name__)

FROZEN, DAILY = "frozen", "daily"
FIRST_DATE = VALIDATION_FROM.date()

_RESULT_SCHEMA = schema(
    schema(window_date=DATE, policy=STRING, train_rows=LONG), METRICS
)


def backtest_retraining(
    spark: SparkSession,
    features_path: str,
    output: str,
    start_date: date = FIRST_DATE,
    family: str = "linear",
    params: Params | None = None,
) -> DataFrame:
    """Evaluate both policies on each date from ``start_date`` on, then write and return ``output/metrics``.

    The ``frozen`` model is trained on all rows before the start date, and each ``daily`` model on all rows before
    the date it predicts. A policy with no training data produces no result row. Each model is saved for streaming
    inference at ``output/models/<date>``, where the date is its exclusive training cutoff.
    """
    params, first_cutoff = with_defaults(family, params), start_date.isoformat()
    df = build_model_frame(read_features(spark, features_path))
    df = df.withColumn("window_date", F.to_date("window_start").cast("string"))
    days = {
        day
        for (day,) in df.filter(~_starts_before(first_cutoff))
        .select("window_date")
        .distinct()
        .collect()
    }
    cutoffs = sorted({first_cutoff, *days})
    training_sets = run_concurrently(
        spark, lambda cutoff: TrainingSet.of(df.filter(_starts_before(cutoff))), cutoffs
    )

    def fit_and_evaluate(run: tuple[str, TrainingSet]) -> list[tuple]:
        cutoff, training = run
        if not training.size:
            return []
        model = training.fit(family, params)
        metadata = {
            "family": family,
            "params": params,
            "trained_before": cutoff,
            "train_rows": training.size,
        }
        save_model(spark, model, f"{output}/models/{cutoff}", **metadata)

        test_df = df.filter(~_starts_before(cutoff))
        by_day = _accuracy_by_day(
            model,
            (
                test_df
                if cutoff == first_cutoff
                else test_df.filter(_starts_before(cutoff, days_later=1))
            ),
        )
        daily_rows = [
            (day, DAILY, training.size, *metrics)
            for day, *metrics in by_day
            if day == cutoff
        ]
        frozen_rows = [
            (day, FROZEN, training.size, *metrics)
            for day, *metrics in by_day
            if cutoff == first_cutoff
        ]
        return daily_rows + frozen_rows

    runs = zip(cutoffs, training_sets, strict=True)
    parallelism = max_concurrent_fits(
        spark,
        (
            estimate_cache_bytes(training.size, family, params)
            for training in training_sets
        ),
    )
    rows = [
        row
        for run_rows in run_concurrently(spark, fit_and_evaluate, runs, parallelism)
        for row in run_rows
    ]
    log.info(
        "Measured %s on %d dates from %s on; the models are in %s/models",
        family,
        len(days),
        first_cutoff,
        output,
    )
    return overwrite(
        create_literal_table(spark, sorted(rows), _RESULT_SCHEMA), f"{output}/metrics"
    )


def _starts_before(day: str, days_later: int = 0) -> Column:
    """Build an upper-bound predicate directly on ``window_start`` so it is pushed down to the Parquet scan."""
    return F.col("window_start") < F.date_add(F.lit(day).cast(DATE), days_later).cast(
        "timestamp"
    )


def _accuracy_by_day(model: PipelineModel, df: DataFrame) -> list[tuple]:
    predictions_by_day = predict(model, repartition_for_scoring(df, model)).groupBy(
        "window_date"
    )
    return predictions_by_day.agg(*accuracy_metrics(*METRICS.names)).collect()
