"""Models that need no training, and the baseline metrics that a fitted model must beat."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.accuracy import accuracy_metrics
from tripdemand.models.dataset import LABEL, Splits


def lag_blend_model(last_window_weight: float = 0.75) -> PipelineModel:
    """Build a model that predicts a weighted mean of the last two windows.

    It is saved, loaded and applied like a fitted model, so a stream can run before there is history to train on.
    """
    blend_expr = f"{float(last_window_weight)!r}D * lag_1 + {1.0 - last_window_weight!r}D * lag_2"
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {blend_expr} AS prediction FROM __THIS__"
            )
        ]
    )


def abstaining_model() -> PipelineModel:
    """Build a model that returns an empty DataFrame for any input."""
    statement = "SELECT *, CAST(NULL AS DOUBLE) AS prediction FROM __THIS__ WHERE false"
    return PipelineModel([SQLTransformer(statement=statement)])


def baseline_metrics(splits: Splits) -> DataFrame:
    """Compute validation and test metrics for the last-window and training-mean baselines."""
    holdout = splits.rows.filter(
        F.col("window_start") >= F.lit(splits.bounds.validation_from)
    )
    predictions = holdout.select(
        "split",
        "trip_count",
        F.col("lag_1").cast("double").alias("last_window"),
        splits.train.agg(F.avg(LABEL)).scalar().alias("train_mean"),
    )
    return (
        predictions.unpivot(["split", "trip_count"], None, "baseline", "prediction")
        .filter(F.col("prediction").isNotNull())
        .groupBy("baseline", "split")
        .agg(*accuracy_metrics("row_count", "rmse", "mae", "r2"))
    )
