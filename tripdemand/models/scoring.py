"""Helpers for scoring DataFrames with a fitted model."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.accuracy import prediction_errors
from tripdemand.schemas import ZONE_WINDOW


def _is_ensemble(model: Transformer) -> bool:
    if isinstance(model, PipelineModel):
        return any(map(_is_ensemble, model.stages))
    return isinstance(model, GBTRegressionModel | RandomForestRegressionModel)


def repartition_for_scoring(df: DataFrame, *models: Transformer) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer input files than cores and any model is a tree ensemble.

    A tree ensemble can take a minute to score just a few megabytes of Parquet.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if any(map(_is_ensemble, models)) and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, *ZONE_WINDOW)
    return df


def predict(model: Transformer, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Add the model's prediction for each row's own window. Predictions are not clipped and may be negative."""
    return model.transform(df).select(*df.columns, F.col("prediction").alias(name))


def score(model: Transformer, df: DataFrame) -> DataFrame:
    """Run :func:`predict`, add signed and absolute errors, and cast ``trip_count`` to double like the prediction."""
    return predict(model, df).withColumns(
        {"trip_count": F.col("trip_count").cast("double"), **prediction_errors()}
    )
