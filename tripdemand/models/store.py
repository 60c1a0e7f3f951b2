"""Persistence for models, model metadata and tuned hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tripdemand.models.dataset import FEATURES, LABEL
from tripdemand.models.families import (
    DEFAULT_PARAMS,
    Params,
    unused_features,
    with_defaults,
)
from tripdemand.sources import files


def _metadata_path(model_path: str) -> str:
    return f"{model_path.rstrip('/')}/about.json"


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, **metadata: Any
) -> None:
    """Save the pipeline, overwriting any existing one, with a JSON file of its input columns and ``metadata``.

    The file is stored inside the model directory, so an overwrite never leaves stale metadata behind.
    """
    with files.own_output(spark, path):
        model.write().overwrite().save(path)
    input_metadata = {
        "features": list(FEATURES),
        "unused_features": unused_features(model),
        "label": LABEL,
    }
    files.write_json(spark, _metadata_path(path), {**metadata, **input_metadata})


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    if not files.exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"No saved model found at {path}")
    return PipelineModel.load(path)


def read_metadata(spark: SparkSession, model_path: str) -> dict[str, Any]:
    """Read the metadata saved with a model."""
    return files.read_json(
        spark, files.require_path(spark, _metadata_path(model_path), "model metadata")
    )


def write_params(spark: SparkSession, path: str, params: Mapping[str, Params]) -> None:
    """Write each family's parameters to a JSON file that :func:`read_params` can read."""
    files.write_json(
        spark, path, {family: dict(values) for family, values in params.items()}
    )


def read_params(spark: SparkSession, path: str | None) -> Mapping[str, Params]:
    """Return every family's default parameters, with overrides from the file at ``path`` if it exists."""
    if path is None or not files.exists(spark, path):
        return DEFAULT_PARAMS
    saved_params = files.read_json(spark, path)
    if not isinstance(saved_params, dict) or not saved_params:
        raise ValueError(f"{path} must map at least one model family to its parameters")
    return DEFAULT_PARAMS | {
        family: with_defaults(family, overrides)
        for family, overrides in saved_params.items()
    }
