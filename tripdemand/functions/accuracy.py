"""Error metrics that compare a ``prediction`` column with actual demand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prediction_errors(actual: str = "trip_count") -> dict[str, Column]:
    """Return the ``error`` (positive for an overestimate) and ``abs_error`` expressions."""
    error = F.col("prediction") - F.col(actual)
    return {"error": error, "abs_error": F.abs(error)}


def accuracy_metrics(*metric_names: str, actual: str = "trip_count") -> list[Column]:
    """Return the requested aggregates: any of ``row_count``, ``mean_demand``, ``bias``, ``mae``, ``rmse`` and ``r2``.

    All metrics are computed in a single pass. ``r2`` is null when the actual demand is constant.
    """
    errors = prediction_errors(actual)
    mse = F.avg(errors["error"] * errors["error"])
    supported_metrics = {
        "row_count": F.count("*"),
        "mean_demand": F.avg(actual),
        "bias": F.avg(errors["error"]),
        "mae": F.avg(errors["abs_error"]),
        "rmse": F.sqrt(mse),
        # Compare min and max, since rounding can make the merged partial variances of a constant column nonzero.
        "r2": F.when(
            F.min(actual) < F.max(actual), 1.0 - F.try_divide(mse, F.var_pop(actual))
        ),
    }
    unknown_names = [name for name in metric_names if name not in supported_metrics]
    if unknown_names:
        raise ValueError(
            f"Unknown metrics {unknown_names}; choose from {list(supported_metrics)}"
        )
    return [supported_metrics[name].alias(name) for name in metric_names]
