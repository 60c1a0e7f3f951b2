"""Recursive multi-step forecasting, which feeds a model's predictions back in as lag features."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.accuracy import accuracy_metrics, prediction_errors
from tripdemand.functions.columns import explode_rows
from tripdemand.functions.times import calendar_features
from tripdemand.models.scoring import predict
from tripdemand.operators.demand import lag_by_windows, zone_corners
from tripdemand.schemas import CELL
from tripdemand.settings import GRID

HORIZONS = 4


def forecast_ahead(
    demand: DataFrame, model: Transformer, horizons: int = HORIZONS
) -> DataFrame:
    """Forecast the next ``horizons`` windows from each pair of consecutive non-empty windows in a cell.

    Each forecast includes the actual ``trip_count``: 0 for an empty window, and null for a window after the
    latest one across all cells. Lags and actuals are computed with a single shuffle by cell.
    """
    if horizons < 1:
        raise ValueError(f"At least one horizon is needed, not {horizons}")
    steps = range(1, horizons + 1)
    df = demand.select(
        (F.col("window_start") + F.lit(GRID.window)).alias("issued_at"),
        *CELL,
        *zone_corners(),
        F.col("trip_count").cast("double").alias("lag_1"),
        lag_by_windows("trip_count", 1).cast("double").alias("lag_2"),
        *(
            lag_by_windows("trip_count", -horizon).alias(f"outcome_{horizon}")
            for horizon in steps
        ),
    ).filter(F.col("lag_2").isNotNull())

    for horizon in steps:
        df = predict(
            model,
            df.withColumns(calendar_features(_target_window_start(horizon))),
            f"forecast_{horizon}",
        )
        df = df.withColumns(
            {"lag_1": F.col(f"forecast_{horizon}"), "lag_2": F.col("lag_1")}
        )

    horizon_rows = explode_rows(
        {
            "horizon": F.lit(horizon),
            "window_start": _target_window_start(horizon),
            "prediction": F.col(f"forecast_{horizon}"),
            "trip_count": F.coalesce(f"outcome_{horizon}", F.lit(0)),
        }
        for horizon in steps
    )
    is_observed = F.col("window_start") <= demand.agg(F.max("window_start")).scalar()
    forecasts = df.select("issued_at", *CELL, horizon_rows)
    forecasts = forecasts.withColumn(
        "trip_count", F.when(is_observed, F.col("trip_count"))
    )
    return forecasts.withColumn("error", prediction_errors()["error"])


def accuracy_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Compute the row count and MAE per horizon for forecasts that have an actual value."""
    observed_df = forecasts.filter(F.col("trip_count").isNotNull())
    return observed_df.groupBy("horizon").agg(*accuracy_metrics("row_count", "mae"))


def _target_window_start(horizon: int) -> Column:
    return F.col("issued_at") + F.lit((horizon - 1) * GRID.window)
