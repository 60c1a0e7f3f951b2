"""Forecast demand for upcoming windows from stored pickup events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripdemand.models.horizons import HORIZONS, accuracy_by_horizon, forecast_ahead
from tripdemand.models.store import load_model
from tripdemand.operators.demand import count_demand
from tripdemand.sources import files
from tripdemand.sources.tables import overwrite, read_events
from tripdemand.workspace import materialize

log = logging.getLogger(__name__)


def forecast_demand(
    spark: SparkSession,
    events_path: str,
    model_path: str,
    output: str,
    horizons: int = HORIZONS,
) -> DataFrame:
    """Overwrite the forecasts at ``output`` and return them. MAE by horizon is written to ``_accuracy.json``."""
    model = load_model(spark, model_path)
    demand = materialize(count_demand(read_events(spark, events_path)))
    forecasts = overwrite(forecast_ahead(demand, model, horizons), output)

    accuracy = [
        row.asDict() for row in sorted(accuracy_by_horizon(forecasts).collect())
    ]
    files.write_json(spark, f"{output}/_accuracy.json", accuracy)
    log.info("Saved forecasts to %s: %s", output, accuracy)
    return forecasts
