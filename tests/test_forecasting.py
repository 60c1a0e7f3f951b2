"""Tests for multi-horizon demand forecasts and the retraining backtest."""

from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests import samples
from tests.compare import collect_tuples
from tests.samples import (
    EVENTS_SCHEMA,
    HISTORY_SCHEMA,
    make_timestamp,
    event,
    make_history_row,
)
from tripdemand.jobs.outlook import forecast_demand
from tripdemand.jobs.retraining import backtest_retraining
from tripdemand.models import store
from tripdemand.models.dataset import build_assembler
from tripdemand.models.horizons import forecast_ahead
from tripdemand.models.scoring import predict
from tripdemand.operators.demand import count_demand
from tripdemand.plans import inputs
from tripdemand.sources import files


def test_recursive_forecast_uses_zero_actuals_for_empty_windows_and_null_for_future_windows(
    spark, tmp_path
):
    zone_events = [
        event(make_timestamp(time_of_day))
        for time_of_day in ["08:00"] * 8 + ["08:15"] * 4 + ["08:45"] * 99
    ]
    pickups = [*zone_events, event(make_timestamp("09:00"), lon=-74.2)]
    events_path = samples.write(tmp_path / "events", EVENTS_SCHEMA, pickups)
    output_path = f"{tmp_path}/forecasts"
    forecasts_df = forecast_demand(
        spark, events_path, inputs.save_lag_blend(spark), output_path
    ).drop("cell_x", "cell_y")
    assert sorted(collect_tuples(forecasts_df)) == [
        (make_timestamp("08:30"), 1, make_timestamp("08:30"), 5.0, 0, 5.0),
        (make_timestamp("08:30"), 2, make_timestamp("08:45"), 4.75, 99, -94.25),
        (make_timestamp("08:30"), 3, make_timestamp("09:00"), 4.8125, 0, 4.8125),
        (make_timestamp("08:30"), 4, make_timestamp("09:15"), 4.796875, None, None),
    ]
    assert [
        row["mae"] for row in files.read_json(spark, f"{output_path}/_accuracy.json")
    ] == [5.0, 94.25, 4.8125]
    assert (
        forecast_demand(
            spark, events_path, inputs.save_lag_blend(spark), output_path, horizons=1
        ).count()
        == 1
    )


def test_forecast_uses_calendar_features_of_target_window(spark):
    calendar_model = SQLTransformer(
        statement="SELECT *, double(100 * dayofweek + hour) AS prediction FROM __THIS__"
    )
    demand_df = count_demand(
        samples.table(
            spark,
            EVENTS_SCHEMA,
            [event(make_timestamp("23:15")), event(make_timestamp("23:30"))],
        )
    )
    forecasts_df = forecast_ahead(
        demand_df, PipelineModel([build_assembler(), calendar_model]), horizons=2
    )
    assert sorted(collect_tuples(forecasts_df.select("horizon", "prediction"))) == [
        (1, 323.0),
        (2, 400.0),
    ]


def test_backtest_skips_policy_without_training_data_and_saves_model_with_cutoff(
    spark, tmp_path
):
    rows = [
        make_history_row(make_timestamp("08:00", 23), 5, 1, 1),
        make_history_row(make_timestamp("00:00", 25), 7, 1, 1),
    ]
    features_path = samples.write(tmp_path / "features", HISTORY_SCHEMA, rows)
    metrics_df = backtest_retraining(
        spark,
        features_path,
        str(tmp_path),
        family="decision_tree",
        params={"maxDepth": 2},
    )
    assert collect_tuples(metrics_df) == [
        (date(2009, 1, 25), "daily", 1, 1, 2.0, 2.0, None)
    ]

    (model_path,) = map(str, (tmp_path / "models").iterdir())
    metadata = store.read_metadata(spark, model_path)
    assert (metadata["trained_before"], metadata["params"]["maxDepth"]) == (
        "2009-01-25",
        2,
    )
    assert (
        predict(store.load_model(spark, model_path), spark.read.parquet(features_path))
        .first()
        .prediction
        == 5
    )
