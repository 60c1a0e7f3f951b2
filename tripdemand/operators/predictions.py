"""Reports on the prediction log. The scoring stream appends a revision to the log whenever a window changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.accuracy import accuracy_metrics, prediction_errors
from tripdemand.functions.numbers import quantile_bucket
from tripdemand.functions.times import is_rush_hour
from tripdemand.operators.ordering import get_top_row_per_key, get_top_rows
from tripdemand.operators.quantiles import Distribution
from tripdemand.schemas import ZONE, ZONE_WINDOW

# The latest batch takes precedence. The other two columns break ties between duplicates from a retried batch.
REVISION_ORDER = ("epoch_id", "trip_count", "prediction")


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest revision for each zone and window."""
    return get_top_row_per_key(
        prediction_log.select(*ZONE_WINDOW, *REVISION_ORDER),
        ZONE_WINDOW,
        REVISION_ORDER,
    )


def latest_predictions_with_errors(prediction_log: DataFrame) -> DataFrame:
    """Return the :func:`deduplicate_predictions` rows with their errors and the number of batches that revised each."""
    # The collected set is bounded: only batches that run while a window is open can revise it.
    revision_count = F.size(F.collect_set("epoch_id")).cast("long")
    return (
        prediction_log.groupBy(*ZONE_WINDOW)
        .agg(
            F.max(F.struct(*REVISION_ORDER)).alias("latest"),
            revision_count.alias("revision_count"),
        )
        .select(*ZONE_WINDOW, "latest.*", "revision_count")
        .withColumns(prediction_errors())
        .select(*ZONE_WINDOW, *REVISION_ORDER, "error", "abs_error", "revision_count")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the row and window counts, time range and overall accuracy metrics."""
    return predictions.agg(
        *accuracy_metrics("row_count"),
        F.count_distinct("window_start").alias("window_count"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        *accuracy_metrics("rmse", "mae", "r2"),
    )


def accuracy_by_day(predictions: DataFrame) -> DataFrame:
    """Compute accuracy metrics per date to reveal model drift."""
    grouped = predictions.groupBy(F.to_date("window_start").alias("window_date"))
    return grouped.agg(*accuracy_metrics("row_count", "rmse", "mae", "r2"))


def accuracy_by_hour(predictions: DataFrame) -> DataFrame:
    """Compute accuracy metrics per hour of day to reveal whether the model lags rush-hour demand."""
    hour = F.hour("window_start")
    grouped = predictions.groupBy(
        hour.alias("hour"), is_rush_hour(hour).alias("is_rush_hour")
    )
    return grouped.agg(*accuracy_metrics("row_count", "bias", "mae", "rmse", "r2"))


def accuracy_by_zone(predictions: DataFrame) -> DataFrame:
    """Compute accuracy metrics per zone; ``bias`` is positive where the model overestimates."""
    return predictions.groupBy(*ZONE).agg(
        F.count("*").alias("window_count"),
        *accuracy_metrics("mean_demand", "bias", "mae", "rmse"),
    )


def accuracy_by_demand(
    predictions: DataFrame, num_buckets: int = 4, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean absolute error per demand bucket, with boundaries at exact quantiles of ``trip_count``.

    All ``groups``, such as competing models, share the same boundaries. Duplicate boundaries leave buckets empty.
    """
    if num_buckets < 2:
        raise ValueError(f"At least two buckets are needed, not {num_buckets}")
    total_error = F.sum(prediction_errors()["abs_error"]).alias("total_error")
    distribution = Distribution.of(
        predictions, "trip_count", details=groups, totals=[total_error]
    )
    probabilities = {
        f"cut_{index}": index / num_buckets for index in range(1, num_buckets)
    }
    boundaries = distribution.quantiles(probabilities).select(F.struct("*")).scalar()
    bucket = quantile_bucket(
        F.col("value"), (F.col("cuts")[name] for name in probabilities)
    )
    row_count = F.sum("frequency")
    return (
        distribution.counts.withColumn("cuts", boundaries)
        .groupBy(*groups, bucket.alias("bucket"))
        .agg(
            row_count.alias("row_count"),
            (
                F.sum(F.col("value").cast("double") * F.col("frequency")) / row_count
            ).alias("mean_demand"),
            (F.sum("total_error") / row_count).alias("mae"),
        )
    )


def get_earliest_windows(prediction_log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the earliest windows that have predictions, each with the total window count."""
    windows = prediction_log.select("window_start").distinct()
    return get_top_rows(windows, ["window_start"], limit).withColumn(
        "window_count", windows.agg(F.count("*")).scalar()
    )


def get_top_predictions(predictions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the rows with the highest predicted demand, breaking ties by ascending window, then zone."""
    return get_top_rows(predictions, [F.desc("prediction"), *ZONE_WINDOW], limit)


def preview_predictions(prediction_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` log rows, ordered by ascending window, then descending prediction."""
    order_by = ["window_start", F.desc("prediction"), *ZONE, "epoch_id", "trip_count"]
    return get_top_rows(
        prediction_log.select(*ZONE_WINDOW, *REVISION_ORDER), order_by, limit
    )
