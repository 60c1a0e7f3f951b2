"""Readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.models.baselines import lag_blend_model
from tripdemand.models.store import save_model
from tripdemand.sources import tables
from tripdemand.sources.trip_files import read_trips
from tripdemand.workspace import generate_temp_path


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def trips(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips"), with_row_id)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_events(spark, table_path(data_dir, "pickup_events"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_messages(spark, table_path(data_dir, "trip_messages"))


def read_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_features(spark, table_path(data_dir, "demand_history"))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_predictions(spark, table_path(data_dir, "prediction_log"))


def save_lag_blend(spark: SparkSession) -> str:
    """Save the baseline model served when no trained model exists, and return its path."""
    path = generate_temp_path(spark, "lag-blend")
    save_model(spark, lag_blend_model(), path, family="lag_blend")
    return path
