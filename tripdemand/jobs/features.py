"""Build the training feature table from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.operators.cleaning import clean_trips
from tripdemand.operators.demand import demand_features
from tripdemand.settings import CLEANING_RULES, GRID, CleaningRules, Grid
from tripdemand.sources.tables import overwrite
from tripdemand.sources.trip_files import read_trips


def build_features(
    spark: SparkSession,
    raw_path: str,
    output: str,
    rules: CleaningRules = CLEANING_RULES,
    grid: Grid = GRID,
) -> DataFrame:
    """Overwrite the feature table with demand, calendar and lag features for all dates, and return it."""
    return overwrite(
        demand_features(clean_trips(read_trips(spark, raw_path), rules=rules), grid),
        output,
    )
