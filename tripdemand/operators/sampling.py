"""Deterministic random sampling.

Each row gets a uniform score by hashing the seed and its key. The sample is therefore independent of
input partitioning, and a retried task selects the same rows. For tables without a natural key,
see :func:`tripdemand.sources.trip_files.read_trips`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted
from tripdemand.functions.geo import in_box
from tripdemand.functions.numbers import all_of, uniform_hash
from tripdemand.operators.profiling import count_duplicates
from tripdemand.operators.raw_columns import (
    DROPOFF_POSITION,
    PICKUP_POSITION,
    select_typed_columns,
)
from tripdemand.schemas import ROW_ID, require_columns
from tripdemand.settings import MAP_AREA, SEED, BoundingBox
from tripdemand.workspace import materialize

_SAMPLE_SCORE_COLUMN = "_draw"


@dataclass(frozen=True)
class MapLayer:
    """The coordinate columns (pickup or dropoff) and maximum point count of a map layer."""

    position: tuple[str, str]
    cap: int


# Sampling fractions for quick checks and maps, and the point limit for each map.
CHECK_FRACTION = 0.1
MAP_FRACTION = 0.01
MAP_LAYERS = {
    "pickup": MapLayer(PICKUP_POSITION, 50_000),
    "dropoff": MapLayer(DROPOFF_POSITION, 50_000),
    "marker": MapLayer(PICKUP_POSITION, 30_000),
}
ENDPOINT_CAP = 10_000


def _sample_with_scores(
    rows: DataFrame, fraction: float, seed: int, key: str
) -> DataFrame:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
    score = uniform_hash(seed, quoted(key))
    return (
        require_columns(rows, [key])
        .withColumn(_SAMPLE_SCORE_COLUMN, score)
        .filter(F.col(_SAMPLE_SCORE_COLUMN) < fraction)
    )


def _limit_sample(
    sample_df: DataFrame, sample_size: int, fraction: float, cap: int
) -> DataFrame:
    """Limit a sample of ``sample_size`` rows to the ``cap`` rows with the lowest scores.

    Scores are uniform below ``fraction``, so pre-filtering on a lower threshold leaves only about
    twice ``cap`` rows to sort. The safety margin is more than ten standard deviations.
    """
    if sample_size <= cap:
        return sample_df
    return (
        sample_df.filter(
            F.col(_SAMPLE_SCORE_COLUMN) < fraction * (2 * cap + 200) / sample_size
        )
        .orderBy(_SAMPLE_SCORE_COLUMN)
        .limit(cap)
    )


def sample_rows(
    rows: DataFrame,
    fraction: float = CHECK_FRACTION,
    seed: int = SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Sample each row with probability ``fraction``; rows sharing a key are kept or dropped together."""
    return _sample_with_scores(rows, fraction, seed, key).drop(_SAMPLE_SCORE_COLUMN)


def sampled_duplicate_count(
    rows: DataFrame,
    fraction: float = CHECK_FRACTION,
    seed: int = SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Count duplicate rows in a sample.

    A duplicate pair is detected only if both rows are sampled, so this does not estimate the duplicate rate.
    """
    counts = count_duplicates(sample_rows(rows, fraction, seed, key).drop(key))
    return counts.select(F.col("total_rows").alias("sample_rows"), "duplicate_count")


def sample_map_points(
    trips: DataFrame,
    layers: Mapping[str, MapLayer] = MAP_LAYERS,
    fraction: float = MAP_FRACTION,
    seed: int = SEED,
    area: BoundingBox = MAP_AREA,
    key: str = ROW_ID,
) -> DataFrame:
    """Sample points within ``area`` for each layer, up to its cap. All layers share a single scan."""
    coordinate_columns = sorted(
        {name for layer in layers.values() for name in layer.position}
    )
    sample_df = materialize(
        select_typed_columns(
            _sample_with_scores(trips, fraction, seed, key),
            *coordinate_columns,
            carried=[_SAMPLE_SCORE_COLUMN],
        )
    )
    layer_filters = {
        name: in_box(*map(F.col, layer.position), area)
        for name, layer in layers.items()
    }
    layer_counts = sample_df.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in layer_filters.items()
        )
    ).first()

    points = None
    for name, layer in layers.items():
        layer_df = _limit_sample(
            sample_df.filter(layer_filters[name]),
            layer_counts[name],
            fraction,
            layer.cap,
        )
        labelled_df = layer_df.select(F.lit(name), *layer.position).toDF(
            "layer", "lon", "lat"
        )
        points = labelled_df if points is None else points.unionByName(labelled_df)
    return points


def sample_endpoints(
    trips: DataFrame,
    cap: int = ENDPOINT_CAP,
    fraction: float = MAP_FRACTION,
    seed: int = SEED,
    area: BoundingBox = MAP_AREA,
    key: str = ROW_ID,
) -> DataFrame:
    """Sample the coordinates of up to ``cap`` trips whose pickup and dropoff are both within ``area``."""
    endpoints = select_typed_columns(
        _sample_with_scores(trips, fraction, seed, key),
        *PICKUP_POSITION,
        *DROPOFF_POSITION,
        carried=[_SAMPLE_SCORE_COLUMN],
    )
    area_filter = all_of(
        in_box(*map(F.col, position), area)
        for position in (PICKUP_POSITION, DROPOFF_POSITION)
    )
    sample_df = materialize(endpoints.filter(area_filter))
    return _limit_sample(sample_df, sample_df.count(), fraction, cap).drop(
        _SAMPLE_SCORE_COLUMN
    )
