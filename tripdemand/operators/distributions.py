"""Distributions of trip distance, duration, speed and fare. All reports run on raw, uncleaned trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions import measures, sketches
from tripdemand.functions.columns import (
    with_pushdown_barrier,
    alias_columns,
    make_struct,
)
from tripdemand.functions.numbers import bin_index, is_finite
from tripdemand.operators.literals import fill_missing_keys, create_literal_table
from tripdemand.operators.quantiles import Distribution
from tripdemand.operators.raw_columns import (
    DROPOFF_TIME,
    PICKUP_TIME,
    select_typed_columns,
)
from tripdemand.operators.tallies import AggregationSpec
from tripdemand.schemas import STRING, schema

# Durations and speeds above these limits are meter errors; distances and fares use a quantile cutoff instead.
MAX_MINUTES = 180.0
MAX_MPH = 100.0
UPPER_QUANTILE = 0.99

BINS = 50
DURATION_BINS = 60
MAX_MILE_BUCKET = 50


def _duration_seconds() -> Column:
    return measures.elapsed_seconds(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))


def _is_valid_amount(value: Column) -> Column:
    return is_finite(value) & (value >= 0)


def _is_positive_up_to(value: Column, upper: float) -> Column:
    return (value > 0) & (value <= upper)


def _build_histogram(
    counts: DataFrame, bins: int, upper: Column, quantiles: dict[str, float]
) -> DataFrame:
    """Build an equal-width histogram of ``value`` over ``[0, upper)``; ``upper`` may reference the named ``quantiles``.

    The quantiles and the bins are both computed from the value counts, so the input is scanned once.
    """
    distribution = Distribution.from_counts(
        counts.withColumnRenamed("trip_count", "frequency")
    )
    quantile_values = (
        distribution.quantiles({"median": 0.5, **quantiles})
        .select(F.struct("*"))
        .scalar()
    )
    bin_start = F.col("bin") * F.col("width")
    return (
        distribution.counts.select(
            "value", "frequency", with_pushdown_barrier(marks=quantile_values)
        )
        .select("value", "frequency", "marks.*")
        .withColumn("width", upper / bins)
        .withColumn("bin", bin_index(F.col("value"), F.col("width")))
        .filter((F.col("value") <= upper) & (F.col("bin") < bins))
        .groupBy("bin", "width", "median")
        .agg(F.sum("frequency").alias("trip_count"))
        .select(
            F.col("bin").cast("int").alias("bin"),
            "trip_count",
            bin_start.alias("bin_start"),
            (bin_start + F.col("width") / 2).alias("bin_center"),
            "median",
        )
    )


def amount_histogram_spec(
    column: str, bins: int = BINS, upper_quantile: float = UPPER_QUANTILE
) -> AggregationSpec:
    build_histogram = partial(
        _build_histogram,
        bins=bins,
        upper=F.col("upper"),
        quantiles={"upper": upper_quantile},
    )
    return AggregationSpec(
        [column],
        {"value": F.col(column)},
        _is_valid_amount(F.col(column)),
        finish=build_histogram,
    )


def duration_histogram_spec(
    bins: int = DURATION_BINS, max_minutes: float = MAX_MINUTES
) -> AggregationSpec:
    return _bounded_histogram_spec(
        [PICKUP_TIME, DROPOFF_TIME],
        measures.duration_minutes(_duration_seconds()),
        bins,
        max_minutes,
    )


def speed_histogram_spec(bins: int = BINS, max_mph: float = MAX_MPH) -> AggregationSpec:
    mph = measures.speed_mph(F.col("trip_distance"), _duration_seconds())
    return _bounded_histogram_spec(
        [PICKUP_TIME, DROPOFF_TIME, "trip_distance"], mph, bins, max_mph
    )


def _bounded_histogram_spec(
    columns: list[str], value: Column, bins: int, upper: float
) -> AggregationSpec:
    build_histogram = partial(
        _build_histogram, bins=bins, upper=F.lit(upper), quantiles={}
    )
    return AggregationSpec(
        columns,
        {"value": value},
        _is_positive_up_to(value, upper),
        finish=build_histogram,
    )


def distance_histogram(
    trips: DataFrame, bins: int = BINS, upper_quantile: float = UPPER_QUANTILE
) -> DataFrame:
    """Return non-empty distance bins (miles) up to an exact quantile, each with the median of all distances."""
    return amount_histogram_spec("trip_distance", bins, upper_quantile).report(trips)


def fare_histogram(
    trips: DataFrame, bins: int = BINS, upper_quantile: float = UPPER_QUANTILE
) -> DataFrame:
    """Return non-empty fare bins (dollars) up to an exact quantile, each with the median of all fares."""
    return amount_histogram_spec("fare_amt", bins, upper_quantile).report(trips)


def duration_histogram(
    trips: DataFrame, bins: int = DURATION_BINS, max_minutes: float = MAX_MINUTES
) -> DataFrame:
    """Return non-empty duration bins (minutes), each with the median of the valid durations."""
    return duration_histogram_spec(bins, max_minutes).report(trips)


def speed_histogram(
    trips: DataFrame, bins: int = BINS, max_mph: float = MAX_MPH
) -> DataFrame:
    """Return non-empty speed bins (mph), each with the median of the valid speeds."""
    return speed_histogram_spec(bins, max_mph).report(trips)


def measure_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the approximate median and 99th percentile of distance, fare, duration and speed in one pass."""
    miles = F.col("trip_distance")
    fare = F.col("fare_amt")
    minutes = measures.duration_minutes(_duration_seconds())
    mph = measures.speed_mph(miles, _duration_seconds())
    valid_measures = {
        "distance": F.when((miles >= 0) & ~F.isnan(miles), miles),
        "fare": F.when((fare >= 0) & ~F.isnan(fare), fare),
        "duration": F.when(_is_positive_up_to(minutes, MAX_MINUTES), minutes),
        "speed": F.when(_is_positive_up_to(mph, MAX_MPH), mph),
    }
    summaries = (
        make_struct(
            measure=F.lit(name),
            size=F.count(name),
            sketch=sketches.quantile_sketch(name),
        )
        for name in valid_measures
    )
    quantiles_df = (
        select_typed_columns(
            trips, PICKUP_TIME, DROPOFF_TIME, "trip_distance", "fare_amt"
        )
        .select(sketches.task_group(), *alias_columns(valid_measures))
        .groupBy("task_group")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .groupBy("measure")
        .agg(
            F.sum("size").alias("value_count"),
            sketches.merge_quantile_sketches("sketch", [0.5, 0.99]).alias("marks"),
        )
        .select(
            "measure",
            "value_count",
            F.col("marks")[0].alias("median"),
            F.col("marks")[1].alias("p99"),
        )
    )
    measure_names_df = create_literal_table(
        trips.sparkSession, [(name,) for name in valid_measures], schema(measure=STRING)
    )
    return fill_missing_keys(measure_names_df, quantiles_df, "measure", "value_count")


def fare_by_distance(
    trips: DataFrame, max_mile_bucket: int = MAX_MILE_BUCKET
) -> DataFrame:
    """Compute the mean and exact median fare per one-mile bucket; longer trips fall into ``max_mile_bucket``."""
    return fare_by_distance_spec(max_mile_bucket).report(trips)


def fare_by_distance_spec(max_mile_bucket: int = MAX_MILE_BUCKET) -> AggregationSpec:
    miles = F.col("trip_distance")
    fare = F.col("fare_amt")
    keys = {
        "mile": F.floor(F.least(miles, F.lit(max_mile_bucket))).cast("int"),
        "value": fare,
    }
    return AggregationSpec(
        ["trip_distance", "fare_amt"],
        keys,
        _is_valid_amount(miles) & _is_valid_amount(fare),
        finish=_aggregate_fares_by_mile,
    )


def _aggregate_fares_by_mile(counts: DataFrame) -> DataFrame:
    distribution = Distribution.from_counts(
        counts.withColumnRenamed("trip_count", "frequency"), ["mile"]
    )
    mean_fares = distribution.counts.groupBy("mile").agg(
        F.sum("frequency").alias("trip_count"),
        (F.sum(F.col("value") * F.col("frequency")) / F.sum("frequency")).alias(
            "mean_fare"
        ),
    )
    return mean_fares.join(distribution.quantiles({"median_fare": 0.5}), "mile")
