"""Normalize and validate raw meter records to produce typed trips and clean pickup events."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand import schemas
from tripdemand.functions import measures
from tripdemand.functions.columns import explode_rows
from tripdemand.functions.geo import in_box
from tripdemand.functions.numbers import all_of, is_finite
from tripdemand.functions.times import in_period
from tripdemand.operators.raw_columns import (
    DROPOFF_TIME,
    PICKUP_POSITION,
    PICKUP_TIME,
    select_typed_columns,
)
from tripdemand.operators.tallies import AggregationSpec
from tripdemand.settings import CLEANING_RULES, CleaningRules, Period

_RULE_INPUT_COLUMNS = (PICKUP_TIME, DROPOFF_TIME, "trip_distance", *PICKUP_POSITION)


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Parse trip timestamps and derive duration, speed and tip percentage, without filtering any rows."""
    duration_seconds = measures.elapsed_seconds(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))
    return select_typed_columns(
        trips, *_RULE_INPUT_COLUMNS, "fare_amt", "tip_amt"
    ).select(
        F.col(PICKUP_TIME).alias("pickup_datetime"),
        F.col(DROPOFF_TIME).alias("dropoff_datetime"),
        *PICKUP_POSITION,
        "trip_distance",
        measures.duration_minutes(duration_seconds).alias("duration_minutes"),
        measures.speed_mph(F.col("trip_distance"), duration_seconds).alias("speed_mph"),
        measures.tip_percentage(F.col("tip_amt"), F.col("fare_amt")).alias("tip_pct"),
    )


def _build_rule_conditions(
    rules: CleaningRules, period: Period | None
) -> dict[str, Column]:
    """Return the cleaning conditions by rule name. A NaN distance passes: the odometer failed, but the pickup is real."""
    pickup = F.col(PICKUP_TIME)
    dropoff = F.col(DROPOFF_TIME)
    conditions = {
        "distance": F.col("trip_distance") > rules.min_miles,
        "time_order": dropoff > pickup,
        "area": in_box(F.col("start_lon"), F.col("start_lat"), rules.area),
        "duration": measures.elapsed_seconds(pickup, dropoff)
        <= int(rules.max_duration.total_seconds()),
    }
    if period is not None:
        conditions["period"] = in_period(pickup, period)
    return conditions


def clean_trips(
    trips: DataFrame,
    period: Period | None = None,
    rules: CleaningRules = CLEANING_RULES,
) -> DataFrame:
    """Return one pickup event per trip that passes every rule. Records are not deduplicated."""
    return (
        select_typed_columns(trips, *_RULE_INPUT_COLUMNS)
        .filter(all_of(_build_rule_conditions(rules, period).values()))
        .select(F.col(PICKUP_TIME).alias("pickup_datetime"), *PICKUP_POSITION)
    )


def is_clean(rules: CleaningRules = CLEANING_RULES) -> Column:
    """Return a null-safe predicate for trips that pass every rule. Columns must already be typed."""
    return all_of(_build_rule_conditions(rules, None).values()).eqNullSafe(True)


def audit_cleaning(
    trips: DataFrame,
    period: Period | None = None,
    rules: CleaningRules = CLEANING_RULES,
) -> DataFrame:
    """Count, in one pass, the trips that fail each rule and those remaining after it and all preceding rules."""
    return cleaning_audit_spec(period, rules).report(trips)


def cleaning_audit_spec(
    period: Period | None = None, rules: CleaningRules = CLEANING_RULES
) -> AggregationSpec:
    pass_flags = {
        name: condition.eqNullSafe(True)
        for name, condition in _build_rule_conditions(rules, period).items()
    }
    return AggregationSpec(_RULE_INPUT_COLUMNS, pass_flags, finish=_build_audit_report)


def _build_audit_report(outcomes: DataFrame) -> DataFrame:
    """Build the audit report from the trip counts for each combination of rule outcomes."""

    def count_trips_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("trip_count"))), F.lit(0))

    rule_names = outcomes.drop("trip_count").columns
    totals = outcomes.agg(
        F.array(*(count_trips_where(~F.col(name)) for name in rule_names)).alias(
            "failed"
        ),
        F.array(
            *map(count_trips_where, accumulate(map(F.col, rule_names), operator.and_))
        ).alias("remaining"),
    )
    return totals.select(
        explode_rows(
            {
                "step": F.lit(index + 1),
                "rule_name": F.lit(name),
                "failed_count": F.col("failed")[index],
                "remaining_count": F.col("remaining")[index],
            }
            for index, name in enumerate(rule_names)
        )
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Filter to pickup events that have a timestamp and finite coordinates."""
    return select_typed_columns(events, *schemas.EVENT_SCHEMA.names).filter(
        is_complete_event()
    )


def is_complete_event() -> Column:
    """Return a null-safe predicate for rows with a pickup timestamp and finite coordinates."""
    has_finite_position = all_of(
        is_finite(F.col(name)) & F.col(name).isNotNull() for name in PICKUP_POSITION
    )
    return F.col("pickup_datetime").isNotNull() & has_finite_position


def split_forwarded(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into those the meter sent immediately and those flagged as store-and-forward."""
    schemas.require_columns(trips, ["store_and_forward"])
    is_forwarded = F.col("store_and_forward").try_cast("double").eqNullSafe(1.0)
    return trips.filter(~is_forwarded), trips.filter(is_forwarded)
