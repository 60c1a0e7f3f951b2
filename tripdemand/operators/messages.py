"""Encode pickup events as keyed JSON messages and decode them. Both work on batch and streaming DataFrames."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tripdemand import schemas
from tripdemand.functions.columns import with_pushdown_barrier
from tripdemand.functions.numbers import round_half_up
from tripdemand.functions.times import TIME_FORMAT, floor_time, parse_time
from tripdemand.operators.cleaning import is_complete_event
from tripdemand.operators.ordering import add_row_numbers
from tripdemand.operators.raw_columns import PICKUP_POSITION
from tripdemand.settings import REPLAY_LIMIT

_ENVELOPE_SCHEMA = schemas.schema(
    payload=schemas.PAYLOAD_SCHEMA, complete=BooleanType()
)

# Casting a double to string uses scientific notation at or above this magnitude.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7

# Time bucket size used to find the cutoff of a limited replay before sorting any events.
_CUTOFF_STEP = timedelta(minutes=15)


def get_earliest_events(events: DataFrame, limit: int = REPLAY_LIMIT) -> DataFrame:
    """Return the first ``limit`` events by time, longitude and latitude, with their ``position``; 0 keeps all."""
    if limit <= 0:
        return add_row_numbers(events, schemas.EVENT_SCHEMA.names, "position")
    numbered = add_row_numbers(
        _filter_events_to_cutoff(events, limit), schemas.EVENT_SCHEMA.names, "position"
    )
    return numbered.filter(F.col("position") <= limit)


def _filter_events_to_cutoff(events: DataFrame, limit: int) -> DataFrame:
    """Keep events up to the end of the 15-minute bucket in which the cumulative count reaches ``limit``.

    Finding the cutoff reads one column and aggregates to one row per bucket. The cutoff is then pushed
    down to the scan as a literal, so most of a long history is neither sorted nor read again.
    """
    bucket_counts = events.groupBy(
        floor_time(F.col("pickup_datetime"), _CUTOFF_STEP).alias("step")
    ).count()
    cutoff_candidates = bucket_counts.withColumn(
        "through", F.sum("count").over(Window.orderBy("step"))
    ).filter(F.col("through") >= limit)
    last_bucket_start = cutoff_candidates.agg(F.unix_seconds(F.min("step"))).first()[0]
    if last_bucket_start is None:
        return events
    return events.filter(
        F.col("pickup_datetime")
        < F.timestamp_seconds(F.lit(last_bucket_start)) + F.lit(_CUTOFF_STEP)
    )


def message_key(lon: Column, lat: Column) -> Column:
    """Build the ``lon:lat`` routing key to two decimals without padding, e.g. ``-74.0:40.75``. It is not a zone ID."""

    def format_coordinate(degrees: Column) -> Column:
        rounded = round_half_up(degrees, 2)
        fixed_point = F.call_function("format_number", rounded, F.lit("0.0#"))
        return F.when(
            F.abs(rounded) < _SCIENTIFIC_NOTATION_THRESHOLD, rounded.cast("string")
        ).otherwise(fixed_point)

    return F.concat(format_coordinate(lon), F.lit(":"), format_coordinate(lat))


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the three event columns with ``msg_key`` and a JSON ``msg_value``."""
    payload = F.struct(
        F.date_format("pickup_datetime", TIME_FORMAT).alias("pickup_datetime"),
        *PICKUP_POSITION,
    )
    message_columns = {
        "msg_key": message_key(*map(F.col, PICKUP_POSITION)),
        "msg_value": F.to_json(payload),
    }
    return events.withColumns(message_columns).drop(*schemas.EVENT_SCHEMA.names)


def with_payload(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into a ``payload`` struct, which is null unless the value is exactly one JSON object.

    ``from_json`` ignores trailing text and may return partial results for malformed JSON, so the value is
    parsed inside an envelope whose final sentinel field is read only if the value terminates correctly.
    A value could inject fields into the envelope or close it early, so it must also parse as an array's only element.
    """
    envelope_json = F.concat(
        F.lit('{"payload":'), F.col("msg_value"), F.lit(',"complete":true}')
    )
    envelope = F.from_json(
        envelope_json, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"}
    )
    element_count = F.json_array_length(
        F.concat(F.lit("["), F.col("msg_value"), F.lit("]"))
    )
    parsed = messages.select(
        "*", with_pushdown_barrier(envelope=envelope, elements=element_count)
    )
    payload = F.when(
        F.col("envelope.complete") & (F.col("elements") == 1), F.col("envelope.payload")
    )
    return parsed.select(*messages.columns, payload.alias("payload"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the three event columns (null where unparseable) and an ``is_valid`` flag to every message."""
    event_fields = with_pushdown_barrier(
        pickup_datetime=parse_time(F.col("payload.pickup_datetime")),
        start_lon=F.col("payload.start_lon"),
        start_lat=F.col("payload.start_lat"),
    )
    return (
        with_payload(messages)
        .select(*messages.columns, event_fields)
        .withColumn("is_valid", is_complete_event())
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode valid messages into pickup events with their ``msg_offset``. Coordinates and dates are not range-checked."""
    return (
        parse_messages(messages)
        .filter("is_valid")
        .select("msg_offset", *schemas.EVENT_SCHEMA.names)
    )
