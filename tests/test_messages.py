"""Tests for preparing, encoding and decoding events, and publishing them to a topic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import collect_tuples
from tests.samples import (
    EVENTS_SCHEMA,
    LAT,
    LON,
    MESSAGES_SCHEMA,
    TRIPS_SCHEMA,
    make_timestamp,
    event,
    make_payload,
)
from tripdemand.operators import messages
from tripdemand.operators.demand import count_demand
from tripdemand.settings import utc
from tripdemand.sources import files, topics
from tripdemand.sources.tables import read_events, read_messages
from tripdemand.streaming import counts


def decode_payloads(spark, payloads):
    return collect_tuples(
        messages.decode_events(
            samples.table(spark, MESSAGES_SCHEMA, samples.messages(payloads))
        ).drop("msg_offset")
    )


def test_decode_ignores_field_order_whitespace_and_extra_fields(spark):
    payloads = [
        make_payload(make_timestamp("01:00")),
        make_payload(" 2009-01-27T01:00:00 "),
        make_payload(
            make_timestamp("01:00"),
            meter={"start_lon": 1},
            trace='a "quoted" word ' * 2_000,
        ),
        f' {{ "start_lat" : {LAT},\t"start_lon":-7.3985e1,\n"pickup_datetime":"{make_timestamp("01:00")}" }} ',
    ]
    assert decode_payloads(spark, payloads) == [
        (make_timestamp("01:00"), LON, LAT)
    ] * len(payloads)


def test_decode_accepts_any_finite_coordinates(spark):
    assert decode_payloads(spark, [make_payload(make_timestamp("01:00"), 0, 500)]) == [
        (make_timestamp("01:00"), 0.0, 500.0)
    ]


def test_decode_skips_invalid_payloads(spark):
    assert decode_payloads(spark, samples.INVALID_PAYLOADS) == []


def test_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(5)
    points = [
        (rng.uniform(-180, 180), rng.uniform(-1, 1) * 10.0**exponent)
        for exponent in range(-40, 40)
    ]
    events_df = samples.table(
        spark,
        EVENTS_SCHEMA,
        (event(make_timestamp("23:59:59"), *point) for point in points),
    )
    encoded_df = messages.encode_events(events_df).withColumn("msg_offset", F.lit(0))
    assert collect_tuples(
        messages.decode_events(encoded_df).drop("msg_offset")
    ) == collect_tuples(events_df)
    assert json.loads(encoded_df.first().msg_value) == json.loads(
        make_payload(make_timestamp("23:59:59"), *points[0])
    )


def test_message_keys_have_one_or_two_decimals_and_no_exponent(spark):
    events_df = samples.table(
        spark,
        EVENTS_SCHEMA,
        [event(None, -73.996, 40.7), event(None, -0.001, 12345678.126)],
    )
    assert [key for key, _ in collect_tuples(messages.encode_events(events_df))] == [
        "-74.0:40.7",
        "0.0:12345678.13",
    ]


@pytest.mark.parametrize("limit", [1, 3, 4, 99, 0])
def test_earliest_events_limit_is_exact_with_duplicates(spark, many_partitions, limit):
    sorted_events = [
        event(make_timestamp("00:00"), -74.0),
        *[event(make_timestamp("00:00"))] * 3,
        event(make_timestamp("00:14:59")),
        event(make_timestamp("00:15"), -75.0),
    ]
    earliest_df = messages.get_earliest_events(
        samples.table(spark, EVENTS_SCHEMA, reversed(sorted_events)), limit
    )
    expected = [
        (position, *row.values()) for position, row in enumerate(sorted_events, start=1)
    ]
    assert sorted(collect_tuples(earliest_df)) == expected[: limit or None]


def test_publish_rejects_filesystem_without_atomic_rename(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_OBJECT_STORE_SCHEMES", ("file",))
    with pytest.raises(ValueError, match="atomically"):
        topics.FolderTopic(str(tmp_path)).append(
            samples.table(spark, MESSAGES_SCHEMA, [])
        )


def test_messages_round_trip_through_utf8_kafka_records(spark):
    records_df = topics.to_kafka_records(
        samples.columns(spark, msg_key=["-74.0:40.7"], msg_value=["señal"])
    )
    assert collect_tuples(records_df) == [(b"-74.0:40.7", "señal".encode())]
    received_df = records_df.withColumns(
        {"offset": F.lit(7), "timestamp": F.lit(utc("2009-01-27"))}
    )
    assert collect_tuples(topics.from_kafka_records(received_df)) == [
        (7, make_timestamp("00:00"), "-74.0:40.7", "señal")
    ]


def test_kafka_options_include_topic_and_can_be_overridden():
    topic = topics.KafkaTopic("broker:9092", "trips", {"kafka.linger.ms": "5"})
    assert (
        topic.reader_options("earliest").items()
        >= {"subscribe": "trips", "startingOffsets": "earliest"}.items()
    )
    assert (
        topic.writer_options().items()
        >= {"topic": "trips", "kafka.linger.ms": "5"}.items()
    )
    with pytest.raises(ValueError, match="latest or earliest"):
        topic.reader_options("yesterday")
