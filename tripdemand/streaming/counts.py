"""Streaming queries that decode messages and count pickups per cell and window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripdemand.functions.times import format_interval
from tripdemand.operators.demand import demand_keys
from tripdemand.operators.messages import decode_events
from tripdemand.schemas import (
    CELL_COUNT_SCHEMA,
    CELL_WINDOW,
    EVENT_SCHEMA,
    LONG,
    schema,
)
from tripdemand.settings import ALLOWED_LATENESS, GRID, Grid
from tripdemand.sources.tables import read_parquet
from tripdemand.streaming.consumer import Consumer, read_epochs


def running_counts(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS, grid: Grid = GRID
) -> DataFrame:
    """Aggregate an event stream into ``trip_count`` per cell and window.

    A window closes once the watermark (the latest pickup time in earlier batches minus ``lateness``)
    reaches its end. Its state is then evicted and further events for it are dropped. Partial aggregation
    before the shuffle means the state store receives one row per task, even for the busiest cell.
    """
    # Spark's watermark starts at the Unix epoch, so pre-1970 events would be dropped even in the first batch.
    event_time = F.greatest("pickup_datetime", F.timestamp_seconds(F.lit(0)))
    return (
        events.select(event_time.alias("clock"), *demand_keys(grid))
        .withWatermark("clock", format_interval(lateness))
        .groupBy(F.window("clock", format_interval(grid.window)), *CELL_WINDOW)
        .agg(F.count("*").alias("trip_count"))
        .drop("window")
    )


def topic_counts(spark: SparkSession, consumer: Consumer) -> DataFrame:
    """Apply :func:`running_counts` to the valid messages in the consumer's topic."""
    return running_counts(
        decode_events(consumer.messages(spark)), consumer.lateness, consumer.grid
    )


def start_decoding(spark: SparkSession, consumer: Consumer) -> StreamingQuery:
    """Start a query that writes every valid message as a typed pickup event, regardless of lateness."""
    return consumer.append_rows(decode_events(consumer.messages(spark)))


def read_decoded_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events written by :func:`start_decoding`."""
    return read_parquet(
        spark, output, "decoded events", schema(schema(msg_offset=LONG), EVENT_SCHEMA)
    )


def start_count_updates(spark: SparkSession, consumer: Consumer) -> StreamingQuery:
    """Start a query that writes a window's running count whenever a batch updates it."""
    return consumer.for_each_batch(topic_counts(spark, consumer), consumer.write_epoch)


def read_count_updates(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written by :func:`start_count_updates`, including their ``epoch_id``."""
    return read_epochs(spark, output, CELL_COUNT_SCHEMA)


def start_closed_windows(spark: SparkSession, consumer: Consumer) -> StreamingQuery:
    """Start a query that writes each window's final count once, when the window closes."""
    return consumer.append_rows(topic_counts(spark, consumer), run_when_idle=True)


def read_closed_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the final counts written by :func:`start_closed_windows`."""
    return read_parquet(spark, output, "closed windows", CELL_COUNT_SCHEMA)
