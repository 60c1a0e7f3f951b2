"""Per-batch counts of invalid, late and accepted messages.

Spark's dropped-row metric is measured after partial aggregation, so it counts windows rather than
messages. This monitor applies the count queries' watermark rule to each message, which shows how
many are dropped under the configured allowed lateness.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripdemand.functions.times import floor_time
from tripdemand.operators.demand import window_end
from tripdemand.operators.messages import parse_messages
from tripdemand.schemas import LONG, TIMESTAMP, schema
from tripdemand.settings import ALLOWED_LATENESS, GRID, Grid
from tripdemand.streaming.consumer import Consumer, read_epochs

LATENESS_METRICS_SCHEMA = schema(
    watermark=TIMESTAMP,
    message_count=LONG,
    invalid_count=LONG,
    late_count=LONG,
    accepted_count=LONG,
)
_STORED_METRICS_SCHEMA = schema(LATENESS_METRICS_SCHEMA, newest_pickup=TIMESTAMP)


def compute_lateness_metrics(
    parsed_df: DataFrame,
    previous_max_pickup: Column,
    lateness: timedelta = ALLOWED_LATENESS,
    grid: Grid = GRID,
) -> DataFrame:
    """Return one metrics row for a batch, given the latest valid pickup time in earlier batches (null if none)."""
    is_valid = F.col("is_valid")
    watermark = previous_max_pickup - F.lit(lateness)
    is_closed = F.coalesce(window_end(grid) <= watermark, F.lit(False))
    return (
        parsed_df.withColumn(
            "window_start", floor_time(F.col("pickup_datetime"), grid.window)
        )
        .withColumn("closed", is_closed)
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(~is_valid).alias("invalid_count"),
            F.count_if(is_valid & F.col("closed")).alias("late_count"),
            F.count_if(is_valid & ~F.col("closed")).alias("accepted_count"),
            F.max(F.when(is_valid, F.col("pickup_datetime"))).alias("newest_pickup"),
        )
        .withColumns(
            {
                "watermark": watermark,
                "newest_pickup": F.greatest("newest_pickup", previous_max_pickup),
            }
        )
    )


def start_lateness_monitor(spark: SparkSession, consumer: Consumer) -> StreamingQuery:
    """Start a query that writes one metrics row per batch, carrying the latest pickup time forward."""

    def write_metrics(parsed_df: DataFrame, epoch: int) -> None:
        previous_max_pickup = F.lit(None).cast("timestamp")
        if epoch > 0:
            previous_df = parsed_df.sparkSession.read.schema(
                _STORED_METRICS_SCHEMA
            ).parquet(consumer.epoch_folder(epoch - 1))
            previous_max_pickup = previous_df.select("newest_pickup").scalar()
        consumer.write_epoch(
            compute_lateness_metrics(
                parsed_df, previous_max_pickup, consumer.lateness, consumer.grid
            ),
            epoch,
        )

    stream = parse_messages(consumer.messages(spark)).select(
        "is_valid", "pickup_datetime"
    )
    return consumer.for_each_batch(stream, write_metrics)


def read_lateness_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics written by :func:`start_lateness_monitor`."""
    return read_epochs(spark, output, LATENESS_METRICS_SCHEMA)
