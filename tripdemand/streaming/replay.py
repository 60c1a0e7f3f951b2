"""Replay an archived topic through a streaming query to reproduce or simulate a past run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripdemand.settings import TRIGGER_INTERVAL
from tripdemand.sources import files
from tripdemand.sources.topics import EARLIEST, LATEST, FolderTopic
from tripdemand.streaming.consumer import (
    EPOCH_COLUMN,
    Consumer,
    has_committed,
    wait_until,
)

StreamStarter = Callable[[SparkSession, Consumer], StreamingQuery]


def create_backlog_consumer(
    topic: FolderTopic, work_dir: str, starting_offsets: str = EARLIEST
) -> Consumer:
    """Create a consumer under ``work_dir`` that processes all available messages in one batch and then stops."""
    return Consumer(
        topic,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        starting_offsets,
        trigger=None,
    )


def create_topic(spark: SparkSession, work_dir: str) -> FolderTopic:
    """Create an empty topic under ``work_dir``."""
    return FolderTopic(files.make_folder(spark, f"{work_dir}/topic"))


def consume_backlog(
    spark: SparkSession, topic: FolderTopic, work_dir: str, start_stream: StreamStarter
) -> Consumer:
    """Process all available messages in one batch. Reusing ``work_dir`` resumes from its checkpoint."""
    consumer = create_backlog_consumer(topic, work_dir)
    start_stream(spark, consumer).awaitTermination()
    return consumer


def replay_deliveries(
    messages: DataFrame, key: Column, work_dir: str, start_stream: StreamStarter
) -> tuple[Consumer, list[int]]:
    """Replay archived messages through a running query in ascending ``key`` order, one batch per key.

    Returns the consumer and the keys in batch order.
    """
    spark = messages.sparkSession
    topic = create_topic(spark, work_dir)
    consumer = replace(create_backlog_consumer(topic, work_dir), trigger=timedelta(0))
    delivered_keys = []
    query = start_stream(spark, consumer)
    try:
        for group_key in topic.deliver(messages, key):
            query.processAllAvailable()
            delivered_keys.append(group_key)
    finally:
        query.stop()
    return consumer, delivered_keys


def replay_live(
    messages: DataFrame,
    key: Column,
    work_dir: str,
    start_stream: StreamStarter,
    trigger: timedelta = TRIGGER_INTERVAL,
) -> Consumer:
    """Replay messages grouped by ``key`` on a processing-time trigger, from an empty topic's latest offset.

    Each group is sent after the previous one is committed. The query stops once all groups are committed.
    """
    spark = messages.sparkSession
    topic = create_topic(spark, work_dir)
    consumer = replace(
        create_backlog_consumer(topic, work_dir, LATEST), trigger=trigger
    )
    query = start_stream(spark, consumer)
    try:
        for epoch, _ in enumerate(topic.deliver(messages, key)):
            wait_until(query, partial(has_committed, query, epoch))
    finally:
        query.stop()
    return consumer


def replay_days(
    messages: DataFrame, work_dir: str, start_stream: StreamStarter
) -> tuple[Consumer, Column]:
    """Replay messages one arrival date at a time.

    Returns the consumer and a column mapping ``epoch_id`` to ``delivery_date``, assuming one batch per delivery.
    """
    consumer, unix_days = replay_deliveries(
        messages, F.unix_date(F.to_date("arrived_at")), work_dir, start_stream
    )
    unix_day = F.get(
        F.lit(unix_days).cast("array<int>"), F.col(EPOCH_COLUMN).cast("int")
    )
    return consumer, F.date_from_unix_date(unix_day).alias("delivery_date")
