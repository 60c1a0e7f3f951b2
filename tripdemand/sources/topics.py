"""Message topics backed by Kafka or by a directory of Parquet files that emulates it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.schemas import LONG, MESSAGE_SCHEMA, schema
from tripdemand.session import configure
from tripdemand.sources import files, segments
from tripdemand.sources.segments import SEGMENT_COLUMN
from tripdemand.sources.tables import read_messages, stream_parquet
from tripdemand.workspace import get_shared_folder

LATEST, EARLIEST = "latest", "earliest"
STARTING_OFFSETS = (LATEST, EARLIEST)


def validate_starting_offsets(starting_offsets: str) -> str:
    if starting_offsets not in STARTING_OFFSETS:
        raise ValueError(
            f"Starting offsets must be {' or '.join(STARTING_OFFSETS)}, not {starting_offsets!r}"
        )
    return starting_offsets


class Topic(Protocol):
    """A message log whose rows follow ``schemas.MESSAGE_SCHEMA``."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        """Return a stream of messages. ``starting_offsets`` is ignored once ``checkpoint`` has a saved position."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows with ``position``, ``slice``, ``msg_key`` and ``msg_value``, already sorted by position.

        Rows are written in parallel, but slices become visible to readers in ascending order.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as ``segment=<n>`` partitions, or a read-only archive of unpartitioned Parquet files."""

    path: str
    max_files_per_batch: int | None = None
    rows_per_file: int = 50_000

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        validate_starting_offsets(starting_offsets)
        stream = stream_parquet(
            spark,
            self.path,
            "topic",
            schema(MESSAGE_SCHEMA, segment=LONG),
            self.max_files_per_batch,
        )
        subscription = self._subscription(spark, checkpoint, starting_offsets)
        if first_segment := subscription.get("first_segment"):
            stream = stream.filter(
                F.col(SEGMENT_COLUMN).isNull()
                | (F.col(SEGMENT_COLUMN) >= first_segment)
            )
        if excluded_files := subscription.get("earlier_files"):
            file_name = F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            )
            stream = stream.filter(~file_name.isin(excluded_files))
        return stream.select(*MESSAGE_SCHEMA.names)

    def _subscription(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str
    ) -> dict[str, Any]:
        """Return the consumer's starting position, saved on the first run so that restarts miss no messages."""
        subscription_path = f"{checkpoint}/subscription.json"
        if not files.exists(spark, subscription_path):
            files.write_json(
                spark,
                subscription_path,
                self._present_end(spark) if starting_offsets == LATEST else {},
            )
        return files.read_json(spark, subscription_path)

    def _present_end(self, spark: SparkSession) -> dict[str, Any]:
        entries = files.names(
            spark, self.path if files.is_file(spark, self.path) else f"{self.path}/*"
        )
        unpartitioned_files = [
            name for name in entries if not name.startswith((f"{SEGMENT_COLUMN}=", "_"))
        ]
        return {
            "first_segment": segments.get_next_segment_id(spark, self.path),
            "earlier_files": unpartitioned_files,
        }

    def publish(self, messages: DataFrame) -> None:
        offset = F.col("position") + self._last_offset(messages.sparkSession)
        records = messages.withColumns(
            {"msg_offset": offset, "arrived_at": F.current_timestamp()}
        )
        segments.append_in_order(
            records.select("slice", *MESSAGE_SCHEMA.names),
            "slice",
            self.path,
            self.rows_per_file,
        )

    def append(self, messages: DataFrame) -> None:
        """Append fully populated messages, such as archived ones, as a single segment."""
        segments.append_segment(
            messages.select(*MESSAGE_SCHEMA.names),
            self.path,
            segments.compute_rows_per_file(messages),
        )

    def deliver(self, messages: DataFrame, key: Column) -> Iterator[int]:
        """Append fully populated messages grouped by ascending ``key``, yielding each key after its append."""
        keyed_df = messages.select(*MESSAGE_SCHEMA.names, key.alias(SEGMENT_COLUMN))
        return segments.append_segments(keyed_df, F.col(SEGMENT_COLUMN), self.path)

    def _last_offset(self, spark: SparkSession) -> int:
        """Return the maximum offset in the latest non-empty segment, or 0 if the topic is empty."""
        for segment in reversed(
            files.list_partition_values(spark, self.path, SEGMENT_COLUMN)
        ):
            (offset,) = (
                read_messages(spark, f"{self.path}/{SEGMENT_COLUMN}={segment}")
                .agg(F.max("msg_offset"))
                .first()
            )
            if offset is not None:
                return offset
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to that connector."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": validate_starting_offsets(starting_offsets),
            # A hot key skews a single Kafka partition; this splits the read across multiple tasks.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.linger.ms": "20",
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        records = (
            configure(spark)
            .readStream.format("kafka")
            .options(**self.reader_options(starting_offsets))
            .load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame) -> None:
        """Send slices sequentially. Spark's Kafka writer is at-least-once, so task retries may produce duplicates."""
        spark = messages.sparkSession
        for _, staged_path in segments.stage_segments(
            messages, F.col("slice"), get_shared_folder(spark)
        ):
            self.send(spark.read.schema(messages.schema).parquet(staged_path))

    def send(self, messages: DataFrame) -> None:
        """Write keys and values in parallel, with no ordering guarantee."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).mode("append").save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema. Kafka offsets are per partition."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encode message keys and values as UTF-8 bytes."""
    return messages.select(
        F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary")
    ).toDF("key", "value")
