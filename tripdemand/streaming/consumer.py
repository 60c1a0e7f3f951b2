"""Shared source, sink and lifecycle helpers for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripdemand.functions.times import format_interval
from tripdemand.schemas import CELL_WINDOW, LONG, schema
from tripdemand.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    temporary_settings,
)
from tripdemand.settings import ALLOWED_LATENESS, GRID, TRIGGER_INTERVAL, Grid
from tripdemand.sources import files
from tripdemand.sources.tables import read_parquet
from tripdemand.sources.topics import LATEST, Topic, validate_starting_offsets

EPOCH_COLUMN = "epoch_id"

# foreachBatch callback that takes a micro-batch and its ID. A failed batch is retried with the same ID.
BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.1

# Processing a backlog in one batch holds state for all its cells and windows at once, so use off-heap
# RocksDB state with changelog checkpointing. Values set on the session override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: timedelta | None,
    run_when_idle: bool = False,
) -> StreamingQuery:
    """Start a checkpointed query. If ``trigger`` is None, process all available data and then stop.

    ``run_when_idle`` enables no-data micro-batches, for queries that emit rows when the watermark advances.
    """
    settings = {
        # To support chained stateful operators, Spark filters late events with the previous batch's watermark.
        # These queries have at most one, so disable that to make the rule independent of batch timing.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(run_when_idle).lower(),
        SHUFFLE_PARTITIONS: str(get_fixed_partition_count(spark)),
        **{
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_DEFAULTS.items()
        },
    }
    trigger_options = (
        {"availableNow": True}
        if trigger is None
        else {"processingTime": format_interval(trigger)}
    )
    with temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def wait_until(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Block until the query terminates or ``is_done()`` returns True. Query failures are propagated."""
    while not query.awaitTermination(_POLL_SECONDS):
        if is_done():
            return


def run_until(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Call :func:`wait_until`, then stop the query, even on failure."""
    try:
        wait_until(query, is_done)
    finally:
        query.stop()


def has_committed(query: StreamingQuery, epoch: int) -> bool:
    """Return whether the query has committed the batch with ID ``epoch``."""
    return any(
        progress.batchId >= epoch and "addBatch" in progress.durationMs
        for progress in query.recentProgress
    )


@dataclass(frozen=True)
class Consumer:
    """A topic consumer with its own output and checkpoint directories."""

    topic: Topic
    output: str
    checkpoint: str
    starting_offsets: str = LATEST
    trigger: timedelta | None = TRIGGER_INTERVAL
    lateness: timedelta = ALLOWED_LATENESS
    grid: Grid = GRID

    def __post_init__(self) -> None:
        validate_starting_offsets(self.starting_offsets)

    def messages(self, spark: SparkSession) -> DataFrame:
        return self.topic.subscribe(spark, self.checkpoint, self.starting_offsets)

    def append_rows(
        self, stream: DataFrame, run_when_idle: bool = False
    ) -> StreamingQuery:
        """Write an append-only stream to the output directory with exactly-once semantics."""
        spark = stream.sparkSession
        writer = stream.writeStream.format("parquet").option(
            "path", files.make_folder(spark, self.output)
        )
        return start_query(spark, writer, self.checkpoint, self.trigger, run_when_idle)

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, closed_only: bool = False
    ) -> StreamingQuery:
        """Call ``handler`` with each batch's new or updated rows, or its newly closed windows if ``closed_only``."""
        spark = stream.sparkSession
        is_resuming = files.exists(spark, f"{self.checkpoint}/offsets/[0-9]*")
        if not is_resuming and files.exists(spark, self.epoch_folder("*")):
            raise FileExistsError(
                f"{self.output} holds batches that {self.checkpoint} does not know. Batch numbers would start "
                "again and replace them, so resume from their checkpoint or choose another output folder."
            )
        files.make_folder(spark, self.output)
        writer = stream.writeStream.outputMode(
            "append" if closed_only else "update"
        ).foreachBatch(handler)
        return start_query(
            spark, writer, self.checkpoint, self.trigger, run_when_idle=closed_only
        )

    def epoch_folder(self, epoch: int | str) -> str:
        return f"{self.output}/{EPOCH_COLUMN}={epoch}"

    def write_epoch(self, batch_df: DataFrame, epoch: int) -> None:
        """Write a batch to its own partition, overwriting it so that retries are idempotent."""
        batch_df.write.mode("overwrite").parquet(self.epoch_folder(epoch))


def read_epochs(
    spark: SparkSession, output: str, batch_schema: StructType
) -> DataFrame:
    """Read all batches written by :meth:`Consumer.write_epoch`, including their ``epoch_id``."""
    return read_parquet(
        spark, output, "stream output", schema(batch_schema, epoch_id=LONG)
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest row per cell and window from :func:`read_epochs`. Keys are unique per batch, so none tie."""
    columns = revisions.drop(EPOCH_COLUMN).columns
    latest_values = (
        F.max_by(name, EPOCH_COLUMN).alias(name)
        for name in columns
        if name not in CELL_WINDOW
    )
    return revisions.groupBy(*CELL_WINDOW).agg(*latest_values).select(*columns)
