"""Readers and writers for the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripdemand import schemas
from tripdemand.operators.cleaning import filter_complete_events
from tripdemand.session import configure
from tripdemand.sources import files


def read_parquet(
    spark: SparkSession,
    pattern: str,
    description: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the Parquet files that match ``pattern``, inferring the schema if none is given."""
    reader = configure(spark).read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(files.require_path(spark, pattern, description))


def stream_parquet(
    spark: SparkSession,
    path: str,
    description: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly added files in a directory."""
    files.require_path(spark, path, description)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file in a glob that matches only it.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = configure(spark).readStream.schema(schema)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, refusing to overwrite anything but this package's own output."""
    with files.own_output(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Dynamically overwrite only the partitions present in ``df``, rebalancing to avoid small files."""
    writer = (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*columns).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the pickup events that have a timestamp and finite coordinates."""
    return filter_complete_events(read_parquet(spark, path, "pickup events"))


def write_events(events: DataFrame, path: str, file_count: int = 0) -> DataFrame:
    """Overwrite the events table with ``file_count`` evenly sized files (0 skips the shuffle) and read it back."""
    output_df = events.select(*schemas.EVENT_SCHEMA.names)
    return overwrite(
        output_df.repartition(file_count) if file_count else output_df, path
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the offset, arrival time, key and value of every message in an archived topic."""
    return read_parquet(spark, path, "messages", schemas.MESSAGE_SCHEMA).select(
        *schemas.MESSAGE_SCHEMA.names
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table, inferring its schema so that a missing column is detected instead of read as null."""
    return read_parquet(spark, path, "feature table")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a scoring stream's prediction log, including all revisions."""
    return read_parquet(spark, path, "stream output", schemas.PREDICTION_LOG_SCHEMA)
