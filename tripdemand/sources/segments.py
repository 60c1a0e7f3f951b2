"""Atomic, ordered appends of segments to a streaming source directory.

Each segment is written to a hidden staging directory and committed with a single rename, so the
filesystem must support atomic renames, as it must for streaming checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdemand.sources import files
from tripdemand.workspace import broadcast_if_small

SEGMENT_COLUMN = "segment"

_FILES_PER_CORE = 16
_MIN_ROWS_PER_FILE = 20_000


def get_next_segment_id(spark: SparkSession, path: str) -> int:
    """Return the ID of the next segment under ``path``. IDs start at 1."""
    return max(files.list_partition_values(spark, path, SEGMENT_COLUMN), default=0) + 1


def compute_rows_per_file(df: DataFrame) -> int:
    """Compute a per-file row limit that lets all cores read a segment in parallel, even if one task wrote it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(_MIN_ROWS_PER_FILE, df.count() // (_FILES_PER_CORE * cores))


def stage_segments(
    df: DataFrame, key: Column, parent: str
) -> Iterator[tuple[int, str]]:
    """Stage ``df`` in one parallel write partitioned by an integer key, then yield each key and path, ascending."""
    spark = df.sparkSession
    with files.staging_folder(spark, parent) as staging_dir:
        writer = df.withColumn(SEGMENT_COLUMN, key).write.option(
            "maxRecordsPerFile", compute_rows_per_file(df)
        )
        writer.mode("append").partitionBy(SEGMENT_COLUMN).parquet(staging_dir)
        for partition_value in files.list_partition_values(
            spark, staging_dir, SEGMENT_COLUMN
        ):
            yield partition_value, f"{staging_dir}/{SEGMENT_COLUMN}={partition_value}"


def append_segments(df: DataFrame, key: Column, path: str) -> Iterator[int]:
    """Append ``df`` to ``path`` as one segment per key, yielding each key once its segment is committed."""
    for partition_value, staged_path in stage_segments(df, key, path):
        _commit_segment(df.sparkSession, staged_path, path)
        yield partition_value


def append_segment(df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Atomically append ``df`` to ``path`` as a single segment."""
    with files.staging_folder(df.sparkSession, path) as staging_dir:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir}/rows"
        )
        _commit_segment(df.sparkSession, f"{staging_dir}/rows", path)


def append_in_order(
    df: DataFrame, slice_column: str, path: str, rows_per_file: int
) -> None:
    """Append ``df`` so that a stream never reads a slice before a lower one, regardless of ``maxFilesPerTrigger``.

    The file source orders files by modification time, so segments are written sequentially. A slice with at least
    ``rows_per_file`` rows gets its own segment, written in parallel. Runs of smaller slices are coalesced to one file.
    """
    spark, row_count = df.sparkSession, F.col("count")
    row_offset = F.sum(row_count).over(Window.orderBy(slice_column)) - row_count
    # The ID is even for a run of small slices and odd for the large slice that ends the run.
    segment_id_expr = 2 * F.floor(row_offset / rows_per_file) + (
        row_count >= rows_per_file
    ).cast("int")
    segment_lookup = (
        df.groupBy(slice_column)
        .count()
        .select(slice_column, segment_id_expr.alias(SEGMENT_COLUMN))
    )
    assigned_df = df.join(broadcast_if_small(segment_lookup), slice_column).drop(
        slice_column
    )
    for segment_id, staged_path in stage_segments(
        assigned_df, F.col(SEGMENT_COLUMN), path
    ):
        segment_df = spark.read.schema(assigned_df.drop(SEGMENT_COLUMN).schema).parquet(
            staged_path
        )
        append_segment(segment_df if segment_id % 2 else segment_df.coalesce(1), path)


def _commit_segment(spark: SparkSession, staged_path: str, path: str) -> None:
    """Commit a staged segment to ``path`` with an atomic rename."""
    if files.is_object_store(spark, path):
        raise ValueError(
            f"{path} cannot rename a folder atomically; use Kafka, HDFS or a shared disk"
        )
    if files.exists(spark, f"{path}/*.parquet"):
        raise FileExistsError(
            f"{path} holds files outside any segment, which readers would overlook beside one"
        )
    files.move(
        spark,
        staged_path,
        f"{path}/{SEGMENT_COLUMN}={get_next_segment_id(spark, path)}",
    )
