"""Upsert the prediction log into a table holding the current prediction per zone and window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripdemand.functions.accuracy import prediction_errors
from tripdemand.operators.ordering import get_top_row_per_key
from tripdemand.operators.predictions import REVISION_ORDER
from tripdemand.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PREDICTION_LOG_SCHEMA,
    TIMESTAMP,
    ZONE_WINDOW,
    schema,
)
from tripdemand.sources import files
from tripdemand.sources.tables import read_parquet, replace_partitions, stream_parquet
from tripdemand.streaming.consumer import start_query

_TABLE_SCHEMA = schema(
    window_start=TIMESTAMP,
    zone_lon=DOUBLE,
    zone_lat=DOUBLE,
    epoch_id=LONG,
    **dict.fromkeys(("trip_count", "prediction", "error", "abs_error"), DOUBLE),
    window_date=DATE,
    window_hour=INT,
)

PARTITION_COLUMNS = ("window_date", "window_hour")


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`start_upsert`, partitioned by ``window_date`` and ``window_hour``."""
    return read_parquet(spark, path, "prediction table", _TABLE_SCHEMA)


def _partition_expressions() -> dict[str, Column]:
    return {
        "window_date": F.to_date("window_start"),
        "window_hour": F.hour("window_start"),
    }


def _partition_path() -> Column:
    """Build a row's partition path relative to the table root."""
    path_parts = (
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in _partition_expressions().items()
    )
    return F.concat_ws("/", *path_parts)


def _collect_partition_paths(df: DataFrame) -> list[str]:
    """Collect the distinct partition paths to the driver: one per hour, regardless of row count."""
    return [path for (path,) in df.select(_partition_path()).distinct().collect()]


def _merge_changed_partitions(revisions: DataFrame, table_path: str) -> DataFrame:
    """Return all merged rows of the partitions that ``revisions`` change. Those without revisions are never listed."""
    spark = revisions.sparkSession
    columns = (*ZONE_WINDOW, *REVISION_ORDER)
    candidates_df = revisions.select(*columns, F.lit(False).alias("is_stored"))
    affected_paths = [
        f"{table_path}/{partition_path}"
        for partition_path in _collect_partition_paths(revisions)
    ]
    if existing_paths := [path for path in affected_paths if files.exists(spark, path)]:
        existing_df = (
            spark.read.schema(_TABLE_SCHEMA)
            .option("basePath", table_path)
            .parquet(*existing_paths)
        )
        candidates_df = candidates_df.union(existing_df.select(*columns, F.lit(True)))

    merged_df = get_top_row_per_key(
        candidates_df, ZONE_WINDOW, (*REVISION_ORDER, "is_stored")
    )
    changed_df = merged_df.filter(
        _partition_path().isin(
            _collect_partition_paths(merged_df.filter(~F.col("is_stored")))
        )
    )
    return changed_df.select(*columns).withColumns(
        {**prediction_errors(), **_partition_expressions()}
    )


def upsert_batch(
    revisions: DataFrame, batch_id: int, table_path: str, staging_path: str
) -> None:
    """Upsert revisions, keeping the top-ranked one per key so the merge is idempotent and order-independent.

    Merged partitions are written to ``staging_path`` before they replace the existing ones. If the
    application crashes during the overwrite, the retry reuses the staged partitions, so no data is lost.
    """
    spark = revisions.sparkSession
    marker_path = f"{staging_path}/_saved-{batch_id}"
    if not files.exists(spark, marker_path):
        _merge_changed_partitions(revisions, table_path).write.mode(
            "overwrite"
        ).parquet(staging_path)
        files.make_folder(spark, marker_path)
    replace_partitions(
        spark.read.schema(_TABLE_SCHEMA).parquet(staging_path),
        table_path,
        *PARTITION_COLUMNS,
    )


def start_upsert(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    checkpoint: str,
    trigger: timedelta | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that streams the prediction log and upserts each batch into the table at ``table_path``."""
    files.make_folder(spark, table_path)
    revisions = stream_parquet(
        spark, log_path, "stream output", PREDICTION_LOG_SCHEMA, max_files_per_batch
    )
    writer = revisions.select(*ZONE_WINDOW, *REVISION_ORDER).writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_batch(
            batch_df, batch_id, table_path, f"{checkpoint}/pending"
        )
    )
    return start_query(spark, writer, checkpoint, trigger)
