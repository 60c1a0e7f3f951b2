"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripdemand.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets one until Python exits."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripdemand-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage and fixing the partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    materialized_df = materialize(narrow_df)
    return (
        materialized_df.hint("broadcast")
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
