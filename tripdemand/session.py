"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Windows and calendar features are defined in UTC. Microsecond timestamps, unlike the legacy
# INT96 encoding, have Parquet statistics, so predicate pushdown on timestamps can skip row groups.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MAX_CONCURRENT_JOBS = 8

_SETTINGS_LOCK = threading.RLock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings required for correct results. Called by every reader in this package."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_session(app_name: str) -> SparkSession:
    """Create a configured session with the Spark UI disabled.

    The master, memory and checkpoint directory are set through ``spark-submit``.
    """
    return configure(
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that Spark cannot, or must not, coalesce afterwards.

    Use ``spark.sql.shuffle.partitions`` if it is set explicitly. Its default is far too high for one machine
    and too low for a large cluster.
    """
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured_partitions is not None:
        return int(configured_partitions)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def cache_capacity(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the active executors, in bytes.

    Spark also lists the driver, which caches nothing on a cluster. Its entry is not labelled,
    so the largest one is excluded, except in local mode.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    return sum(storage_bytes if is_local(spark) else storage_bytes[:-1])


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` and restore the previous values on exit, holding a lock for the whole block."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``parallelism`` threads and return the results in input order.

    Each call inherits the caller's job group and scheduler pool, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
