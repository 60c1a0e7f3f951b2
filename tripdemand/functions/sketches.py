"""Approximate quantiles and distinct counts using two-stage aggregation.

A global aggregation sends every task's sketches to a single final task, which becomes the
bottleneck once a scan has hundreds of thousands of tasks. Pre-aggregate by :func:`task_group`, then
merge the per-group sketches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TASKS_PER_GROUP = 256

# At this sketch size, quantiles are exact for up to 8,000 values. Beyond that, the normalized rank
# error is below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_000


def task_group() -> Column:
    """Return a grouping key shared by the rows of ``TASKS_PER_GROUP`` consecutive partitions."""
    return F.floor(F.spark_partition_id() / TASKS_PER_GROUP).alias("task_group")


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values of a double column into a KLL sketch."""
    return F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)


def merge_quantile_sketches(sketch: Column | str, shares: Iterable[float]) -> Column:
    """Merge KLL sketches and return an array of quantiles at the probabilities in ``shares``, or null if empty."""
    merged = F.kll_merge_agg_double(sketch, QUANTILE_SKETCH_SIZE)
    return F.when(
        F.kll_sketch_get_n_double(merged) > 0,
        F.kll_sketch_get_quantile_double(merged, F.lit(list(shares))),
    )


def hash_or_null(value: Column) -> Column:
    """Return a 64-bit hash of the value for use in a distinct count sketch, preserving nulls."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge ``hll_sketch_agg`` sketches and estimate the distinct count, with about 2% relative error."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
