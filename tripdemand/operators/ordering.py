"""Row numbering and ranking without sorting a whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.session import get_fixed_partition_count
from tripdemand.workspace import broadcast_if_small, materialize

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_PARTITION_SHIFT = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add global row numbers starting at 1 in the given order; tied rows get consecutive numbers.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the size of the
    preceding partitions. Ties are broken by input partition ID, so a skewed sort key spreads over several
    partitions, deterministically across task retries. The partition count is fixed because identical
    rows compress to almost nothing, so Spark would otherwise coalesce their partitions.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_fixed_partition_count(df.sparkSession), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_id"))
    ).withColumn("_range", F.shiftright("_id", _PARTITION_SHIFT))

    # One row per range partition, regardless of data volume.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_size").over(Window.orderBy("_range"))
    partition_offsets = partition_stats.select(
        "_range", (last_row_number - F.col("_last_id")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(partition_offsets), "_range").select(
        (F.col("_id") + F.col("_shift")).alias(output_column), *df.columns
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top rows with their ``position``, for a small ``limit``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def rank_by_count(
    counts: DataFrame, count_column: str, output_column: str
) -> DataFrame:
    """Rank groups by descending row count; ties share a rank.

    Only distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) distinct
    values (two million for two trillion rows), regardless of the number of groups.
    """
    counts = materialize(counts)
    groups_per_count = counts.groupBy(count_column).agg(F.count("*").alias("_groups"))
    cumulative_groups = F.sum("_groups").over(Window.orderBy(F.desc(count_column)))
    ranks = groups_per_count.select(
        count_column, (cumulative_groups - F.col("_groups") + 1).alias(output_column)
    )
    return counts.join(broadcast_if_small(ranks), count_column).select(
        *counts.columns, output_column
    )


def get_top_row_per_key(
    df: DataFrame, key_columns: Sequence[str], ranking_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``ranking_columns`` per key. Partial aggregation drops rows before the shuffle."""
    other_columns = [
        name for name in df.columns if name not in (*key_columns, *ranking_columns)
    ]
    top_rows = df.groupBy(*key_columns).agg(
        F.max(F.struct(*ranking_columns, *other_columns)).alias("_best")
    )
    return top_rows.select(*key_columns, "_best.*").select(*df.columns)
