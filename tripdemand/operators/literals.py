"""Helpers for creating small literal tables and filling in missing report keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripdemand.functions.columns import explode_rows


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a lookup or job summary, from literals so it needs no Python worker."""
    if not rows:
        return create_literal_table(spark, [[None] * len(schema)], schema).limit(0)
    literals = (
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(schema.fields, row, strict=True)
        }
        for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(explode_rows(literals))


def fill_missing_keys(
    keys_df: DataFrame, aggregated_df: DataFrame, join_key: str, *count_columns: str
) -> DataFrame:
    """Left join ``aggregated_df`` onto ``keys_df``, keeping key order and filling null ``count_columns`` with zero.

    ``aggregated_df`` must be aggregated by ``join_key``, so it is about as small as ``keys_df`` and safe to broadcast.
    """
    filled = keys_df.join(F.broadcast(aggregated_df), join_key, "left").fillna(
        0, list(count_columns)
    )
    return filled.select(*keys_df.columns, *aggregated_df.drop(join_key).columns)
