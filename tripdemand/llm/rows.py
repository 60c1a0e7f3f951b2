"""Helpers to identify documents with null or duplicate ids and apply deduplication decisions to full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted, make_struct
from tripdemand.llm.joins import prefiltered_join
from tripdemand.llm.storage import materialize


def row_key(id_column: str, text_column: str) -> Column:
    """Build the ``row_key`` join key from a document's ``id`` and text hash. Using a struct makes joins null-safe."""
    return make_struct(
        id=quoted(id_column), text_hash=F.xxhash64(quoted(text_column))
    ).alias("row_key")


def row_struct(df: DataFrame) -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def apply_dedup_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``decisions``, deduplicated by ``row_key``."""
    key_stats = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_keys = materialize(
        key_stats.filter(~F.col("kept") | (F.col("copies") > 1)), "dropped-rows"
    )
    rows = docs.select(key, row_struct(docs))
    deduped = prefiltered_join(rows, affected_keys, "row_key", "left_anti")

    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        deduped = deduped.union(
            prefiltered_join(
                rows, duplicate_keys, "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return deduped.select("row.*")
