"""Join helpers that mitigate key skew and minimize shuffling of wide rows."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.numbers import all_of
from tripdemand.llm.storage import materialize
from tripdemand.session import get_fixed_partition_count
from tripdemand.workspace import MAX_BROADCAST_ROWS

ROWS_PER_SALT = 100
MAX_SALTED_KEYS = 20_000

# Salts are hashed to partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 4

# Ten bits per key gives a Bloom filter false positive rate of about 1%.
FILTER_BITS_PER_KEY = 10
MAX_FILTER_BYTES = 64 << 20

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_BLOCK_BITS = 32_768


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "shuffle_merge")


def prefiltered_join(
    wide_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, ``left_semi`` or ``left_anti`` join that avoids shuffling most unmatched ``wide_df`` rows.

    ``lookup_df`` is a narrow, materialized table whose join key must have the same type. It is broadcast if it is
    small. Otherwise a Bloom filter of its keys is broadcast, and only rows that pass it are shuffled and joined.
    The filter is capped at ``MAX_FILTER_BYTES``, so its false positive rate rises as it fills; below one bit per
    key, it is skipped and all rows are shuffled.
    """
    row_count = lookup_df.count()
    if row_count <= MAX_BROADCAST_ROWS:
        return wide_df.join(lookup_df.hint("broadcast"), key, how)
    num_bits = min(row_count * FILTER_BITS_PER_KEY, MAX_FILTER_BYTES * 8)
    if num_bits < row_count:
        return wide_df.join(lookup_df.hint("shuffle_merge"), key, how)

    probes = round(math.log(2) * num_bits / row_count)
    candidate_df, unmatched_df = _sieve(
        wide_df, lookup_df, key, math.ceil(num_bits / _BLOCK_BITS), probes
    )
    joined_df = candidate_df.join(lookup_df.hint("shuffle_merge"), key, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def _sieve(
    rows: DataFrame, keys: DataFrame, key: str, blocks: int, probes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a blocked Bloom filter of ``keys``.

    Each key sets ``probes`` bits within a single block.
    """
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block")
    positions = [
        F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(_BLOCK_BITS))
        for probe in range(probes)
    ]
    # Repartition the bit positions before aggregating; otherwise every task would shuffle a full-size filter.
    key_bits = keys.select(block, F.array(*positions).alias("places")).repartition(
        "_block"
    )
    bitmaps = (
        key_bits.withColumn("place", F.explode("places"))
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("place"))
    )
    bloom = F.broadcast(materialize(bitmaps.toDF("_block", "_bitmap"), "key-filter"))

    def is_bit_set(position: Column) -> Column:
        byte = F.substring("_bitmap", F.shiftright(position, 3) + 1, 1)
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

    joined_df = rows.select("*", block).join(bloom, "_block", "left")
    might_match = F.col("_bitmap").isNotNull() & all_of(
        is_bit_set(position.cast("int")) for position in positions
    )
    return joined_df.filter(might_match).drop(*bloom.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom.columns)


def salted_join(
    skewed_df: DataFrame,
    few: DataFrame,
    key: str,
    *,
    sizes: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``skewed_df.join(few, key, how)``, salting hot keys to distribute their rows across tasks.

    ``sizes`` has two columns: the join key and its row count in ``skewed_df``. Those rows are salted with a hash of
    ``spread_by``, and the matching rows in ``few`` are replicated for each salt. Only the ``MAX_SALTED_KEYS`` most
    frequent keys are salted, which bounds the broadcast size; any key beyond that limit holds less than
    ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    row_count = F.col(sizes.columns[1])
    max_salts = SALTS_PER_PARTITION * get_fixed_partition_count(skewed_df.sparkSession)
    salts_per_key = F.least(F.ceil(row_count / ROWS_PER_SALT), F.lit(max_salts)).cast(
        "int"
    )
    hot_keys = (
        sizes.filter(row_count > ROWS_PER_SALT)
        .orderBy(row_count.desc(), key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = F.broadcast(hot_keys.select(key, salts_per_key.alias("_ways")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts, key, "left").withColumn("_salt", salt).drop("_ways")

    num_salts = F.coalesce("_ways", F.lit(1))
    salted_df = add_salt(
        skewed_df, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = add_salt(few, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_literal(numbers: Sequence[int], index: Column) -> Column:
    """Return ``numbers[index]``, embedding the list as a single literal in the query plan."""
    return F.get(F.from_json(F.lit(json.dumps(list(numbers))), "array<long>"), index)
