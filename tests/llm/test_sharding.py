"""Test that shards are sorted, have contiguous slots and are balanced within the guaranteed tolerance."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import create_df_with_conflicting_columns
from tripdemand.llm.sharding import (
    RANGE_OVERFLOW_FACTOR,
    RANGES_PER_SHARD,
    assign_shards,
    write_shards,
)


def records(spark, keys, sizes, ids=None):
    ids = range(len(keys)) if ids is None else ids
    key_array = pa.array(keys) if keys else pa.array([], pa.int64())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "name": key_array,
        "weight": pa.array(sizes, pa.int64()),
    }
    return create_df_with_conflicting_columns(spark, columns)


def run_assign_shards(df, num_shards, **options):
    return assign_shards(
        df,
        num_shards,
        key=F.col("name"),
        size=F.col("weight"),
        tie_break=F.col("doc_id"),
        **options,
    )


def assert_valid_sharding(df, num_shards, **options):
    rows = sorted(
        collect_dicts(run_assign_shards(df, num_shards, **options)),
        key=lambda row: (row["shard"], row["slot"]),
    )
    expected_order = collect_tuples(
        df.orderBy("name", "doc_id").select("name", "doc_id")
    )
    assert [(row["name"], row["doc_id"]) for row in rows] == expected_order
    row_counts = Counter(row["shard"] for row in rows)
    assert [row["slot"] for row in rows] == [
        slot for shard in range(num_shards) for slot in range(row_counts[shard])
    ]

    sizes = [max(row["weight"] or 0, 1) for row in rows]
    shard_sizes = Counter()
    for row, size in zip(rows, sizes, strict=True):
        shard_sizes[row["shard"]] += size
    target_size = sum(sizes) / num_shards
    assert all(
        abs(shard_sizes[shard] - target_size)
        <= max(sizes) + target_size * RANGE_OVERFLOW_FACTOR / RANGES_PER_SHARD
        for shard in range(num_shards)
    )
    return rows


def test_handles_heavy_tailed_sizes_with_null_keys_and_sizes(spark):
    rng = random.Random(1)
    keys = [f'"{rng.random()}é' for _ in range(8_000)] + [None, None, "", "x" * 50_000]
    sizes = [int(rng.lognormvariate(6, 1)) for _ in range(8_000)] + [None, 0, -5, 7]
    rows = assert_valid_sharding(records(spark, keys, sizes), 7)
    assert {(row["size"], row["range"], row["a.b"]) for row in rows} == {("mine",) * 3}


@pytest.mark.parametrize("repeated_rows", [False, True])
def test_skewed_key_is_split_across_shards(spark, many_partitions, repeated_rows):
    keys = [500 if index % 3 == 0 else index for index in range(6_000)]
    rows = assert_valid_sharding(
        records(spark, keys, [10] * len(keys), keys if repeated_rows else None), 12
    )
    assert len({row["shard"] for row in rows if row["name"] == 500}) >= 4


def test_key_groups_no_larger_than_largest_record_are_not_split(spark):
    rows = assert_valid_sharding(
        records(
            spark, [index // 20 for index in range(1_000)] + [99], [10] * 1_000 + [900]
        ),
        9,
    )
    assert len({(row["name"], row["shard"]) for row in rows}) == 51


def test_oversized_ranges_are_resampled_after_poor_initial_sample(spark):
    timestamps = [
        datetime(2009, 1, 1) + timedelta(microseconds=step) for step in range(3_000)
    ]
    assert_valid_sharding(
        records(spark, timestamps, [100] * len(timestamps)), 2, samples_per_range=1
    )


def test_assignment_is_independent_of_input_partitioning(spark):
    df = records(spark, [index * 7 % 1_000 for index in range(2_000)], range(1, 2_001))
    coalesced_rows, repartitioned_rows = (
        sorted(collect_tuples(run_assign_shards(input_df, 4)))
        for input_df in (df.coalesce(1), df.repartition(5))
    )
    assert coalesced_rows == repartitioned_rows


def test_handles_fewer_records_than_shards_and_empty_input(spark):
    assert (
        len(assert_valid_sharding(records(spark, [2, 1], [10**12, 1], [None, 1]), 16))
        == 2
    )
    assert collect_tuples(run_assign_shards(records(spark, [], []), 16)) == []


def test_shards_are_written_in_slot_order(spark, many_partitions, tmp_path):
    write_shards(
        run_assign_shards(records(spark, list(range(900, 0, -1)), [1] * 900), 3),
        f"{tmp_path}/shards",
    )
    files = sorted(Path(tmp_path, "shards").glob("shard=*/*.parquet"))
    assert [
        name for file in files for name in pq.read_table(file)["name"].to_pylist()
    ] == list(range(1, 901))
