"""Range-partition records into shards of nearly equal size using sampled range bounds.

Keys are sampled in proportion to record size, and quantiles of the sample split the key space into many small
ranges. Exact range sizes are then computed, oversized ranges are resampled and split again, and consecutive
ranges are combined into shards. All record-level processing uses DataFrame expressions.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripdemand.functions.columns import make_struct
from tripdemand.llm.joins import lookup_literal
from tripdemand.llm.rows import row_struct
from tripdemand.llm.storage import materialize

RANGES_PER_SHARD = 128

# A range is oversized if, excluding its largest record, it exceeds this multiple of the target size.
RANGE_OVERFLOW_FACTOR = 2

_POSITION_FIELDS = ("key", "tie", "serial")
_SAMPLING_HASH_RANGE = 1 << 40

# Range bounds are serialised as JSON, whose default formats would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    key: Column,
    size: Column,
    tie_break: Column | None = None,
    samples_per_range: int = 8,
    max_range_size: int = 1 << 30,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, each record's position when sorted by ``key``, then ``tie_break``.

    Slots are zero-based and contiguous within each shard. A shard's total ``size`` differs from the mean by at most
    the largest record plus ``RANGE_OVERFLOW_FACTOR / RANGES_PER_SHARD`` of the mean, and equal keys share a shard
    where that tolerance allows. Tasks sort ranges of at most roughly ``max_range_size``, never a whole shard.

    Null keys sort first. Duplicate rows each get a slot and may span shards. Sizes that are null or below 1 are
    treated as 1. With few or very large records, some shards stay empty. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    tie_break_key = F.lit(0) if tie_break is None else tie_break
    sort_key = make_struct(
        key=key, tie=tie_break_key, serial=F.monotonically_increasing_id()
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    rows = materialize(
        records.select(
            row_struct(records), sort_key.alias("position"), weight.alias("size")
        ),
        "shard-input",
    )

    total_size = rows.agg(F.sum("size")).first()[0] or 0
    target_size = max(
        1.0, min(total_size / (num_shards * RANGES_PER_SHARD), max_range_size)
    )
    rows_with_range, range_stats = _partition_into_ranges(
        rows, target_size, target_size / samples_per_range
    )

    shard_by_range, slot_offsets = _assign_ranges_to_shards(
        range_stats, total_size, num_shards
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    )
    indexed = rows_with_range.select("row", "range", index_in_range.alias("within"))
    input_columns = [
        F.col("row")[name].alias(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    ]
    return indexed.select(
        *input_columns,
        lookup_literal(shard_by_range, F.col("range")).cast("int").alias("shard"),
        (lookup_literal(slot_offsets, F.col("range")) + F.col("within")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned as ``shard=<n>``. Within a shard, file name order is slot order."""
    sort_columns = ("shard", "slot")
    sharded.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.partitionBy("shard").parquet(path)


def _partition_into_ranges(
    rows: DataFrame, target_size: float, sample_interval: float
) -> tuple[DataFrame, list[Row]]:
    """Split ranges until none is oversized, then return the rows with their ``range`` and exact range statistics."""
    range_bounds: list[str] = []
    rows_to_split = rows.withColumn("range", F.lit(0))
    for depth in itertools.count(1):
        range_bounds += _sample_range_bounds(
            rows_to_split, depth, target_size, sample_interval
        )
        rows_with_range = rows.withColumn(
            "range", _find_range_index(rows, range_bounds)
        )
        stats_df = rows_with_range.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.count("*").alias("records"),
            F.xxhash64(F.min("position.key")).alias("first_key"),
            F.xxhash64(F.max("position.key")).alias("last_key"),
        )
        range_stats = sorted(stats_df.collect())
        oversized = {
            stats.range
            for stats in range_stats
            if stats.size - stats.largest > RANGE_OVERFLOW_FACTOR * target_size
        }
        if not oversized:
            return rows_with_range, range_stats
        oversized_flags = [
            int(range_index in oversized)
            for range_index in range(len(range_bounds) + 1)
        ]
        rows_to_split = rows_with_range.filter(
            lookup_literal(oversized_flags, F.col("range")) == 1
        )


def _sample_range_bounds(
    rows: DataFrame, depth: int, target_size: float, sample_interval: float
) -> list[str]:
    """Return JSON-encoded bounds that split each input range into subranges of roughly ``target_size``.

    One record is sampled per ``sample_interval`` units of size. Depth 1 splits only between keys, depth 2 may also
    split between tie-break values, and only greater depths split between records that are equal in both.
    """
    fields = [
        F.when(F.lit(level < depth), F.col("position")[name])
        for level, name in enumerate(_POSITION_FIELDS)
    ]
    split_key = make_struct(**dict(zip(_POSITION_FIELDS, fields, strict=True)))
    hash_fraction = (
        F.pmod(F.xxhash64(split_key, F.lit(depth)), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )
    sample = rows.filter(hash_fraction * sample_interval < F.col("size"))
    key_sizes = sample.groupBy("range", split_key.alias("cut")).agg(
        F.sum(F.greatest("size", F.lit(sample_interval))).alias("size")
    )

    preceding_size = F.sum("size").over(
        Window.partitionBy("range").orderBy("cut")
    ) - F.col("size")
    subranges = key_sizes.withColumn(
        "part", F.floor(preceding_size / target_size)
    ).filter(F.col("part") > 0)
    bounds = subranges.groupBy("range", "part").agg(
        F.to_json(F.min("cut"), _JSON_TIMESTAMP_OPTIONS).alias("splitter")
    )
    return [row.splitter for row in bounds.select("splitter").collect()]


def _find_range_index(rows: DataFrame, range_bounds: Sequence[str]) -> Column:
    """Count the range bounds at or before each row's position, using binary search over a literal array."""
    schema = ArrayType(rows.schema["position"].dataType)
    sorted_bounds = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(range_bounds)}]"), schema, _JSON_TIMESTAMP_OPTIONS
        )
    )
    steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(range_bounds).bit_length(), -1, -1))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, index + step - 1) <= F.col("position"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], total_size: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard and first slot. Each group of ranges goes to the shard containing its midpoint."""
    num_ranges = range_stats[-1].range + 1 if range_stats else 0
    shard_by_range = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    record_counts: Counter[int] = Counter()
    preceding_size = 0
    tolerance = (
        max((stats.largest for stats in range_stats), default=0)
        + total_size / num_shards * RANGE_OVERFLOW_FACTOR / RANGES_PER_SHARD
    )
    for group in _group_ranges_by_key(range_stats, tolerance):
        size = sum(stats.size for stats in group)
        shard = (2 * preceding_size + size) * num_shards // (2 * total_size)
        preceding_size += size
        for stats in group:
            shard_by_range[stats.range], slot_offsets[stats.range] = (
                shard,
                record_counts[shard],
            )
            record_counts[shard] += stats.records
    return shard_by_range, slot_offsets


def _group_ranges_by_key(
    range_stats: Sequence[Row], max_size: float
) -> Iterator[list[Row]]:
    """Group adjacent ranges that share a key. Groups larger than ``max_size`` are yielded one range at a time."""
    groups: list[list[Row]] = []
    for stats in range_stats:
        if groups and groups[-1][-1].last_key == stats.first_key:
            groups[-1].append(stats)
        else:
            groups.append([stats])
    for group in groups:
        yield from (
            [group]
            if sum(stats.size for stats in group) <= max_size
            else ([stats] for stats in group)
        )
