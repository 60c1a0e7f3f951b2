"""Exact nearest neighbours in Hamming distance by multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into ``m`` segments, each with its own hash table. A code within distance ``r * m + j`` of a query
differs from it in at most ``r`` bits of one of the first ``j + 1`` segments, or in fewer bits of a later one.
The search therefore increases one segment's radius at a time, and stops once the overall search radius reaches
the k-th smallest distance found.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted
from tripdemand.llm.batches import lengths_to_offsets, ragged_bytes, ranges, cumcount
from tripdemand.llm.rows import get_column_type
from tripdemand.llm.storage import materialize

MIN_SHARDS = 8

_WORD_BYTES = 8
_MIN_SEGMENT_BITS = 4


def sign_code(vector: Column) -> Column:
    """Quantize a vector to a binary code with one bit per element, set where the element is positive.

    Bits are packed most significant first. Null and NaN elements map to 0. A null or empty vector returns null.
    """

    def encode_hex_byte(offset: Column) -> Column:
        elements = (F.nanvl(F.get(vector, offset + bit), F.lit(0)) for bit in range(8))
        value = sum(
            F.when(element > 0, 128 >> bit).otherwise(0)
            for bit, element in enumerate(elements)
        )
        return F.lpad(F.hex(value), 2, "0")

    offsets = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), "")),
    )


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    code_column: str = "code",
    codes_per_shard: int = 1_000_000,
    queries_per_block: int = 50_000,
) -> DataFrame:
    """Return each query's ``k`` nearest codes as ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``distance``.

    Codes are sharded by a hash that includes the id, so frequent codes do not cause skew. Each task indexes one
    shard and searches it for one block of queries; the per-shard results are then merged into a global top k.

    Ties are broken by the smaller id, and a query that is present in ``codes`` matches itself. Rows with a null id
    or code are dropped, and duplicate rows count once; an id with two codes is queried, or matched, once per code.
    Shorter codes are zero-padded. Other columns are ignored. With fewer than ``k`` codes, fewer rows are returned,
    and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def deduplicate_codes(df: DataFrame) -> tuple[DataFrame, int, int]:
        pairs = df.select(
            quoted(id_column).alias("id"), quoted(code_column).alias("code")
        )
        distinct_df = materialize(pairs.distinct(), "binary-codes").dropna()
        count, max_bytes = distinct_df.agg(
            F.count("*"), F.max(F.length("code"))
        ).first()
        return distinct_df, count, max_bytes or 1

    base_df, base_count, base_bytes = deduplicate_codes(codes)
    query_df, query_count, query_bytes = deduplicate_codes(queries)
    code_bytes = max(base_bytes, query_bytes)
    num_shards = max(MIN_SHARDS, math.ceil(base_count / codes_per_shard))
    num_blocks = max(1, math.ceil(query_count / queries_per_block))

    def assign_groups(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        padded_code = F.rpad(
            "code", _WORD_BYTES * math.ceil(code_bytes / _WORD_BYTES), F.lit(b"\0")
        )
        return df.select(
            "id", padded_code.alias("code"), shard.alias("shard"), block.alias("block")
        )

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id", "code"), F.lit(num_buckets)).cast("int")

    def replicate(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, code_bytes * 8, k)

    groups = assign_groups(
        base_df, hash_bucket(num_shards), replicate(num_blocks)
    ).groupBy("shard", "block")
    groups = groups.cogroup(
        assign_groups(query_df, replicate(num_shards), hash_bucket(num_blocks)).groupBy(
            "shard", "block"
        )
    )
    id_schema = f"query_id {get_column_type(query_df, 'id')}, query_code binary, neighbor_id {get_column_type(base_df, 'id')}"
    candidates = groups.applyInArrow(search, f"{id_schema}, distance int")

    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_code").orderBy("distance", "neighbor_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    ).filter(F.col("rank") <= k)


class MultiIndex:
    """One hash table per code segment. Each code is a row of 64-bit words with ``bits`` bits in use."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self._codes = codes
        # A segment width of about log2(n) bits gives roughly one code per bucket.
        width = max(_MIN_SEGMENT_BITS, len(codes).bit_length())
        self._segments = np.array_split(np.arange(bits), math.ceil(bits / width))
        keys = self.segment_keys(codes).T
        self._rows = [np.argsort(column).astype(np.int32) for column in keys]
        self._starts = [
            lengths_to_offsets(np.bincount(column, minlength=1 << len(segment))).astype(
                np.int32
            )
            for column, segment in zip(keys, self._segments, strict=True)
        ]
        popcounts = np.bitwise_count(np.arange(1 << len(self._segments[0])))
        self._flips = [
            np.flatnonzero(popcounts == radius)
            for radius in range(len(self._segments[0]) + 1)
        ]

    def segment_keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the integer key of each segment, with one row per code."""
        octets = codes.view(np.uint8)
        keys = np.zeros((len(self._segments), len(codes)), np.int32)
        for key, segment in zip(keys, self._segments, strict=True):
            for bit in segment.tolist():
                key[:] = key << 1 | octets[:, bit // 8] >> bit % 8 & 1
        return keys.T

    def nearest(
        self, query: np.ndarray, keys: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of the ``k`` nearest codes, breaking ties by the lower index.

        The index must contain at least ``k`` codes.
        """
        num_codes = len(self._codes)
        top_k = np.empty(0, np.int64)
        for search_radius in itertools.count():
            segment_radius, segment = divmod(search_radius, len(self._segments))
            offsets = self._starts[segment]
            flip_masks = self._flips[segment_radius]
            buckets = keys[segment] ^ flip_masks[flip_masks < len(offsets) - 1]
            row_indices = self._rows[segment][
                ranges(offsets[buckets], offsets[buckets + 1] - offsets[buckets])
            ]
            distances = np.bitwise_count(self._codes[row_indices] ^ query).sum(
                axis=1, dtype=np.int64
            )
            sort_keys = distances * num_codes + row_indices
            top_k = np.union1d(
                top_k,
                sort_keys[sort_keys < top_k[-1]] if len(top_k) == k else sort_keys,
            )[:k]
            if len(top_k) == k and top_k[-1] // num_codes <= search_radius:
                return np.divmod(top_k, num_codes)


def _to_uint64_words(table: pa.Table) -> np.ndarray:
    return (
        ragged_bytes(table["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(table), -1)
    )


def _search_shard(shard: pa.Table, block: pa.Table, bits: int, k: int) -> pa.Table:
    distances = row_indices = np.empty((len(block), 0), np.int64)
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        # Among rows with the same code, only the k smallest ids can appear in the top k.
        code_ids = shard["code"].combine_chunks().dictionary_encode().indices.to_numpy()
        shard = shard.filter(cumcount(code_ids) < k)
        index = MultiIndex(_to_uint64_words(shard), bits)
        queries = _to_uint64_words(block)
        lookups = zip(queries, index.segment_keys(queries), strict=True)
        distances, row_indices = np.stack(
            [index.nearest(*lookup, min(k, len(shard))) for lookup in lookups], axis=1
        )

    repeated_queries = block.take(
        np.repeat(np.arange(len(block)), row_indices.shape[1])
    )
    return pa.table(
        {
            "query_id": repeated_queries["id"],
            "query_code": repeated_queries["code"],
            "neighbor_id": shard["id"].take(row_indices.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )
