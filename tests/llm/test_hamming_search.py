"""Tests for multi-index hashing against a brute-force nearest-neighbor search."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import create_df_with_conflicting_columns
from tripdemand.llm import hamming_search
from tripdemand.llm.hamming_search import MultiIndex, nearest_codes, sign_code


def create_codes_df(spark, rows):
    ids, codes = zip(*rows, strict=True) if rows else ((), ())
    return create_df_with_conflicting_columns(
        spark,
        {"vec_id": pa.array(ids, pa.int64()), "code": pa.array(codes, pa.binary())},
    )


def brute_force_neighbors(rows, queries, k):
    def parse_valid_codes(pairs):
        return {
            (vec_id, int.from_bytes(code, "little"))
            for vec_id, code in pairs
            if None not in (vec_id, code)
        }

    neighbors = []
    for query_id, query in parse_valid_codes(queries):
        ranked = sorted(
            ((query ^ code).bit_count(), vec_id)
            for vec_id, code in parse_valid_codes(rows)
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked, start=1)
        ]
    return neighbors


def make_clustered_codes(rng, count, num_bytes):
    centroids = [rng.getrandbits(8 * num_bytes) for _ in range(8)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(8 * num_bytes), rng.randrange(6)))
        for _ in range(count)
    )
    return [(rng.choice(centroids) ^ mask).to_bytes(num_bytes) for mask in noise_masks]


@pytest.mark.parametrize(("length", "k"), [(1, 3), (8, 10), (13, 1), (32, 25)])
def test_matches_brute_force_on_clusters_and_outliers(spark, length, k):
    rng = random.Random(length)
    rows = list(
        enumerate(
            make_clustered_codes(rng, 1_500, length)
            + [rng.randbytes(length) for _ in range(500)]
        )
    )
    queries = [*rows[::100], (-1, rng.randbytes(length))]
    actual = nearest_codes(
        create_codes_df(spark, rows),
        create_codes_df(spark, queries),
        k,
        codes_per_shard=200,
        queries_per_block=8,
    )
    assert_same_rows(collect_tuples(actual), brute_force_neighbors(rows, queries, k))


def test_handles_skew_ties_nulls_duplicates_and_mixed_lengths(spark):
    rng = random.Random(2)
    rows = [
        (vec_id, b"\xff\x0f" if vec_id % 3 else rng.randbytes(2))
        for vec_id in range(900)
    ]
    rows += [
        rows[1],
        rows[1],
        (1, b"\x00\x00"),
        (None, b"\xff\x0f"),
        (900, None),
        (901, b"\xff"),
        (902, b""),
    ]
    queries = [*rows[:4], *rows[-7:], (903, b"\xff\x0f\x01")]
    actual = nearest_codes(
        create_codes_df(spark, rows), create_codes_df(spark, queries), 5
    )
    assert_same_rows(collect_tuples(actual), brute_force_neighbors(rows, queries, 5))


def test_returns_all_codes_when_fewer_than_k_even_at_max_distance(spark):
    actual = nearest_codes(
        create_codes_df(spark, [(7, b"\xff" * 8)]),
        create_codes_df(spark, [(0, b"\x00" * 8)]),
        10,
    )
    assert collect_tuples(actual) == [(0, 1, 7, 64)]


def test_empty_codes_or_queries_return_no_rows(spark):
    empty_df = create_codes_df(spark, [])
    single_row_df = create_codes_df(spark, [(1, b"a")])
    assert (
        collect_tuples(nearest_codes(empty_df, single_row_df))
        == collect_tuples(nearest_codes(single_row_df, empty_df))
        == []
    )


def test_search_terminates_early_for_close_neighbor(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**63, (50_000, 1)).astype(np.uint64)
    index = MultiIndex(codes, 64)
    query = codes[123] ^ np.uint64(0b10101)
    candidate_counts = []
    ranges = hamming_search.ranges
    monkeypatch.setattr(
        hamming_search,
        "ranges",
        lambda *args: candidate_counts.append(args[1].sum()) or ranges(*args),
    )
    distances, rows = index.nearest(query, index.segment_keys(query[None])[0], 1)
    assert (
        (distances[0], rows[0]) == (3, 123)
        and len(candidate_counts) == 4
        and sum(candidate_counts) < 20
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, math.nan, 2.0, math.inf, -0.0, 0.5], [], None]
    actual = samples.columns(spark, vector=vectors).select(sign_code(F.col("vector")))
    assert collect_tuples(actual) == [
        (bytes([0b10000110, 0b10000000]),),
        (None,),
        (None,),
    ]
