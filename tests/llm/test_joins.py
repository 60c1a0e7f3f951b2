"""Tests for salted and prefiltered joins, connected components and scratch tables."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.llm import brute_force
from tripdemand.functions.columns import make_struct
from tripdemand.llm import joins
from tripdemand.llm.components import connected_components
from tripdemand.llm.joins import salted_join, prefiltered_join
from tripdemand.llm.storage import scratch_tables
from tripdemand.session import temporary_settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(
    spark, many_partitions, how
):
    skewed_df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") < 4_000, 0).otherwise(F.col("id") % 50)
    )
    lookup_df = samples.columns(spark, key=[0, 0, 1, 2, 99], label=list("abcde"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_join(
            skewed_df,
            lookup_df,
            "key",
            sizes=skewed_df.groupBy("key").count(),
            spread_by="id",
            how=how,
        )
        assert_same_rows(
            collect_tuples(joined),
            collect_tuples(skewed_df.join(lookup_df, "key", how)),
        )
        assert (
            max(
                size
                for _, size in collect_tuples(
                    joined.groupBy(F.spark_partition_id()).count()
                )
            )
            < 5_000
        )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "filter_bytes"), [(50_000, 0), (0, 1 << 20), (0, 4_096), (0, 0)]
)
def test_prefiltered_join_matches_plain_join_across_size_limits(
    spark, monkeypatch, how, broadcast_rows, filter_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", filter_bytes)
    key = F.when(
        F.col("id") != 4, make_struct(id=F.nullif(F.col("id") % 19_000, F.lit(2)))
    ).alias("key")
    left_df = spark.range(3_000).select("id", key)
    right_df = spark.range(0, 40_000, 2).select(key)
    assert_same_rows(
        collect_tuples(prefiltered_join(left_df, right_df, "key", how)),
        collect_tuples(left_df.join(right_df, "key", how)),
    )


def test_prefiltered_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    original_prefilter = joins._sieve
    shuffled_counts = []

    def prefilter_spy(*args):
        candidates, unmatched = original_prefilter(*args)
        shuffled_counts.append(candidates.count())
        return candidates, unmatched

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "_sieve", prefilter_spy)
    assert (
        prefiltered_join(
            spark.range(200_000), spark.range(0, 200_000, 10), "id", "left_anti"
        ).count()
        == 180_000
    )
    assert 20_000 <= shuffled_counts[0] < 22_000


def test_rows_hashed_to_empty_filter_block_are_unmatched(spark):
    candidates, unmatched = joins._sieve(
        spark.range(100), spark.range(1), "id", blocks=50, probes=3
    )
    assert collect_tuples(candidates) == [(0,)] and unmatched.count() == 99


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, leaf) for leaf in range(40, 300)),
        (305, 305),
    ]
    edges += [(rng.randrange(300, 399), rng.randrange(300, 399)) for _ in range(60)] * 2
    with scratch_tables(spark) as materialize:
        labels = dict(
            collect_tuples(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), materialize
                )
            )
        )
    assert [labels.get(node, node) for node in range(400)] == brute_force.components(
        400, edges
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.parent.exists()
