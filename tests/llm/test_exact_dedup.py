"""Tests for fingerprint-based exact deduplication against a reference that groups texts in a dict."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tests.llm.brute_force import ascii_lower
from tests.llm.corpus import documents, make_edge_case_documents
from tripdemand.llm import exact_dedup, joins
from tripdemand.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force_dedup(texts, ids):
    groups = defaultdict(list)
    for text, doc_id in zip(texts, ids, strict=True):
        groups[ascii_lower(text)].append(doc_id)
    rows = []
    for text, members in groups.items():
        members.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows += [
            (doc_id, members[0], len(members), rank == 0, digest)
            for rank, doc_id in enumerate(members)
        ]
    return rows


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    actual = find_exact_duplicates(
        documents(spark, ["Ab", "aB", "ab ", "É", "é", None, ""])
    )
    assert sorted(row[:4] for row in collect_tuples(actual)) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]


def test_handles_edge_cases_and_long_texts_with_shared_prefix(spark):
    texts, ids = make_edge_case_documents()
    texts = [
        *texts,
        "y" * 3_000_000 + "a",
        "Y" * 3_000_000 + "a",
        "y" * 3_000_000 + "b",
    ]
    ids = [*ids, 900, 901, 902]
    assert_same_rows(
        collect_tuples(find_exact_duplicates(documents(spark, texts, ids))),
        brute_force_dedup(texts, ids),
    )


def test_handles_fingerprint_collisions_and_skew_without_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_BITMAP_BYTES", 0)
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SENDER", 1)
    rng = random.Random(1)
    texts = [
        *rng.choices(("hot", "HOT"), k=1_000),
        *(str(rng.randrange(3_000)) for _ in range(2_000)),
    ]
    actual = find_exact_duplicates(documents(spark, texts), spare_bits=0)
    assert_same_rows(
        collect_tuples(actual), brute_force_dedup(texts, range(len(texts)))
    )


def test_most_unique_texts_skip_verification(spark, rows_given_to):
    candidate_counts = rows_given_to(exact_dedup, "_verified_groups")
    docs = spark.range(0, 20_000, numPartitions=5).select(
        "id", (F.col("id") % 19_900).cast("string")
    )
    actual = find_exact_duplicates(
        docs.toDF("key", "body"), id_column="key", text_column="body"
    )
    assert actual.filter("NOT kept").count() == 100 and 200 <= candidate_counts[0] < 260


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = documents(
        spark,
        ["a", "a", "a", "B", "b", "c", "d", None, ""],
        [5, 5, 1, 7, 7, None, 5, 9, 8],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = collect_tuples(deduped_df.select("doc_id", F.lower("text"), "kept"))
    assert_same_rows(
        actual,
        [
            (*row, "mine")
            for row in [(5, "a"), (7, "b"), (None, "c"), (5, "d"), (9, None)]
        ],
    )


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_tuples(operator(documents(spark, []))) == []
