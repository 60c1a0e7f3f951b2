"""Test that bit-packed token files round-trip exactly for both full and range reads."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import collect_dicts, collect_tuples
from tests.llm.brute_force import token_ids
from tests.llm.corpus import documents, make_edge_case_documents
from tripdemand.llm import token_files
from tripdemand.llm.token_files import TokenFiles, write_token_files
from tripdemand.session import temporary_settings


@pytest.fixture(
    scope="module", params=[(0, 16), (70_000, 17)], ids=["whole bytes", "odd width"]
)
def written(request, spark, byte_tokenizer, tmp_path_factory):
    """Write the edge-case documents and return the reopened token files and expected (doc ID, token IDs) pairs."""
    (end_id, bits), path, (texts, doc_ids) = (
        request.param,
        f"{tmp_path_factory.mktemp('tokens')}/files",
        make_edge_case_documents(),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, texts, doc_ids),
            path,
            byte_tokenizer,
            end_id=end_id,
            block_tokens=1_000,
        )
    dataset = TokenFiles.open(spark, path)
    assert (dataset.bits, dataset.end_id) == (bits, end_id) and len(
        dataset.segment_starts
    ) > 2
    return dataset, list(
        zip(
            doc_ids,
            ([*token_ids(byte_tokenizer, text), end_id] for text in texts),
            strict=True,
        )
    )


def collect_in_stream_order(df):
    return sorted(collect_dicts(df), key=lambda row: row["start"])


def test_documents_round_trip_in_id_order_with_contiguous_offsets(written):
    dataset, expected = written
    rows = collect_in_stream_order(dataset.documents())
    offset = 0
    assert sorted(((row["doc_id"], row["ids"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in expected if row[0] is not None),
    ]
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (offset, len(row["ids"]))
        offset += row["n_tokens"]
    assert dataset.token_count == offset


def test_packed_block_size_matches_bit_width(written):
    dataset, _ = written
    block_sizes = collect_tuples(
        dataset.blocks.select(F.col("end_offset") - F.col("offset"), F.length("packed"))
    )
    assert len(block_sizes) > 10 and all(
        num_bytes == (num_tokens * dataset.bits + 7) // 8
        for num_tokens, num_bytes in block_sizes
    )


def test_reads_arbitrary_token_ranges(written):
    dataset, _ = written
    stream = [
        token
        for row in collect_in_stream_order(dataset.documents())
        for token in row["ids"]
    ]
    boundary = dataset.segment_starts[1]
    end = len(stream)
    in_bounds_ranges = [
        (0, 1),
        (3, 3),
        (5, 4_000),
        (boundary - 1, boundary + 1),
        (boundary, end),
    ]
    for start, stop in [*in_bounds_ranges, (end - 2, end + 9), (end, end + 1)]:
        rows = collect_in_stream_order(dataset.tokens_between(start, stop))
        assert [token for row in rows for token in row["ids"]] == stream[start:stop]
    assert dataset.tokens_between(1_234, 1_235).count() == 1


def test_reads_documents_by_id_range(written):
    dataset, expected = written
    expected_in_range = sorted(row for row in expected if row[0] in range(40, 91))
    assert (
        expected_in_range
        and sorted(
            collect_tuples(dataset.documents_between(40, 90).select("doc_id", "ids"))
        )
        == expected_in_range
    )


def test_partitions_with_disjoint_id_ranges_are_not_shuffled(
    spark, byte_tokenizer, tmp_path
):
    num_partitions = spark.sparkContext.defaultParallelism + 4
    docs = spark.range(0, 10 * num_partitions, numPartitions=num_partitions).selectExpr(
        "-id AS doc_id", "'a' AS text"
    )
    dataset = write_token_files(docs, str(tmp_path), byte_tokenizer)
    assert dataset.segment_starts == list(range(0, 20 * num_partitions + 1, 20))
    assert [
        row["doc_id"] for row in collect_in_stream_order(dataset.documents())
    ] == list(range(1 - 10 * num_partitions, 1))


def test_partitions_misdetected_as_disjoint_are_rewritten(
    spark, byte_tokenizer, tmp_path, monkeypatch
):
    stub_results = [[0, 1, 2]]
    original_fn = token_files._places_of_stretches
    monkeypatch.setattr(
        token_files,
        "_places_of_stretches",
        lambda ids: stub_results.pop() if stub_results else original_fn(ids),
    )
    dataset = write_token_files(
        documents(spark, ["a"] * 60), str(tmp_path), byte_tokenizer
    )
    assert [
        row["doc_id"] for row in collect_in_stream_order(dataset.documents())
    ] == list(range(60))


def test_empty_input_writes_empty_stream_and_overwrite_is_rejected(
    spark, byte_tokenizer, tmp_path
):
    dataset = write_token_files(documents(spark, []), str(tmp_path), byte_tokenizer)
    assert (
        dataset.token_count == 0
        and collect_tuples(dataset.documents())
        == collect_tuples(dataset.tokens_between(0, 5))
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["new"]), str(tmp_path), byte_tokenizer)


def test_open_rejects_incomplete_token_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="finished token files"):
        TokenFiles.open(spark, str(tmp_path))
