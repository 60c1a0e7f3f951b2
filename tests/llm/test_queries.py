"""Test corpus queries on the standard tables against SQL, labels and the tokenizer, and after executor loss."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    collect_tuples,
)
from tests.llm.brute_force import sequence_lengths, token_ids, tokenizer
from tests.test_scale import simulate_executor_loss
from tripdemand.llm import queries
from tripdemand.llm.tokenizing import tokenizer_file

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def docs(standard_tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{standard_tables}/documents.parquet").to_pylist()
    }


def to_little_endian_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_survives_executor_loss(spark, df):
    """Assert that ``df`` yields the same rows after losing all shuffle files and cached blocks, then return it."""
    expected_rows = collect_tuples(df)
    simulate_executor_loss(spark)
    assert_same_rows(collect_tuples(df), expected_rows)
    return df


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.hamming_neighbors, queries.HAMMING_NEIGHBORS_SQL, "embeddings"),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, "documents"),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, "documents"),
    ],
    ids=["hamming_neighbors", "exact_duplicates", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, standard_tables, query, statement, table):
    result_df = assert_survives_executor_loss(spark, query(spark, standard_tables))
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{standard_tables}/{table}.parquet"))
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def test_detects_language_of_held_out_documents(spark, standard_tables, docs):
    rows_by_id = collect_by_key(
        queries.document_languages(spark, standard_tables), "doc_id"
    )
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        rows_by_id.keys() == docs.keys()
        and {doc_id for doc_id in rows_by_id if rows_by_id[doc_id]["held_out"]}
        == held_out_ids
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.97
    )


def test_quality_predictions_match_unseen_labels(spark, standard_tables):
    rows_by_id = collect_by_key(
        queries.quality_scores(spark, standard_tables), "doc_id"
    )
    labels = pq.read_table(f"{standard_tables}/labels.parquet").to_pylist()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]]["kept"] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.97
        )


def test_shards_are_balanced_by_byte_size(spark, standard_tables, docs):
    rows_by_id = collect_by_key(
        assert_survives_executor_loss(
            spark, queries.balanced_shards(spark, standard_tables)
        ),
        "doc_id",
    )
    shard_sizes = Counter()
    for doc_id, doc in docs.items():
        text_bytes = doc["text"].encode()
        assert (rows_by_id[doc_id]["size"], rows_by_id[doc_id]["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[rows_by_id[doc_id]["shard"]] += len(text_bytes) + 1
    assert [shard_sizes[shard] for shard in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, rel=0.15
    )


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.chat_perspectives])
def test_sharding_and_chat_formatting_run_no_python_on_executors(
    spark, standard_tables, capsys, query
):
    query(spark, standard_tables).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|from_json", capsys.readouterr().out
    )


def test_token_files_contain_all_documents_in_order(
    spark, standard_tables, docs, byte_tokenizer
):
    expected, start = [], 0
    for doc_id in sorted(docs):
        ids = [*token_ids(byte_tokenizer, docs[doc_id]["text"]), 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(to_little_endian_bytes(ids)))
        )
        start += len(ids)
    assert (
        sorted(collect_tuples(queries.packed_token_ids(spark, standard_tables)))
        == expected
    )


def test_bpe_round_trip_matches_reference_tokenizer(spark, standard_tables, docs):
    path = tokenizer_file(queries.WORD_TOKENIZER)
    expected = []
    for doc_id in sorted(docs):
        ids = token_ids(path, docs[doc_id]["text"])
        contents = (
            to_little_endian_bytes(ids),
            tokenizer(path).decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert (
        sorted(collect_tuples(queries.bpe_round_trip(spark, standard_tables)))
        == expected
    )


def test_packed_sequences_contain_all_tokens_with_little_padding(
    spark, standard_tables, docs, byte_tokenizer
):
    chunks = collect_dicts(
        assert_survives_executor_loss(
            spark, queries.packed_sequences(spark, standard_tables)
        )
    )
    ids_by_doc = {
        doc_id: [*token_ids(byte_tokenizer, doc["text"]), 0]
        for doc_id, doc in docs.items()
    }
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(to_little_endian_bytes(expected_ids))
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.995 * 1024 * len(lengths)
        and max(lengths) == 1024
    )
