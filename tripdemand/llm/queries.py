"""Queries that apply each operator to a full table in a data directory, all taking ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text). Token ids are reported as checksums. Queries that can be expressed in DuckDB SQL
have a ``*_SQL`` reference query next to them, and the tests compare the two results.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.llm.batches import ragged_values
from tripdemand.llm.exact_dedup import find_exact_duplicates
from tripdemand.llm.hamming_search import nearest_codes, sign_code
from tripdemand.llm.language import identify_languages, train_language_model
from tripdemand.llm.near_dedup import find_near_duplicates
from tripdemand.llm.packing import pack_documents
from tripdemand.llm.perspectives import rotate_perspectives
from tripdemand.llm.quality import MIN_QUALITY_SCORE, score_quality, train_quality_model
from tripdemand.llm.sharding import assign_shards
from tripdemand.llm.token_files import write_token_files
from tripdemand.llm.tokenizing import tokenizer_file
from tripdemand.llm.tree_encoding import (
    decode_documents,
    encode_documents,
    broadcast_tokenizer,
)
from tripdemand.plans.inputs import table_path
from tripdemand.workspace import generate_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and marked ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.alias("fold")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(F.col("fold") != 0))
    )
    held_out = F.coalesce(F.col("fold") == 0, F.lit(True))
    num_languages = F.size("mixture").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_languages
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 100."""
    codes = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.filter(F.col("vec_id") % 100 == 0), k=10)


HAMMING_NEIGHBORS_SQL = """
WITH signs AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS bits
    FROM embeddings WHERE vec_id IS NOT NULL AND len(embedding) > 0
), distances AS (
    SELECT asked.vec_id AS query_id, asked.bits AS query_bits, found.vec_id AS neighbor_id,
           len(list_filter(list_zip(asked.bits, found.bits),
                           lambda pair: coalesce(pair[1], false) <> coalesce(pair[2], false)))::INT AS distance
    FROM signs AS asked, signs AS found WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id, query_bits ORDER BY distance, neighbor_id))::INT AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group, ignoring ASCII case, and the id of the document to keep."""
    return find_exact_duplicates(_read_table(spark, data_dir, "documents"))


_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY lowered ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_TEXT} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, shuffled by text hash."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        records,
        16,
        key=F.col("text_hash"),
        size=F.col("size"),
        tie_break=F.col("doc_id"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a quality model trained on the unlabelled texts, and flag those that meet the threshold."""
    docs = _read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs))
    return scored.select(
        "doc_id",
        "quality_score",
        (F.col("quality_score") >= MIN_QUALITY_SCORE).alias("kept"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss mask spans."""
    return rotate_perspectives(_read_table(spark, data_dir, "conversations"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and report token counts and checksums."""
    docs = _read_table(spark, data_dir, "documents")
    token_files = write_token_files(
        docs, generate_temp_path(spark, "token-files"), tokenizer_file(BYTE_TOKENIZER)
    )
    checksum = F.arrow_udf(_crc32_of_ids, "long")("ids")
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word-level BPE."""
    tokenizer = broadcast_tokenizer(spark, tokenizer_file(WORD_TOKENIZER))
    decoded = decode_documents(
        encode_documents(_read_table(spark, data_dir, "documents"), tokenizer),
        tokenizer,
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles)."""
    return find_near_duplicates(_read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 4, least(len(words), 1))),
                                                lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings AS one JOIN postings AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT links.other_id, reached.origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(
        _read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER)
    ).drop("ids")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _iter_little_endian_ids(id_lists: pa.Array) -> Iterator[np.ndarray]:
    ids, offsets = ragged_values(id_lists)
    unsigned = ids.astype("<u4")
    return (unsigned[start:stop] for start, stop in itertools.pairwise(offsets))


def _crc32_of_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids) for ids in _iter_little_endian_ids(id_lists)], pa.int64()
    )


def _sha256_of_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in _iter_little_endian_ids(id_lists)],
        pa.string(),
    )
