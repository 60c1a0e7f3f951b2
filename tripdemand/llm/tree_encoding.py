"""BPE encoding and decoding for texts of any length.

A long text is recursively split at its midpoint, and the resulting leaves are encoded by separate tasks and
merged bottom-up. A split may fall inside a token, so a window around each boundary is re-encoded, doubling in
size until its ids exactly match those on both sides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted
from tripdemand.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    ranges,
    sanitize_text,
    broadcast_model,
)
from tripdemand.llm.rows import get_column_type
from tripdemand.llm.tokenizing import Encoder

INITIAL_WINDOW_CHARS = 128

# Matching ids required to treat two encodings as aligned. Exceeds the character length of a special token.
MIN_MATCHING_IDS = 24


class EncodedSpan(NamedTuple):
    """A span of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast a tokenizer. Reuse it for encoding and decoding so that each worker loads it only once."""
    return broadcast_model(spark, Encoder(path))


def encode_documents(
    docs: DataFrame,
    encoder: Broadcast[Encoder],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_chars: int = 16_384,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row, identical to tokenizing the whole text without adding special tokens.

    Only texts longer than ``leaf_chars`` characters are shuffled; the rest are encoded in their input partition.
    Null text is treated as empty and produces no tokens. Rows with null ids and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    doc_id_ddl = f"doc_id {get_column_type(texts, 'doc_id')}"

    def with_token_ids(df: DataFrame, *keep_cols: str) -> DataFrame:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(keep_cols).append_column(
                    "ids", to_list_array(*encoder.value.encode(batch["text"]))
                )

        return df.mapInArrow(
            encode, f"{df.select(*keep_cols).schema.toDDL()}, ids array<int>"
        )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [
                split_into_leaves(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            counts = np.array([len(doc_leaves) for doc_leaves in leaves], np.int64)
            rows = batch.select(["doc_id", "digest"]).take(parent_indices(counts))
            rows = rows.append_column("leaf", pa.array(ranges(0, counts)))
            yield rows.append_column(
                "text", pa.array(leaves, pa.list_(pa.string())).flatten()
            )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [
                [_leaf_to_span(leaf) for leaf in leaves.values]
                for leaves in batch["leaves"]
            ]
            roots = [merge_spans(tree, encoder.value.encode_one).ids for tree in trees]
            ids = to_list_array(
                np.concatenate(roots),
                lengths_to_offsets(np.array([len(root) for root in roots])),
            )
            yield batch.select(["doc_id", "copies"]).append_column("ids", ids)

    is_long = F.length("text") > leaf_chars
    long_texts = texts.filter(is_long).withColumn("digest", F.xxhash64("text"))
    leaves = long_texts.mapInArrow(
        split_texts, f"{doc_id_ddl}, digest long, leaf long, text string"
    )
    # This shuffle distributes each text's leaves across tasks and deduplicates the leaves of duplicate rows.
    leaves = leaves.groupBy(*leaves.columns).agg(F.count("*").alias("copies"))
    trees = (
        with_token_ids(leaves, *leaves.columns)
        .groupBy("doc_id", "digest", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "text", "ids"))).alias(
                "leaves"
            )
        )
    )
    merged = trees.mapInArrow(
        merge_leaves, f"{doc_id_ddl}, copies long, ids array<int>"
    )
    with_duplicates = merged.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("doc_id", "ids")
    return with_token_ids(texts.filter(~is_long), "doc_id").unionByName(with_duplicates)


def decode_documents(
    encoded: DataFrame, encoder: Broadcast[Encoder], *, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` text column, preserving special tokens. A null id array decodes to null."""

    def decode(id_lists: pa.Array) -> pa.Array:
        tokenizer = encoder.value.tokenizer
        texts = [
            (
                tokenizer.decode(
                    ids.values.to_numpy().tolist(), skip_special_tokens=False
                )
                if ids.is_valid
                else None
            )
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "string")(quoted(ids_column))
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split ``text`` in half until no leaf is longer than ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_spans(
    leaves: Sequence[EncodedSpan], encode: Callable[[str], np.ndarray]
) -> EncodedSpan:
    """Merge the leaves pairwise into a single span covering the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_spans(leaves[:middle], encode)
    right = merge_spans(leaves[middle:], encode)
    radius = INITIAL_WINDOW_CHARS
    while (ids := _merge_within_window(left, right, radius, encode)) is None:
        radius *= 2
    return EncodedSpan(left.text + right.text, ids)


def _merge_within_window(
    left: EncodedSpan,
    right: EncodedSpan,
    radius: int,
    encode: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Return the merged ids, or None if merging affects tokens beyond ``radius`` characters from the boundary.

    The two sides of the window are encoded separately and together to find the ids that change. The result is
    spliced in only if, on each side, the changed ids and ``MIN_MATCHING_IDS`` unchanged ones match the span's ids.
    """
    start = max(0, len(left.text) - radius)
    stop = min(len(right.text), radius)
    # Normalisation can reorder and compose combining marks anywhere in a run, so extend the window to whole runs.
    while start > 0 and _is_combining_mark(left.text[start]):
        start -= 1
    while stop < len(right.text) and _is_combining_mark(right.text[stop]):
        stop += 1

    left_window = encode(left.text[start:])
    right_window = encode(right.text[:stop])
    merged = encode(left.text[start:] + right.text[:stop])
    prefix_length = _common_prefix_length(left_window, merged)
    suffix_length = _common_prefix_length(
        right_window[::-1], merged[prefix_length:][::-1]
    )
    left_changed = len(left_window) - prefix_length
    right_changed = len(right_window) - suffix_length

    if (
        start > 0
        and _common_prefix_length(left_window[::-1], left.ids[::-1])
        < left_changed + MIN_MATCHING_IDS
    ):
        return None
    if (
        stop < len(right.text)
        and _common_prefix_length(right_window, right.ids)
        < right_changed + MIN_MATCHING_IDS
    ):
        return None
    left_prefix = left.ids[: len(left.ids) - left_changed]
    return np.concatenate(
        (
            left_prefix,
            merged[prefix_length : len(merged) - suffix_length],
            right.ids[right_changed:],
        )
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


def _leaf_to_span(leaf: pa.StructScalar) -> EncodedSpan:
    return EncodedSpan(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
