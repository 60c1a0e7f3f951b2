"""Store a corpus as a single stream of token ids, bit-packed at the minimum width for its vocabulary.

A folder contains ``blocks``, a Parquet table with one row per block, and ``index.json``, which is written last.
Each block holds whole documents: their bit-packed token ids, each document's position, and the block's ``offset``
within its ``segment``, the part of the stream written by one task. The index records the bit width and each
segment's start offset, so token ``n`` can be located arithmetically and read from a single block.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdemand.functions.columns import with_pushdown_barrier, quoted
from tripdemand.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    to_list_array,
    sanitize_text,
    broadcast_model,
)
from tripdemand.llm.bit_codes import min_bit_width, pack_bits, unpack_bits
from tripdemand.llm.joins import lookup_literal
from tripdemand.llm.rows import get_column_type
from tripdemand.llm.storage import write_table
from tripdemand.llm.tokenizing import Encoder
from tripdemand.sources import files


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    block_tokens: int = 16_384,
) -> TokenFiles:
    """Tokenize each document in full, append ``end_id``, and write to a new folder in ascending id order.

    Null text is treated as empty and produces only the end token. Null ids sort first, ties are broken by a hash
    of the text, and duplicate rows are preserved. A block grows to fit a document longer than ``block_tokens``.
    Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    local_encoder = Encoder(tokenizer_path)
    encoder = broadcast_model(spark, local_encoder)
    bits = min_bit_width(local_encoder.id_count(end_id))
    texts = docs.select(
        quoted(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )

    def build_blocks(sorted_df: DataFrame) -> DataFrame:
        return _pack_token_blocks(sorted_df, encoder, bits, end_id, block_tokens)

    blocks = _write_sorted_segments(texts, build_blocks, f"{path}/blocks")
    lengths = dict(blocks.groupBy("segment").agg(F.max("end_offset")).collect())
    segments = range(max(lengths, default=-1) + 1)
    starts = list(
        itertools.accumulate(
            (lengths.get(segment, 0) for segment in segments), initial=0
        )
    )
    files.write_json(
        spark,
        f"{path}/index.json",
        {"bits": bits, "end_id": end_id, "segment_starts": starts},
        None,
    )
    return TokenFiles.open(spark, path)


def _write_sorted_segments(
    texts: DataFrame, build_blocks: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Write the blocks for each document id range as one ``segment``, numbered in ascending id order.

    Ids are often assigned file by file, so the shuffle is skipped if the input is already range-partitioned.
    This is verified on the written output, because recomputing the input may partition it differently.
    """
    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    partition_id = F.spark_partition_id()
    ranks = _places_of_stretches(texts.select(partition_id, "doc_id"))
    if ranks:
        unshuffled = build_blocks(texts.sortWithinPartitions(*sort_keys))
        blocks = write_table(
            unshuffled.withColumn(
                "segment", lookup_literal(ranks, partition_id).cast("int")
            ),
            path,
        )
        written_ids = blocks.select(
            F.coalesce("segment", F.lit(-1)), F.explode("documents.doc_id")
        )
        if _places_of_stretches(written_ids) == list(range(max(ranks) + 1)):
            return blocks

    # Including the input partition id lets a large group of duplicate rows span several segments.
    repartitioned = (
        texts.withColumn("origin", partition_id)
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
    )
    shuffled = build_blocks(repartitioned.sortWithinPartitions(*sort_keys)).withColumn(
        "segment", partition_id
    )
    return write_table(shuffled, path, replacing_own=bool(ranks))


def _places_of_stretches(ids_by_part: DataFrame) -> list[int]:
    """Return each partition's rank by document id range, or -1 for an empty partition.

    Return an empty list if the ranges overlap or the partitions are too skewed to keep all cores busy.
    """
    ids = ids_by_part.toDF("part", "doc_id")
    key = F.struct("doc_id")
    stats = ids.groupBy("part").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("rows")
    )
    overlaps = F.lag("last").over(Window.orderBy("first")) >= F.col("first")
    partitions = (
        stats.withColumn("overlaps", overlaps)
        .orderBy("first")
        .select("part", "rows", "overlaps")
        .collect()
    )

    rows_per_core = (
        sum(part.rows for part in partitions)
        / ids.sparkSession.sparkContext.defaultParallelism
    )
    if any(
        part.overlaps or part.part < 0 or part.rows > 2 * rows_per_core
        for part in partitions
    ):
        return []
    ranks = {part.part: rank for rank, part in enumerate(partitions)}
    return [
        ranks.get(partition_id, -1)
        for partition_id in range(max(ranks, default=-1) + 1)
    ]


def _pack_token_blocks(
    texts: DataFrame,
    encoder: Broadcast[Encoder],
    bits: int,
    end_id: int,
    block_tokens: int,
) -> DataFrame:
    """Tokenize each partition's texts in order and pack them into blocks with partition-relative offsets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            doc_splits = np.append(
                np.flatnonzero(np.diff(offsets[:-1] // block_tokens, prepend=-1)),
                len(batch),
            )
            token_splits = offsets[doc_splits]
            doc_starts = offsets[:-1] - np.repeat(
                token_splits[:-1], np.diff(doc_splits)
            )
            entries = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "first": doc_starts,
                    "n_tokens": np.diff(offsets),
                }
            )
            yield pa.record_batch(
                {
                    "offset": tokens_written + token_splits[:-1],
                    "end_offset": tokens_written + token_splits[1:],
                    "documents": to_list_array(entries.to_struct_array(), doc_splits),
                    "packed": [
                        pack_bits(block, bits)
                        for block in np.split(ids, token_splits[1:-1])
                    ],
                }
            )
            tokens_written += len(ids)

    entry_type = f"struct<doc_id: {get_column_type(texts, 'doc_id')}, first: long, n_tokens: long>"
    blocks = texts.mapInArrow(
        pack,
        f"offset long, end_offset long, documents array<{entry_type}>, packed binary",
    )
    return blocks.withColumns(
        {
            "first_id": F.array_min("documents.doc_id"),
            "last_id": F.array_max("documents.doc_id"),
        }
    )


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a stored token stream. The last entry of ``segment_starts`` is the total token count."""

    blocks: DataFrame
    bits: int
    end_id: int
    segment_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        limit_arrow_batch_size(spark)
        index = files.read_json(
            spark,
            files.require_path(spark, f"{path}/index.json", "finished token files"),
        )
        return cls(spark.read.parquet(f"{path}/blocks"), **index)

    @property
    def token_count(self) -> int:
        return self.segment_starts[-1]

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the stream offset), ``n_tokens`` and ``ids`` for every document."""
        return self._documents_in(self.blocks)

    def documents_between(self, first_id: object, last_id: object) -> DataFrame:
        """Return :meth:`documents` for an inclusive id range, unpacking only the blocks that overlap it."""
        matching_blocks = self.blocks.filter(
            (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
        )
        return self._documents_in(matching_blocks).filter(
            F.col("doc_id").between(first_id, last_id)
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``start`` and ``ids`` per block for the token range ``[start, stop)``, clipped to the stream."""
        start = max(start, 0)
        first_segment = bisect.bisect_right(self.segment_starts, start) - 1
        last_segment = (
            bisect.bisect_left(self.segment_starts, stop) - 1 if stop > start else -1
        )
        segment = F.col("segment")
        matching_blocks = self.blocks.filter(
            segment.between(first_segment, last_segment)
            & (
                (segment > first_segment)
                | (F.col("end_offset") > start - self.segment_starts[first_segment])
            )
            & (
                (segment < last_segment)
                | (F.col("offset") < stop - self.segment_starts[last_segment])
            )
        )
        begin = F.greatest(self._in_stream("offset"), F.lit(start))
        end = F.least(self._in_stream("end_offset"), F.lit(stop))
        slices = matching_blocks.withColumns(
            {"first": begin - self._in_stream("offset"), "n_tokens": end - begin}
        )
        return self._unpacked(slices).drop("n_tokens")

    def _documents_in(self, blocks: DataFrame) -> DataFrame:
        return self._unpacked(blocks.select("*", F.inline("documents")), "doc_id")

    def _in_stream(self, offset: str) -> Column:
        return lookup_literal(self.segment_starts, F.col("segment")) + F.col(offset)

    def _unpacked(self, slices: DataFrame, *carried: str) -> DataFrame:
        """Unpack ``n_tokens`` ids from index ``first`` of each block, sending only the required bytes to the UDF."""
        bits = self.bits

        def unpack(
            packed: pa.Array, skip_counts: pa.Array, counts: pa.Array
        ) -> pa.Array:
            rows = zip(
                packed.to_pylist(),
                skip_counts.to_pylist(),
                counts.to_pylist(),
                strict=True,
            )
            ids = [
                unpack_bits(buffer, bits, *slice_args) for buffer, *slice_args in rows
            ]
            return to_list_array(
                np.concatenate(ids).astype(np.int32),
                lengths_to_offsets(counts.to_numpy()),
            )

        first, count = F.col("first"), F.col("n_tokens")
        # Every eighth id is byte-aligned.
        skip = first % 8
        first_byte = F.shiftright(first, 3) * bits
        byte_count = F.shiftright((skip + count) * bits + 7, 3)
        payload = F.substring(
            "packed", (first_byte + 1).cast("int"), byte_count.cast("int")
        )
        start = self._in_stream("offset") + first
        inputs = slices.select(
            *carried,
            with_pushdown_barrier(
                start=start, n_tokens=count, held=payload, skipped=skip
            ),
        )
        ids = F.arrow_udf(unpack, "array<int>")("held", "skipped", "n_tokens")
        return inputs.select(*carried, "start", "n_tokens", ids.alias("ids"))
