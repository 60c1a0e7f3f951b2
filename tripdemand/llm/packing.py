"""Pack tokenised documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into window-sized chunks and one remainder. The packing plan is built from the histogram of
chunk lengths, which has at most one entry per possible length regardless of corpus size. Each iteration combines
the longest remaining chunk with the multiset of lengths that best fills its window, and repeats that pattern for
as many windows as the counts allow. A chunk's position is then derived from its length and its rank among chunks
of that length.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.functions.columns import explode_rows, quoted
from tripdemand.llm.batches import (
    to_binary_array,
    to_list_array,
    parent_indices,
    ragged_bytes,
    ragged_values,
    ranges,
    cumcount,
    sanitize_text,
    broadcast_model,
)
from tripdemand.llm.bit_codes import min_bit_width, unsigned_type
from tripdemand.llm.joins import broadcast_if_small
from tripdemand.llm.rows import get_column_type
from tripdemand.llm.storage import materialize
from tripdemand.llm.tokenizing import Encoder


class PlacementRun(NamedTuple):
    """Placement of ``count`` chunks of one ``length``, starting at ``first_rank``, in the concatenated sequences.

    The first chunk is at ``position``. Chunks form contiguous groups of size ``together`` that start a window apart.
    """

    length: int
    first_rank: int
    count: int
    together: int
    position: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack all tokens into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, a zero-based
    ``sequence_id``, ``offset`` in the sequence, ``ids`` and ``ids_crc32`` (the checksum of the ids as little-endian
    32-bit integers). Sequences have no gaps. If even the best packing pattern would exceed the ``max_padding``
    fraction, its chunks are instead concatenated and split again at sequence boundaries. Only the last sequence can
    therefore have more padding; with ``max_padding=1`` remainders are never split.

    Null text is treated as empty and yields only the end id. Null ids and duplicate rows are packed normally, and
    chunks of equal length are placed in input order. Other columns are ignored. Empty input gives empty output.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path)
    id_type = unsigned_type(min_bit_width(encoder.id_count(end_id)))
    texts = docs.select(
        quoted(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    chunks = materialize(
        _split_into_chunks(
            texts, broadcast_model(spark, encoder), window, end_id, id_type
        ),
        "token-pieces",
    )

    # Chunks are ranked per partition and only counts are summed, which avoids a skewed shuffle on common lengths.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("origin")
    ) - F.col("count")
    chunk_counts = materialize(
        chunks.groupBy("length", "origin").count().withColumn("earlier", rank_offset),
        "piece-counts",
    )
    histogram = dict(chunk_counts.groupBy("length").agg(F.sum("count")).collect())
    runs = np.array(
        plan_windows(histogram, window, int(window * max_padding)), np.int64
    ).reshape(-1, len(PlacementRun._fields))
    plan = spark.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, runs.T, strict=True)))
    )

    index = F.col("earlier") + F.col("rank") - F.col("first_rank")
    ranked = chunks.join(
        broadcast_if_small(chunk_counts.drop("count")), ["length", "origin"]
    )
    planned = ranked.join(broadcast_if_small(plan), "length").filter(
        index.between(0, F.col("count") - 1)
    )
    group = F.call_function("div", index, F.col("together"))
    index_in_group = index % F.col("together")
    positioned = planned.withColumn(
        "position",
        F.col("position") + group * window + index_in_group * F.col("length"),
    )
    return _split_at_sequence_boundaries(positioned, window, id_type)


def assemble_sequences(
    chunks: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` padded to ``window``, ``n_tokens``, ``piece_offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), (window - F.col("n_tokens")).cast("int"))
    ids = F.concat(F.flatten("pieces.ids"), padding)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths from ``length_counts`` with the largest sum not exceeding ``capacity``.

    Bit ``n`` of ``reachable`` is set if the lengths seen so far can sum to ``n``. Longer lengths are tried first and
    the search stops at an exact fit, which saves short chunks for windows that are harder to fill.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= capacity), reverse=True
    ):
        if reachable >> capacity:
            break
        history.append((length, reachable))
        for _ in range(min(length_counts[length], capacity // length)):
            reachable = (reachable | reachable << length) & capacity_mask

    subset: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            subset[length] += 1
            total -= length
    return subset


def plan_windows(
    histogram: Mapping[int, int], window: int, max_slack: int
) -> list[PlacementRun]:
    """Plan the placement of all chunks in a length histogram. Patterns over ``max_slack`` are concatenated last."""
    remaining = Counter(histogram)
    placed: Counter[int] = Counter()
    runs, position = [], 0
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, window - max(remaining)
        )
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining -= Counter(
            {length: count * num_windows for length, count in pattern.items()}
        )
        if window - sum(pattern.elements()) > max_slack:
            continue
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append(
                PlacementRun(
                    length,
                    placed[length],
                    count * num_windows,
                    count,
                    position + offset,
                )
            )
            placed[length] += count * num_windows
            offset += length * count
        position += num_windows * window

    for length, count in sorted((Counter(histogram) - placed).items(), reverse=True):
        runs.append(PlacementRun(length, placed[length], count, count, position))
        position += length * count
    return runs


def _split_into_chunks(
    texts: DataFrame,
    encoder: Broadcast[Encoder],
    window: int,
    end_id: int,
    id_type: np.dtype,
) -> DataFrame:
    """Tokenise texts into chunks of at most ``window`` tokens.

    ``origin`` is a chunk's partition id, and ``rank`` is its index among equal-length chunks in that partition.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_counts = np.zeros(window + 1, np.int64)
        for batch in batches:
            ids, doc_offsets = encoder.value.encode(batch["text"], end_id)
            chunk_counts = -(-np.diff(doc_offsets) // window)
            doc_index = parent_indices(chunk_counts)
            start = ranges(0, chunk_counts) * window
            chunk_offsets = np.append(doc_offsets[doc_index] + start, len(ids))
            lengths = np.diff(chunk_offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "doc_tokens": np.diff(doc_offsets)[doc_index],
                    "start": start,
                    "length": lengths,
                    "rank": length_counts[lengths] + cumcount(lengths),
                    "id_bytes": to_binary_array(ids.astype(id_type), chunk_offsets),
                }
            )
            length_counts += np.bincount(lengths, minlength=window + 1)

    doc_schema = f"doc_id {get_column_type(texts, 'doc_id')}, doc_tokens long"
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        f"{doc_schema}, start long, length long, rank long, id_bytes binary",
    )
    return chunks.withColumn("origin", F.spark_partition_id())


def _split_at_sequence_boundaries(
    chunks: DataFrame, window: int, id_type: np.dtype
) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting any chunk that crosses a sequence boundary."""

    def unpack_ids(id_bytes: pa.Array) -> pa.Array:
        data, offsets = ragged_bytes(id_bytes)
        return to_list_array(
            data.view(id_type).astype(np.int32), offsets // id_type.itemsize
        )

    def compute_checksum(id_bytes: pa.Array) -> pa.Array:
        ids, offsets = ragged_values(unpack_ids(id_bytes))
        unsigned = ids.astype("<u4")
        return pa.array(
            [
                zlib.crc32(unsigned[start:stop])
                for start, stop in itertools.pairwise(offsets)
            ],
            pa.int64(),
        )

    head_length = F.least("length", window - F.col("position") % window)
    head = {"skipped": F.lit(0).cast("long"), "taken": head_length}
    tail = {"skipped": head_length, "taken": F.col("length") - head_length}
    slice_start = F.col("skipped")
    slice_length = F.col("taken")
    position = F.col("position") + slice_start
    id_width = id_type.itemsize
    id_bytes = F.substring(
        "id_bytes",
        (slice_start * id_width + 1).cast("int"),
        (slice_length * id_width).cast("int"),
    )
    return (
        chunks.select("*", explode_rows([head, tail]))
        .filter(slice_length > 0)
        .select(
            "doc_id",
            (F.col("start") + slice_start).alias("start"),
            slice_length.alias("length"),
            F.arrow_udf(compute_checksum, "long")(id_bytes).alias("ids_crc32"),
            "doc_tokens",
            F.call_function("div", position, F.lit(window)).alias("sequence_id"),
            (position % window).alias("offset"),
            F.arrow_udf(unpack_ids, "array<int>")(id_bytes).alias("ids"),
        )
    )
