"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders et al., 2013).

1. Each partition sends short fingerprints of its texts, sorted and compressed to about twelve bits each,
   to the owners of their hash ranges. A fingerprint is sent once, regardless of how many rows share it.
2. Each owner replies to every message with a bitmap of the fingerprints that also appear in other messages.
3. Only rows flagged in a bitmap or repeated within their partition are duplicate candidates. Their texts are
   shuffled and compared byte by byte to eliminate false positives from hash collisions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted, make_struct
from tripdemand.llm.batches import limit_arrow_batch_size, to_list_array, ragged_bytes
from tripdemand.llm.bit_codes import golomb_decode, golomb_encode
from tripdemand.llm.joins import salted_join, prefiltered_join
from tripdemand.llm.rows import apply_dedup_decisions, row_key, get_column_type
from tripdemand.llm.storage import materialize
from tripdemand.session import get_fixed_partition_count

ROWS_PER_SENDER = 250_000
FINGERPRINTS_PER_OWNER = 2_000_000
MAX_BROADCAST_BITMAP_BYTES = 32 << 20

_REPLY_OVERHEAD_BYTES = 64


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    spare_bits: int = 10,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the row with the largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256``
    of the lowercased text. About one in ``2 ** spare_bits`` unique texts is a false positive that needs a full
    comparison; this does not affect the result.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort lowest.
    Repeated rows are counted individually, and exactly one row per group is kept even if several share the
    largest id. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_dedup_decisions(docs, id_column, text_column, spare_bits).drop(
        "row_key"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    spare_bits: int = 10,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return apply_dedup_decisions(
        docs,
        row_key(id_column, text_column),
        _compute_dedup_decisions(docs, id_column, text_column, spare_bits),
    )


def _compute_dedup_decisions(
    docs: DataFrame, id_column: str, text_column: str, spare_bits: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key(id_column, text_column),
        F.coalesce(quoted(text_column), F.lit("")).alias("text"),
    )
    rows = _mark_candidates(texts, spare_bits)
    groups = _verified_groups(texts, rows.filter("suspect"))

    sizes = groups.select("sha256", "group_size")
    candidates = salted_join(
        rows.filter("suspect"),
        groups,
        "sha256",
        sizes=sizes,
        spread_by="place",
        how="left",
    )
    canonical = F.coalesce(
        "keeper", make_struct(id=F.col("row_key.id"), place=F.col("place"))
    )
    return candidates.unionByName(
        rows.filter(~F.col("suspect")), allowMissingColumns=True
    ).select(
        F.col("row_key.id").alias("doc_id"),
        canonical["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical["place"] == F.col("place")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "row_key",
    )


def _mark_candidates(texts: DataFrame, spare_bits: int) -> DataFrame:
    """Exchange fingerprints and return each row's ``row_key``, ``sha256``, unique ``place`` and ``suspect`` flag.

    Messages are materialized together with their source rows, so bitmaps can still be joined back to those rows
    if the sender's executor is lost. Owners read only the encoded fingerprints.
    """
    row_count = texts.count()
    num_owners = max(
        get_fixed_partition_count(texts.sparkSession),
        math.ceil(row_count / FINGERPRINTS_PER_OWNER),
    )
    sender = _FingerprintSender(
        num_owners, owner_range=max(1, math.ceil(row_count / num_owners)) << spare_bits
    )
    member_type = f"struct<row_key: {get_column_type(texts, 'row_key')}, sha256: binary, slot: long, repeated: boolean>"
    encoded = texts.mapInArrow(
        sender.send,
        f"owner long, count long, coded binary, members array<{member_type}>",
    )
    messages = materialize(
        encoded.withColumn("message", F.monotonically_increasing_id()),
        "fingerprint-messages",
    )

    by_owner = messages.select("owner", "message", "count", "coded").groupBy("owner")
    bitmaps = materialize(
        by_owner.applyInArrow(
            _build_collision_bitmaps, "message long, bitmap array<long>"
        ),
        "duplicate-bitmaps",
    )
    can_broadcast = (
        row_count // 8 + _REPLY_OVERHEAD_BYTES * bitmaps.count()
        <= MAX_BROADCAST_BITMAP_BYTES
    )
    joined = messages.join(
        bitmaps.hint("broadcast" if can_broadcast else "shuffle_merge"), "message"
    )

    slot = F.col("member.slot").cast("int")
    has_collision = F.getbit(F.get("bitmap", F.shiftright(slot, 6)), slot % 64) == 1
    return joined.select(
        "message", "bitmap", F.posexplode("members").alias("index", "member")
    ).select(
        "member.row_key",
        "member.sha256",
        F.struct("message", "index").alias("place"),
        (has_collision | F.col("member.repeated")).alias("suspect"),
    )


def _verified_groups(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return groups of byte-identical candidates, keyed by ``sha256``. Each task shuffles a given text only once."""
    candidate_keys = materialize(
        candidates.groupBy("row_key").agg(F.max("place").alias("place")), "suspects"
    )
    candidate_texts = prefiltered_join(texts, candidate_keys, "row_key").select(
        F.arrow_udf(_normalize_texts, "binary")("text").alias("bytes"),
        make_struct(id=F.col("row_key.id"), place=F.col("place")).alias("candidate"),
    )
    groups = candidate_texts.groupBy("bytes").agg(
        F.max("candidate").alias("keeper"), F.count("*").alias("group_size")
    )
    hashed_groups = groups.select(
        F.unhex(F.sha2("bytes", 256)).alias("sha256"), "keeper", "group_size"
    )
    return materialize(
        hashed_groups.filter(F.col("group_size") > 1), "duplicate-groups"
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary())


def _unique_with_counts(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values, first-occurrence indices, inverse indices and counts."""
    return np.unique(values, return_index=True, return_inverse=True, return_counts=True)


@dataclass(frozen=True)
class _FingerprintSender:
    """Range-partitions fingerprints in ``[0, owners * owner_range)``, with one contiguous range per owner."""

    owners: int
    owner_range: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one message per owner for every ``ROWS_PER_SENDER`` rows of a partition."""
        buffer, buffered_rows = [], 0
        for batch in batches:
            digests = [
                hashlib.sha256(text).digest()
                for text in _normalize_texts(batch["text"]).to_pylist()
            ]
            # Copy the keys so the Arrow buffer they share with the texts can be freed.
            keys = batch["row_key"].take(np.arange(len(batch)))
            buffer.append(
                pa.record_batch(
                    {"row_key": keys, "sha256": pa.array(digests, pa.binary())}
                )
            )
            buffered_rows += len(batch)
            if buffered_rows >= ROWS_PER_SENDER:
                yield self._messages(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield self._messages(pa.concat_batches(buffer))

    def _messages(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        hash_prefixes = ragged_bytes(rows["sha256"])[0].view("<i8")[::4]
        fingerprints = hash_prefixes % (self.owners * self.owner_range)
        order = np.argsort(fingerprints)
        distinct, first_row, slot, row_counts = _unique_with_counts(fingerprints[order])
        owners, first_slot, message_index, counts = _unique_with_counts(
            distinct // self.owner_range
        )

        members = rows.take(order)
        members = members.append_column(
            "slot", pa.array(slot - first_slot[message_index[slot]])
        )
        members = members.append_column("repeated", pa.array(row_counts[slot] > 1))
        encoded = [
            golomb_encode(chunk)
            for chunk in np.split(distinct % self.owner_range, first_slot[1:])
        ]
        by_message = to_list_array(
            members.to_struct_array(), np.append(first_row[first_slot], len(rows))
        )
        return pa.record_batch(
            {"owner": owners, "count": counts, "coded": encoded, "members": by_message}
        )


def _build_collision_bitmaps(inbox: pa.Table) -> pa.Table:
    """Build a bitmap for each of an owner's messages, marking fingerprints that also appear in another message."""
    fingerprints = list(
        map(golomb_decode, inbox["coded"].to_pylist(), inbox["count"].to_pylist())
    )
    _, _, inverse, sender_counts = _unique_with_counts(np.concatenate(fingerprints))
    bitmaps = []
    for mask in np.split(
        sender_counts[inverse] > 1, np.cumsum(inbox["count"].to_numpy())[:-1]
    ):
        bitmaps.append(
            np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view(
                "<i8"
            )
        )
    return pa.table(
        {"message": inbox["message"], "bitmap": pa.array(bitmaps, pa.list_(pa.int64()))}
    )
