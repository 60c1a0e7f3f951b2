"""Word shingle sets, their bottom-k sketches, and estimated and exact Jaccard similarity."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdemand.llm.batches import to_list_array, parent_indices, ragged_values
from tripdemand.llm.words import WordBatch

BITMAP_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingles are the distinct n-grams of ``shingle_words``
    words; a shorter text is a single shingle. Two texts are near duplicates if their Jaccard similarity is at least
    ``percent`` percent. The sketch filter's false-negative probability is below ``miss_probability``.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")
        if self.min_hits == 0:
            raise ValueError(
                f"Sketches of {self.sketch_size} values are too small for {self.percent} percent"
            )

    @property
    def min_hits(self) -> int:
        """Minimum number of hashes in a full union sketch that two texts must share to be a candidate pair."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return sum(
            cumulative_prob <= self.miss_probability
            for cumulative_prob in itertools.accumulate(pmf)
        )

    def sketch(self, text: Column) -> Column:
        """Return the ``size``, 128-bit ``digest`` and bottom-k ``sketch`` of a text's shingle set."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hash_sets = self._hashed_sets(texts)
            fields = {
                "size": pa.array([len(hashes) for hashes in hash_sets], pa.int64()),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets],
                    pa.binary(),
                ),
                "sketch": pa.array(
                    [hashes[: self.sketch_size] for hashes in hash_sets],
                    pa.list_(pa.int64()),
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        return F.arrow_udf(
            compute_sketches, "size long, digest binary, sketch array<long>"
        )(text)

    def all_hashes(self, text: Column) -> Column:
        """Return all distinct shingle hashes of a text."""

        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(self._hashed_sets(texts), pa.list_(pa.int64()))

        return F.arrow_udf(hash_shingles, "array<long>")(text)

    def may_be_alike(self, left: Column, right: Column) -> Column:
        """Check whether two sketches form a candidate pair, based on estimated Jaccard similarity.

        The smallest hashes across both sketches are a random sample of the union of the two shingle sets.
        """
        union_sketch = F.slice(
            F.sort_array(F.array_union(left, right)), 1, self.sketch_size
        )
        hits = F.size(F.array_intersect(union_sketch, F.array_intersect(left, right)))
        return hits * self.sketch_size >= F.size(union_sketch) * self.min_hits

    def are_alike(self, left: Column, right: Column) -> Column:
        """Check whether two texts meet the threshold, using exact Jaccard similarity on unhashed shingles."""

        def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = zip(
                left_texts.cast(pa.binary()).to_pylist(),
                right_texts.cast(pa.binary()).to_pylist(),
                strict=True,
            )
            return pa.array(
                [self._alike(*map(self._shingles, pair)) for pair in pairs], pa.bool_()
            )

        return F.arrow_udf(compare, "boolean")(left, right)

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = WordBatch.of(pc.ascii_lower(texts)).shingle_hashes(
            self.shingle_words
        )
        sorted_hashes = (
            np.sort(hashes[start:stop].view(np.int64))
            for start, stop in itertools.pairwise(offsets)
        )
        return [
            np.append(values[:1], values[1:][values[1:] != values[:-1]])
            for values in sorted_hashes
        ]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def _alike(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


def parity_bitmap(hashes: Column) -> Column:
    """Encode a set as a bitmap in which each hash toggles one bit (Sandes, Teodoro and Melo, 2020)."""
    num_bits = 64 * BITMAP_WORDS

    def build_bitmaps(hash_sets: pa.Array) -> pa.Array:
        values, offsets = ragged_values(hash_sets)
        parity_bits = np.zeros(len(hash_sets) * num_bits, np.uint8)
        np.bitwise_xor.at(
            parity_bits,
            parent_indices(np.diff(offsets)) * num_bits + values % num_bits,
            1,
        )
        return to_list_array(
            np.packbits(parity_bits).view(np.int64),
            np.arange(len(hash_sets) + 1) * BITMAP_WORDS,
        )

    return F.arrow_udf(build_bitmaps, "array<long>")(hashes)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size from two parity bitmaps. Shared shingles cancel out."""
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in range(BITMAP_WORDS)
    )
