"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripdemand.llm.batches import lengths_to_offsets, ranges

# 2**64 divided by the golden ratio: an odd multiplier that mixes low bits into high bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _MULTIPLIER + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words, split on ASCII whitespace. Context-independent operations run on ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    text_index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(pc.binary_length(word_lists.flatten()), 0)
        encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
        text_index = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        counts = np.bincount(text_index, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_index, counts)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the regex ``pattern``."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[self.ids]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word ``values`` within each text, returning 0 for texts with no words."""
        return np.bincount(self.text_index, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def phrase_hashes(self, word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        positions = ranges(
            lengths_to_offsets(self.counts + ngram_size)[:-1], self.counts
        )
        padded = np.zeros(len(self.ids) + ngram_size * len(self.counts), np.uint64)
        padded[positions] = word_hashes
        hashes = padded
        for shift in range(1, ngram_size):
            hashes = combine_hashes(hashes[:-1], padded[shift:])
        return hashes[positions]

    def shingle_hashes(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ragged shingle hashes. A text under ``ngram_size`` words has one shingle, or none if empty."""
        hashes = self.phrase_hashes(hash_strings(self.vocabulary)[self.ids], ngram_size)
        shingle_counts = np.maximum(
            self.counts - ngram_size + 1, np.minimum(self.counts, 1)
        )
        return hashes[
            ranges(lengths_to_offsets(self.counts)[:-1], shingle_counts)
        ], lengths_to_offsets(shingle_counts)

    def repeat_distances(self, hashes: np.ndarray) -> np.ndarray:
        """Return the distance in words to each hash's previous occurrence in the same text, or 0 if there is none."""
        keys = combine_hashes(self.text_index.astype(np.uint64), hashes)
        order = np.argsort(keys, kind="stable")
        distances = np.zeros(len(keys), np.int64)
        distances[order[1:]] = np.where(np.diff(keys[order]) == 0, np.diff(order), 0)
        return distances
