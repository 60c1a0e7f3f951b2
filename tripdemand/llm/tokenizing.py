"""Tokenization with the ``tokenizers`` library, using a word cache to avoid re-encoding recently seen words."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tripdemand.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    ragged_bytes,
    ragged_values,
    ranges,
)
from tripdemand.llm.words import combine_hashes

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# The cache slots and id pool together use about 80 MB per Python worker.
CACHE_SLOT_BITS = 21
CACHED_IDS = 8_000_000

_KEY_BYTES = 15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 32

# Working arrays of this length fit in the CPU cache, and their memory is reused instead of remapped.
_WORDS_PER_STEP = 32_768

# A space followed by Latin or Cyrillic letters, which are classified as letters in every Unicode version.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-žА-я]+$"

# Synthetic text for detecting whether tokenization depends on context across word boundaries.
_PROBE = "One two,  three.\nIt's a-b, don't 4 5!\n\n\tsix é ?\n x.,y "

Ragged = tuple[np.ndarray, np.ndarray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


class Encoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Typical BPE tokenizers encode each word independently, so texts are split at word boundaries and each
    word's ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " ".join(
            [
                _PROBE,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        data, offsets = ragged_bytes(pa.array([probe]))
        per_word_ids, _ = _encode_each(
            self.tokenizer, to_binary_array(data, _find_word_offsets(data, offsets))
        )
        self._by_word = np.array_equal(per_word_ids, self.encode_one(probe))

    def id_count(self, end_id: int) -> int:
        """Return the largest possible token id, including ``end_id``, plus one."""
        return max(end_id, *self.tokenizer.get_vocab().values()) + 1

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode non-null texts as a ragged array of ids, appending ``end_id`` to each text if given."""
        if self._by_word:
            data, text_offsets = ragged_bytes(texts)
            word_offsets = _find_word_offsets(data, text_offsets)
            ids, offsets = self._cache.ids_of(data, word_offsets, self._encode_words)
            offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        else:
            ids, offsets = _encode_each(self.tokenizer, texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _encode_words(self) -> Callable[[pa.Array], Ragged]:
        if _ByteLevelWordEncoder.suits(self.tokenizer):
            return _ByteLevelWordEncoder(self.tokenizer).encode
        return partial(_encode_each, self.tokenizer)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    strings = texts.cast(pa.large_string()).to_pylist()
    batches = (
        strings[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(strings), _TEXTS_PER_CALL)
    )
    ids = [
        result.ids
        for batch in batches
        for result in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return (
        np.fromiter(itertools.chain.from_iterable(ids), np.int32, offsets[-1]),
        offsets,
    )


class _ByteLevelWordEncoder:
    """Batch-encodes words with a byte-level BPE, much faster than one tokenizer call per word.

    A space followed by letters is a single pre-token, so such words skip regex splitting and are concatenated
    before encoding. Word boundaries are then recovered from the byte length of each token.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = self._unsplit.get_vocab()
        self._bytes_per_id = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._bytes_per_id[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(model, models.BPE)
            and not (
                model.ignore_merges
                or model.end_of_word_suffix
                or model.continuing_subword_prefix
            )
            and not any(token.content.strip().isalpha() for token in added_tokens)
        )

    def encode(self, words: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        data, offsets = ragged_bytes(words.filter(is_plain))
        ids, _ = _encode_each(
            self._unsplit,
            to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])),
        )
        token_byte_offsets = lengths_to_offsets(self._bytes_per_id[ids])
        id_offsets = np.searchsorted(token_byte_offsets, offsets)
        if not np.array_equal(
            token_byte_offsets.take(id_offsets, mode="clip"), offsets
        ):
            return _encode_each(self._tokenizer, words)

        fallback_ids = to_list_array(
            *_encode_each(self._tokenizer, words.filter(~is_plain))
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return ragged_values(
            pa.concat_arrays([to_list_array(ids, id_offsets), fallback_ids]).take(
                indices
            )
        )


class _WordCache:
    """A direct-mapped cache from short words to token ids, with vectorized lookups.

    Each key packs the word into two 64-bit integers, with its length in the last byte, so there are no false hits.
    A slot holds a key plus the offset and count of its ids in a shared pool. The cache is cleared on pool overflow.
    """

    def __init__(self) -> None:
        self._slots = np.zeros((1 << CACHE_SLOT_BITS, 3), np.uint64)
        self._pool = np.empty(CACHED_IDS, np.int32)
        self._used = 0

    def ids_of(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Return a ragged array of ids for non-empty words, calling ``encode`` on deduplicated cache misses."""
        chunks = (
            offsets[start : start + _WORDS_PER_STEP + 1]
            for start in range(0, len(offsets), _WORDS_PER_STEP)
        )
        results = [
            self._look_up(data[chunk[0] : chunk[-1]], chunk - chunk[0], encode)
            for chunk in chunks
        ]
        ids, counts = map(np.concatenate, zip(*results, strict=True))
        return ids, lengths_to_offsets(counts)

    def _look_up(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], Ragged],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word."""
        if self._used > CACHED_IDS:
            self._slots[:] = self._used = 0
        low, high = self._keys(data, offsets)
        slots = (combine_hashes(high, low) >> np.uint64(64 - CACHE_SLOT_BITS)).view(
            np.int64
        )
        entries = self._slots.take(slots, axis=0)
        pool_refs = entries[:, 2].astype(np.int64)

        misses = np.flatnonzero((entries[:, 0] != low) | (entries[:, 1] != high))
        missed_words = to_binary_array(data, offsets).take(misses).dictionary_encode()
        pool_refs[misses] = self._pooled(*encode(missed_words.dictionary))[
            missed_words.indices.to_numpy()
        ]
        inserts = misses[offsets[misses + 1] - offsets[misses] <= _KEY_BYTES]
        self._slots[slots[inserts]] = np.column_stack(
            (low[inserts], high[inserts], pool_refs[inserts].view(np.uint64))
        )

        counts = pool_refs & 0xFFFFFFFF
        return self._pool.take(ranges(pool_refs >> 32, counts)), counts

    def _keys(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = offsets[:-1]
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=1
        )
        low = uint64_windows[starts] & _LOW_BYTES.take(lengths, mode="clip")
        high = uint64_windows[starts + 8] & _LOW_BYTES[:8].take(
            lengths - 8, mode="clip"
        )
        return low, high | (lengths << 56).view(np.uint64)

    def _pooled(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append ragged ids to the pool and return each item's offset (upper 32 bits) and length (lower 32 bits)."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool[:start], (0, len(ids)))
        self._pool[start : self._used] = ids
        return (start + offsets[:-1]) << 32 | np.diff(offsets)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets in UTF-8 texts, splitting before whitespace runs and between a word and its punctuation."""
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ends_non_whitespace_char(before) & _is_space_or_newline(after)
    # Split before punctuation in the range "!" to "." that follows an ASCII letter of either case.
    is_boundary[1:-1] |= ((before | 0x20) - ord("a") < 26) & (
        after - ord("!") <= ord(".") - ord("!")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to end a non-whitespace character."""
    mask = (data > 0x20) & (data < 0x7F)
    # These lead bytes never start whitespace: two-byte characters from U+00C0, three-byte ones from U+4000.
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    return mask
