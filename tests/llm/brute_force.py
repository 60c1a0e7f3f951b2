"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import functools
import itertools
import re
import string
from collections import defaultdict
from collections.abc import Sequence

from tokenizers import Tokenizer

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

tokenizer = functools.cache(Tokenizer.from_file)


def token_ids(path: str, text: str | None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def shingles(text: str | None, length: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    } - {()}


def components(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicate_components(
    texts: Sequence[str | None], threshold_pct: int = 75, shingle_size: int = 5
) -> list[int]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return components(len(texts), edges)


def sequence_lengths(pieces: Sequence[dict]) -> list[int]:
    """Return the token count of each packed sequence, asserting that sequence ids and offsets are contiguous."""
    lengths: dict[int, int] = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]
