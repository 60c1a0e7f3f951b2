"""Tests that per-word and split-and-merge encoding match tokenizing the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpus import documents, make_edge_case_documents
from tripdemand.llm import tokenizing
from tripdemand.llm.tokenizing import Encoder
from tripdemand.llm.tree_encoding import (
    EncodedSpan,
    merge_spans,
    decode_documents,
    encode_documents,
    split_into_leaves,
    broadcast_tokenizer,
)

# Synthetic fragments designed to expose tokenization differences at split boundaries.
FRAGMENTS = (
    *"a ab the ing 's 're ' ! ... 7 é e\u0301 \u0316 \u0301 Σ İ ß 漢 🙂 \u1100 \u1161 \u11a8".split(),
    *(" ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u3000", "\u0085", "\x00", "\x1c"),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>"),
)
repeated_fragments = st.builds(
    str.__mul__,
    st.sampled_from(FRAGMENTS),
    st.sampled_from([1, 1, 1, 1, 2, 3, 50, 333]),
)
edge_case_texts = st.lists(repeated_fragments | st.text(max_size=4), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder(any_tokenizer):
    return Encoder(any_tokenizer)


def encode_by_splitting(encoder, text, leaf_chars, encode_fn=None):
    leaves = [
        EncodedSpan(leaf, encoder.encode_one(leaf))
        for leaf in split_into_leaves(text, leaf_chars)
    ]
    return merge_spans(leaves, encode_fn or encoder.encode_one).ids.tolist()


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(edge_case_texts, max_size=3))
def test_per_word_encoding_matches_full_text_encoding(encoder, any_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=0)
    actual = [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [[*token_ids(any_tokenizer, text), 0] for text in texts]


def test_cache_is_bounded_and_handles_slot_collisions_and_shared_prefixes(
    byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHE_SLOT_BITS", 4)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 500)
    encoder = Encoder(byte_tokenizer)
    for suffix in [*"0123456789", "", "\x00"] * 4:
        text = " ".join(
            "abcdefghijklmnopqrst"[:length] + suffix for length in range(20)
        )
        assert encoder.encode(pa.array([text]))[0].tolist() == token_ids(
            byte_tokenizer, text
        )
        assert len(encoder._cache._pool) < 1_000


def test_prepend_normalizer_falls_back_to_full_text_encoding(byte_tokenizer, tmp_path):
    prepend_tokenizer = Tokenizer.from_file(byte_tokenizer)
    prepend_tokenizer.normalizer = normalizers.Prepend("#")
    prepend_tokenizer.enable_truncation(2)
    prepend_tokenizer.save(f"{tmp_path}/marking.json")
    ids, _ = Encoder(f"{tmp_path}/marking.json").encode(pa.array(["three more words"]))
    assert ids.tolist() == token_ids(byte_tokenizer, "#three more words")


@settings(deadline=None, database=None, max_examples=150)
@given(text=edge_case_texts, leaf_chars=st.sampled_from([7, 150, 600]))
def test_merged_spans_match_full_text_encoding(
    encoder, any_tokenizer, text, leaf_chars
):
    assert encode_by_splitting(encoder, text, leaf_chars) == token_ids(
        any_tokenizer, text
    )


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5_001,
        "x" + "ab" * 3_000,
        "a" + "\u0316" * 2_000 + "\u0301",
        f"a{' ' * 3_000}b",
    ],
    ids=len,
)
def test_merge_window_expands_to_cover_boundary_effects(encoder, any_tokenizer, text):
    assert encode_by_splitting(encoder, text, 700) == token_ids(any_tokenizer, text)


def test_typical_merges_reencode_small_fraction_of_text(encoder):
    text = " ".join(f"word{i}" for i in range(10_000))
    window_sizes = []
    encode_by_splitting(
        encoder,
        text,
        16_384,
        lambda window: window_sizes.append(len(window)) or encoder.encode_one(window),
    )
    assert 0 < sum(window_sizes) < len(text) / 10


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, many_partitions, any_tokenizer
):
    texts, ids = make_edge_case_documents()
    texts, ids = [*texts, "<|endoftext|> " * 300], [*ids, 999]
    tokenizer_bc = broadcast_tokenizer(spark, any_tokenizer)
    encoded = encode_documents(
        documents(spark, texts, ids), tokenizer_bc, leaf_chars=1_000
    )
    expected = [
        (doc_id, token_ids(any_tokenizer, text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    decoded = [
        (*row, tokenizer(any_tokenizer).decode(row[1], skip_special_tokens=False))
        for row in expected
    ]
    assert_same_rows(collect_tuples(decode_documents(encoded, tokenizer_bc)), decoded)


def test_round_trip_preserves_valid_utf8_and_replaces_invalid_bytes(
    spark, byte_tokenizer
):
    raw = samples.columns(
        spark, doc_id=[1, 2], text=["Ünï\n\n cöde 🙂 ".encode() * 99, b"bad \xff byte"]
    )
    tokenizer_bc = broadcast_tokenizer(spark, byte_tokenizer)
    encoded = encode_documents(
        raw.withColumn("text", F.col("text").cast("string")),
        tokenizer_bc,
        leaf_chars=100,
    )
    actual = dict(collect_tuples(decode_documents(encoded, tokenizer_bc).drop("ids")))
    assert actual == {1: "Ünï\n\n cöde 🙂 " * 99, 2: "bad \ufffd byte"}


def test_empty_input_returns_no_rows_and_null_token_ids_decode_to_null(
    spark, byte_tokenizer
):
    tokenizer_bc = broadcast_tokenizer(spark, byte_tokenizer)
    assert (
        collect_tuples(
            decode_documents(
                encode_documents(documents(spark, []), tokenizer_bc), tokenizer_bc
            )
        )
        == []
    )
    decoded = decode_documents(samples.columns(spark, ids=[None, [0]]), tokenizer_bc)
    assert collect_tuples(decoded) == [(None, None), ([0], "!")]
