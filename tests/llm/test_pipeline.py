"""Tests that each pipeline stage drops exactly the rows seeded for it, regardless of the rest of its input."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import collect_dicts, collect_tuples
from tests.llm.brute_force import sequence_lengths, token_ids
from tests.llm.corpus import LANGUAGES, documents, replace_random_words, junk, prose
from tripdemand.llm.storage import materialize

CLEAN_DOC_COUNT = 150


@pytest.fixture(scope="module")
def planted():
    """Return (id, text, language) rows keyed by the stage that should drop them, or by ``clean`` if none should.

    Exact duplicates have ids no larger than their originals, and near duplicates have larger ids.
    """
    rng = random.Random(1)
    langs = list(LANGUAGES) * (CLEAN_DOC_COUNT // 3)
    clean = [
        (doc_id, prose(rng, rng.randint(60, 300), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    multilingual_text = " ".join(
        prose(rng, words, lang)
        for lang, words in {"south": 400, "north": 330, "east": 230}.items()
    )
    edge_cases = [
        (500, prose(rng, 30_000), "south"),
        (501, prose(rng, 99), None),
        (None, prose(rng, 99), None),
    ]
    empty_docs = [(1_100, None, None), (1_101, "", "east")]
    return {
        "clean": clean + edge_cases,
        "quality": [(1_000 + i, junk(rng, 120), "south") for i in range(40)]
        + empty_docs,
        "language": [(2_000, multilingual_text, None)],
        "exact_dedup": [(-1, *clean[0][1:]), (-2, *clean[0][1:]), clean[1]],
        "near_dedup": [
            (3_000 + i, replace_random_words(rng, clean[2][1], 1), clean[2][2])
            for i in range(9)
        ],
    }


def table(spark, rows):
    ids, texts, langs = zip(*rows, strict=True) if rows else ((), (), ())
    return documents(spark, texts, ids, lang=pa.array(langs, pa.string()))


def test_stages_drop_expected_rows_and_pack_the_remainder(
    spark, planted, byte_tokenizer
):
    remaining = dict(planted)
    docs = input_df = table(spark, [row for rows in remaining.values() for row in rows])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, ""), name)
        del remaining[name]
        expected = [row for rows in remaining.values() for row in rows]
        assert docs.dtypes == input_df.dtypes
        assert sorted(
            collect_tuples(docs.select("doc_id", "text", "lang")), key=repr
        ) == sorted(expected, key=repr), name

    pieces = sorted(
        collect_dicts(pack(spark, docs, "")), key=lambda piece: piece["start"]
    )
    assert max(sequence_lengths(pieces)) == 1024
    for doc_id, text, _ in planted["clean"]:
        packed = [
            token
            for piece in pieces
            if piece["doc_id"] == doc_id
            for token in piece["ids"]
        ]
        assert packed == [*token_ids(byte_tokenizer, text), 0]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_all_null_rows(spark, name):
    expected = {
        "quality": 0,
        "language": 2,
        "exact_dedup": 1,
        "near_dedup": 1,
        "packing": 2,
    }
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, table(spark, [(None, None, None)] * 2), "").count()
        == expected[name]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_tuples(packed) == [] and {"sequence_id", "offset", "ids"} <= set(
        packed.columns
    )
