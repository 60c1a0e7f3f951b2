"""Tests for language identification on held-out texts in synthetic languages."""

import random

import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_dicts, collect_tuples
from tests.llm.corpus import LANGUAGES, documents, prose
from tripdemand.llm import language
from tripdemand.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)


def create_labelled_df(spark, rows):
    return documents(
        spark,
        [text for text, _ in rows],
        lang=pa.array([lang for _, lang in rows], pa.string()),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 200, lang), lang) for lang in ["south"] * 40 + ["north", "east"] * 8
    ]
    invalid_rows = [(None, "void"), ("123 !", "void"), (prose(rng, 200, "north"), None)]
    return train_language_model(
        create_labelled_df(spark, rows + rows[:3] + invalid_rows)
    )


def predict_languages(spark, model, texts):
    predictions = collect_by_key(
        identify_languages(documents(spark, texts), model), "doc_id"
    )
    return [
        predictions[doc_id] | {"mixture": dict(predictions[doc_id]["mixture"])}
        for doc_id in range(len(texts))
    ]


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("east", "north", "south")


def test_identifies_short_and_long_held_out_monolingual_texts(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, num_words) for lang in LANGUAGES for num_words in (3, 8, 40, 500, 60_000)
    ]
    predictions = predict_languages(
        spark, model, [prose(rng, num_words, lang) for lang, num_words in cases]
    )
    assert [(row["lang_pred"], row["mixture"]) for row in predictions] == [
        (lang, {lang: 1.0}) for lang, _ in cases
    ]
    assert all(0.9 < row["score"] <= 1 for row in predictions)


@pytest.mark.parametrize(
    "words", [{"south": 700, "north": 300}, {"north": 100, "east": 400, "south": 200}]
)
def test_estimates_language_proportions_in_mixed_text(spark, model, words):
    rng = random.Random(3)
    parts = {lang: prose(rng, count, lang) for lang, count in words.items()}
    text = " ".join(parts.values())
    proportions = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    (prediction,) = predict_languages(spark, model, [text])
    assert prediction["mixture"] == pytest.approx(proportions, abs=0.02)
    assert prediction["lang_pred"] == max(proportions, key=proportions.get)
    assert prediction["score"] == pytest.approx(max(proportions.values()), abs=0.02)


def test_single_foreign_word_does_not_add_language_to_mixture(spark, model):
    rng = random.Random(4)
    (prediction,) = predict_languages(
        spark, model, [f"{prose(rng, 200)} skorm {prose(rng, 200)}"]
    )
    assert prediction["mixture"] == {"south": 1.0}


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(5)
    texts = [
        f"{prose(rng, 3_000, 'north')} {prose(rng, 9_000)}",
        "la",
        prose(rng, 5, "east").upper(),
    ]
    batch_predictions = model.identify(pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in batch_predictions] == ["south", "south", "east"]
    assert batch_predictions == [
        model.identify(pa.array([text]))[0].as_py() for text in texts
    ]


def test_texts_without_letters_are_undetermined_but_unseen_scripts_are_classified(
    spark, model
):
    *no_letters, unseen_script = predict_languages(
        spark, model, [None, "", " \n", "12 ?! 🙂", "漢字"]
    )
    assert [(row["lang_pred"], row["score"], row["mixture"]) for row in no_letters] == [
        ("und", 0.0, {})
    ] * 4
    assert (
        unseen_script["lang_pred"] in model.languages and unseen_script["score"] < 0.6
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        create_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    )
    (prediction,) = predict_languages(spark, tied_model, ["same words"])
    assert (prediction["lang_pred"], prediction["score"]) == ("a", pytest.approx(0.5))


def test_filter_preserves_schema_and_duplicate_rows(spark, model):
    south = prose(random.Random(6), 30)
    north = prose(random.Random(6), 30, "north")
    docs = documents(spark, [south, south, north, None, "42"], [1, 1, None, 3, 4])
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.schema == docs.schema
    assert sorted(row["text"] for row in collect_dicts(filtered_df)) == sorted(
        [south] * 2 + [north]
    )
    assert collect_tuples(
        filter_by_language(docs, model, languages=("north",)).select("doc_id", "score")
    ) == [(None, "mine")]


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_model = train_language_model(create_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, ["words"])[0]["lang_pred"] == "und"
    assert predict_languages(spark, model, []) == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(create_labelled_df(spark, [("x", "a"), ("y", "b")]))
