"""Test the label model against known accuracies and the quality scorer on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_tuples
from tests.llm.corpus import LANGUAGES, EDGE_CASE_TEXTS, documents, junk, prose
from tripdemand.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    Labeller,
    LabelModel,
    measure_texts,
)
from tripdemand.llm.quality import filter_by_quality, score_quality, train_quality_model
from tripdemand.llm.words import WordBatch


def make_multilingual_texts(rng, make_text, count):
    return [
        make_text(rng, rng.randint(40, 300), rng.choice(list(LANGUAGES)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        *make_multilingual_texts(rng, prose, 500),
        *make_multilingual_texts(rng, junk, 120),
        *EDGE_CASE_TEXTS,
    ]
    return train_quality_model(
        documents(spark, texts + [texts[0]] * 300), training_texts=600
    )


def score_texts(spark, model, texts):
    rows_by_id = collect_by_key(score_quality(documents(spark, texts), model), "doc_id")
    return np.array(
        [rows_by_id[doc_id]["quality_score"] for doc_id in range(len(texts))]
    )


def test_text_metrics_match_hand_computed_values():
    metrics = measure_texts(
        WordBatch.of(pa.array(["of of Word. BUY!! $5 of of Word.", ""]))
    )
    assert {name: values.tolist() for name, values in metrics.items()} == {
        "plain_words": [6 / 8, 0],
        "short_words": [4 / 8, 0],
        "symbols": [2 / 8, 0],
        "capitals": [1 / 8, 0],
        "sentence_ends": [3 / 8, 0],
        "stutters": [2 / 8, 0],
        "repeated_phrases": [1 / 8, 0],
        "variety": [pytest.approx(2 / 3), 0],
    }


def test_labeller_abstains_between_thresholds_and_on_short_texts():
    labeller = Labeller("variety", good=0.8, bad=0.6, min_words=5)
    votes = labeller.vote(np.array([0.8, 0.7, 0.6, 0.1]), np.array([5, 5, 5, 4]))
    assert votes.tolist() == [GOOD, ABSTAIN, BAD, ABSTAIN]


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.75, 0.6, 0.55, 0.55])
    true_labels = np.where(rng.random(60_000) < 0.7, GOOD, BAD)
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 6)) < accuracies, 1, -1
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(
        [label_model.accuracy_on_good, label_model.accuracy_on_bad],
        [accuracies] * 2,
        atol=0.03,
    )
    majority_accuracy = ((votes.sum(axis=1) >= 0) == (true_labels == GOOD)).mean()
    assert (
        (label_model.posterior(votes) > 0.5) == (true_labels == GOOD)
    ).mean() > majority_accuracy + 0.04


def test_scorer_separates_held_out_prose_from_junk(spark, model):
    rng = random.Random(2)
    short_texts = [prose(rng, word_count) for word_count in range(4, 20)]
    assert (
        score_texts(
            spark, model, make_multilingual_texts(rng, prose, 200) + short_texts
        )
        >= 0.5
    ).mean() >= 0.99
    assert (
        score_texts(spark, model, make_multilingual_texts(rng, junk, 200)) < 0.5
    ).mean() >= 0.99


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    prefix = prose(rng, 1_000)
    prefix_score, full_text_score = score_texts(
        spark, model, [prefix, f"{prefix} {junk(rng, 60_000)}"]
    )
    assert prefix_score > 0.5 > full_text_score


def test_texts_without_words_score_zero_and_edge_cases_score_in_range(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[:3].tolist() == [0, 0, 0] and ((scores >= 0) & (scores <= 1)).all()


def test_filter_preserves_schema_and_duplicate_rows(spark, model):
    good_text = prose(random.Random(4), 100)
    bad_text = junk(random.Random(4), 100)
    docs = documents(
        spark, [good_text, good_text, good_text, bad_text, None], [1, 1, None, 2, 3]
    )
    filtered_df = filter_by_quality(docs, model)
    assert (
        filtered_df.schema == docs.schema
        and collect_tuples(filtered_df.select("text", "score"))
        == [(good_text, "mine")] * 3
    )


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    docs = documents(spark, make_multilingual_texts(random.Random(5), prose, 60))
    assert filter_by_quality(docs, train_quality_model(docs)).count() == 60


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_training_data_gives_neutral_scores(spark, texts):
    empty_model = train_quality_model(documents(spark, texts))
    assert score_texts(spark, empty_model, ["some words"]).tolist() == [0.5]
    assert score_texts(spark, empty_model, []).tolist() == []
