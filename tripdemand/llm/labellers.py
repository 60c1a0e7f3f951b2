"""Heuristic labelling functions for text quality, and a weak supervision model that estimates their accuracies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripdemand.llm.words import WordBatch, hash_strings

GOOD, ABSTAIN, BAD = 1, 0, -1

EM_STEPS = 50

# Accuracy estimates are smoothed with a prior of this many pseudo-votes at this accuracy.
_PRIOR_VOTES = 4
_PRIOR_ACCURACY = 0.75

# Each pattern defines a metric: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "plain_words": r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$",
    "short_words": r"^\p{Ll}{1,3}\pP?$",
    "symbols": r"[\pS#%&*@\\_]|[!?]{2}",
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "sentence_ends": r"[.!?]$",
}


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes good or bad when a metric is at or beyond the corresponding threshold.

    It abstains between the thresholds, and on texts with too few words for the metric to be reliable.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self, values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        normalized = (values - self.good) / (self.bad - self.good)
        return np.select(
            [word_counts < self.min_words, normalized <= 0, normalized >= 1],
            [ABSTAIN, GOOD, BAD],
        )


LABELLERS = (
    Labeller("plain_words", good=0.8, bad=0.6),
    Labeller("short_words", good=0.15, bad=0.05, min_words=20),
    Labeller("symbols", good=0.05, bad=0.25),
    Labeller("capitals", good=0.1, bad=0.4, min_words=5),
    Labeller("sentence_ends", good=0.25, bad=0.5, min_words=20),
    Labeller("stutters", good=0.05, bad=0.25, min_words=10),
    Labeller("repeated_phrases", good=0.2, bad=0.5, min_words=20),
    Labeller("variety", good=0.85, bad=0.72, min_words=20),
)


def measure_texts(words: WordBatch) -> dict[str, np.ndarray]:
    """Compute text quality metrics. All are word fractions except ``variety``: ln(distinct words) / ln(words)."""
    hashes = hash_strings(words.vocabulary)[words.ids]
    distances = words.repeat_distances(hashes)
    distinct_counts = words.mean(distances == 0) * words.counts
    return {
        **{
            name: words.mean(words.matching(pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
        "stutters": words.mean(distances == 1),
        "repeated_phrases": words.mean(
            words.repeat_distances(words.phrase_hashes(hashes, 3)) > 0
        ),
        "variety": np.log(np.maximum(distinct_counts, 1))
        / np.log(np.maximum(words.counts, 2)),
    }


def cast_votes(words: WordBatch, labellers: tuple[Labeller, ...]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    metrics = measure_texts(words)
    votes = [
        labeller.vote(metrics[labeller.measure], words.counts) for labeller in labellers
    ]
    return np.column_stack(votes).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labeller's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns and their ``counts`` by expectation-maximisation (Dawid and Skene, 1979).

        No ground truth is required. A text is initially labelled bad if at least two labellers vote bad.
        """
        prob_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
        for _ in range(EM_STEPS):
            model = cls(
                good_share=(counts @ prob_good + 1) / (counts.sum() + 2),
                accuracy_on_good=_estimate_accuracies(votes, counts * prob_good, GOOD),
                accuracy_on_bad=_estimate_accuracies(
                    votes, counts * (1 - prob_good), BAD
                ),
            )
            prob_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        good_vote_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_vote_log_ratio
            + (votes == BAD) @ bad_vote_log_ratio
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _estimate_accuracies(
    votes: np.ndarray, weights: np.ndarray, true_label: int
) -> np.ndarray:
    correct_votes = weights @ (votes == true_label)
    total_votes = weights @ (votes != ABSTAIN)
    return (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
        total_votes + _PRIOR_VOTES
    )
