"""A document quality classifier trained with weak supervision.

Heuristic labellers vote on every document, and a label model converts their votes into the probability that it
is high quality. These soft labels train a logistic regression on hashed features, which then scores documents
from their text alone, including those on which the labellers abstain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    to_list_array,
    parent_indices,
    ragged_bytes,
    ragged_values,
    sanitize_text,
    broadcast_model,
)
from tripdemand.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    cast_votes,
    logistic,
)
from tripdemand.llm.words import WordBatch, hash_strings

FEATURE_BUCKETS = 1 << 16
MIN_QUALITY_SCORE = 0.5

# Vote patterns are collected to the driver, and n labellers can produce 3 ** n of them.
MAX_LABELLERS = 12

TEXTS_PER_FIT = 2_500
GRADIENT_STEPS = 300

_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, and the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        words = WordBatch.of(texts)
        log_odds = self.intercept + words.mean(
            self.weights[_hash_features(words)].sum(axis=0)
        )
        return np.where(words.counts > 0, logistic(log_odds), 0.0)


def train_quality_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    labellers: tuple[Labeller, ...] = LABELLERS,
    training_texts: int = 20_000,
    regularization: float = 1e-5,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the scorer on a sample of full texts.

    Texts are sampled by hash and deduplicated; the expected sample size is at most ``training_texts``.
    Null texts and texts without words do not contribute to training. If there is no other training data,
    the model scores any text containing a word as 0.5.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers are supported")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text(text_column).alias("text"))
    votes, counts = _count_vote_patterns(texts, labellers)
    label_model = LabelModel.fit(votes, counts)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch.of(batch["text"])
            soft_labels = label_model.posterior(cast_votes(words, labellers))
            examples = pa.record_batch(
                {"draw": batch["draw"], "good": soft_labels, **_sparse_features(words)}
            )
            yield examples.filter(words.counts > 0)

    num_texts = max(1, int(counts.sum()))
    hashed_texts = texts.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE))
    )
    sample = hashed_texts.filter(
        F.col("draw") < _HASH_RANGE * training_texts / num_texts
    ).distinct()
    examples = sample.mapInArrow(
        build_examples,
        "draw long, good double, buckets array<int>, shares array<float>",
    )
    weights = _fit_scorer(
        examples,
        math.ceil(min(num_texts, training_texts) / TEXTS_PER_FIT),
        regularization,
    )
    return QualityModel(weights[:-1], weights[-1], label_model)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``quality_score``, the probability that the full text is high quality.

    Null texts and texts without words score 0. Identical texts get the same score, and all rows are preserved.
    Empty input gives empty output.
    """
    return docs.withColumn(
        "quality_score", _predict_quality(docs.sparkSession, model, text_column)
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Return the unmodified rows that score at least ``min_score`` according to :func:`score_quality`."""
    return docs.filter(
        _predict_quality(docs.sparkSession, model, text_column) >= min_score
    )


def _predict_quality(
    spark: SparkSession, model: QualityModel, text_column: str
) -> Column:
    model_broadcast = broadcast_model(spark, model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.score(texts))

    return F.arrow_udf(score, "double")(sanitize_text(text_column))


def _count_vote_patterns(
    texts: DataFrame, labellers: tuple[Labeller, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and the number of texts with each pattern."""

    def apply_labellers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = cast_votes(WordBatch.of(batch["text"]), labellers)
            yield pa.record_batch(
                {
                    "votes": to_binary_array(
                        votes.ravel(), np.arange(len(votes) + 1) * len(labellers)
                    )
                }
            )

    patterns = sorted(
        texts.mapInArrow(apply_labellers, "votes binary")
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.frombuffer(
        b"".join(pattern["votes"] for pattern in patterns), np.int8
    ).reshape(-1, len(labellers))
    return votes, np.array([pattern["count"] for pattern in patterns], float)


def _fit_scorer(
    examples: DataFrame, num_groups: int, regularization: float
) -> np.ndarray:
    """Fit one model per group of examples in parallel and return the averaged weights, with the intercept last."""

    def fit_group(group: pa.Table) -> pa.Table:
        weights = _fit_logistic_regression(
            group.sort_by("draw").combine_chunks().to_batches()[0], regularization
        )
        return pa.table({"size": [len(group)], "weights": [weights]})

    grouped = examples.groupBy((F.col("draw") % num_groups).alias("part"))
    models = grouped.applyInArrow(
        fit_group, "size long, weights array<double>"
    ).toArrow()
    if not len(models):
        return np.zeros(FEATURE_BUCKETS + 1)
    return np.average(
        np.stack(models["weights"].to_numpy()),
        axis=0,
        weights=models["size"].to_numpy(),
    )


def _fit_logistic_regression(
    examples: pa.RecordBatch, regularization: float
) -> np.ndarray:
    """Minimise cross-entropy against the soft labels using Nesterov accelerated gradient descent.

    Features are left unscaled so that the many rare words keep small weights. MLlib's solver would
    standardise them and overfit the examples before learning the few common features.
    """
    buckets, offsets = ragged_values(examples["buckets"])
    buckets = buckets.astype(np.int64)
    values = ragged_values(examples["shares"])[0].astype(float)
    soft_labels = examples["good"].to_numpy()
    example_index = parent_indices(np.diff(offsets))
    # The inverse of an upper bound on the curvature of the loss.
    step_size = 1 / (
        (1 + np.square(values).sum() / len(soft_labels)) / 4 + regularization
    )

    weights = lookahead = np.zeros(FEATURE_BUCKETS + 1)
    for step in range(GRADIENT_STEPS):
        log_odds = lookahead[-1] + np.add.reduceat(
            lookahead[buckets] * values, offsets[:-1]
        )
        errors = (logistic(log_odds) - soft_labels) / len(soft_labels)
        gradient = (
            np.bincount(buckets, errors[example_index] * values, FEATURE_BUCKETS)
            + regularization * lookahead[:-1]
        )
        weights, prev_weights = (
            lookahead - step_size * np.append(gradient, errors.sum()),
            weights,
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _hash_features(words: WordBatch) -> np.ndarray:
    """Return feature bucket indices as a matrix with four rows and one column per word.

    The features are the word, its shape, its shape bigram with the next word, and the log-scaled distance to its
    previous occurrence.
    """
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    shapes = _word_shapes(words.vocabulary).dictionary_encode()
    shape_hashes = ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.ids
    ]
    recency = np.frexp(words.repeat_distances(word_hashes))[1].astype(np.uint64)
    hashes = np.stack(
        [word_hashes, shape_hashes, words.phrase_hashes(shape_hashes, 2), recency]
    )
    return (hashes % FEATURE_BUCKETS).astype(np.int64)


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Return word shapes, collapsing letter runs to ``a`` (``A`` in uppercase words) and digit runs to ``0``."""
    char_classes = np.arange(256, dtype=np.uint8)
    char_classes[[byte > 127 or chr(byte).isalpha() for byte in range(256)]] = ord("a")
    char_classes[ord("0") : ord("9") + 1] = ord("0")

    data, offsets = ragged_bytes(vocabulary)
    shape_bytes = char_classes[data]
    is_upper = np.repeat(
        pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    shape_bytes[is_upper & (shape_bytes == ord("a"))] = ord("A")
    is_run_start = np.diff(shape_bytes, prepend=0) != 0
    is_run_start[offsets[:-1]] = True
    return to_binary_array(
        shape_bytes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    )


def _sparse_features(words: WordBatch) -> dict[str, pa.Array]:
    """Build a sparse vector per text: feature indices (``buckets``) and counts divided by word count (``shares``)."""
    flat_indices, counts = np.unique(
        words.text_index * FEATURE_BUCKETS + _hash_features(words), return_counts=True
    )
    text_index, buckets = np.divmod(flat_indices, FEATURE_BUCKETS)
    offsets = np.searchsorted(text_index, np.arange(len(words.counts) + 1))
    frequencies = (counts / words.counts[text_index]).astype(np.float32)
    return {
        "buckets": to_list_array(buckets.astype(np.int32), offsets),
        "shares": to_list_array(frequencies, offsets),
    }
