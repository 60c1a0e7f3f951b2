"""Language identification for texts that may mix languages (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams. A text is split into short spans, each assumed
to be monolingual. Expectation-maximisation estimates the mixture weights for a set of languages, and languages
are added to the set greedily while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted
from tripdemand.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    parent_indices,
    ragged_bytes,
    ranges,
    sanitize_text,
    broadcast_model,
)

UNDETERMINED = "und"

ORDERS = (2, 3, 4)
BUCKET_BITS = 16
SPAN_BYTES = 48
EM_STEPS = 20

# Caps the size of the broadcast model, which takes 0.75 MB per language.
MAX_LANGUAGES = 256

# Smoothing weight of the mean distribution over all languages, which limits the influence of any single n-gram.
_BACKGROUND_WEIGHT = 0.02

_BUCKETS = len(ORDERS) << BUCKET_BITS
_CELLS_AT_ONCE = 1 << 18
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

# 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

_RESULT = "lang_pred string, score double, mixture map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """A byte n-gram model stored as ``log_likelihoods[bucket, language]``.

    Each additional language in a text incurs a penalty of ``penalty * ln(length in bytes)``.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    penalty: float

    def identify(self, texts: pa.Array) -> pa.StructArray:
        is_scorable = _has_letter(texts) & bool(self.languages)
        weights = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            weights[is_scorable, :-1], scores[is_scorable] = self._mixtures(
                texts.filter(is_scorable)
            )

        names = pa.array([*self.languages, UNDETERMINED])
        predicted = np.where(is_scorable, weights.argmax(axis=1), len(self.languages))
        is_present = weights > 0
        offsets = pa.array(lengths_to_offsets(is_present.sum(axis=1)), pa.int32())
        mixtures = pa.MapArray.from_arrays(
            offsets, names.take(np.nonzero(is_present)[1]), weights[is_present]
        )
        return pa.StructArray.from_arrays(
            [names.take(predicted), scores, mixtures], ["lang_pred", "score", "mixture"]
        )

    def _mixtures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixture weights and score of each text. Every text must contain a letter."""
        windows, lengths = _extract_byte_windows(texts)
        spans = -(-lengths // SPAN_BYTES)
        text_ids = parent_indices(spans)
        span_offsets = lengths_to_offsets(spans)[:-1]
        starts = (
            lengths_to_offsets(lengths)[text_ids]
            + ranges(0, spans) * lengths[text_ids] // spans[text_ids]
        )
        log_likelihoods = self._span_log_likelihoods(windows, starts)
        log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True)

        weights, mixture_loglik = _select_languages(
            log_likelihoods, spans, self.penalty * np.log(lengths)
        )
        excluded_loglik = np.where(
            weights > 0, -np.inf, np.add.reduceat(log_likelihoods, span_offsets)
        )
        confidence = np.exp(
            mixture_loglik
            - np.logaddexp(mixture_loglik, np.logaddexp.reduce(excluded_loglik, axis=1))
        )
        return weights, np.minimum(weights.max(axis=1) * confidence, 1)

    def _span_log_likelihoods(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return per-language log-likelihoods, with one row per span.

        Each byte appears in ``sum(ORDERS)`` n-grams, so the totals are scaled to count it only once.
        """
        totals = np.zeros((len(starts), len(self.languages)))
        bounds = np.append(starts, len(windows))
        chunk_size = max(1, _CELLS_AT_ONCE // (SPAN_BYTES * len(self.languages)))
        for chunk_start in range(0, len(starts), chunk_size):
            offsets = bounds[chunk_start : chunk_start + chunk_size + 1]
            byte_loglik = sum(
                self.log_likelihoods.take(buckets, axis=0)
                for buckets in _hash_ngrams(windows[offsets[0] : offsets[-1]])
            )
            totals[chunk_start : chunk_start + chunk_size] = np.add.reduceat(
                byte_loglik, offsets[:-1] - offsets[0]
            )
        return totals / sum(ORDERS)


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    penalty: float = 2.0,
) -> LanguageModel:
    """Train a model from per-language n-gram counts over the full texts, pre-aggregated before the shuffle.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    If there are no valid rows, the model has no languages and labels every text as undetermined.
    """
    limit_arrow_batch_size(docs.sparkSession)
    language = quoted(language_column).cast("string")
    labelled_df = docs.select(
        language.alias("language"), sanitize_text(text_column).alias("text")
    )
    labelled_df = labelled_df.filter(F.col("language").isNotNull())
    if labelled_df.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_column} has more than {MAX_LANGUAGES} languages"
        )

    partial_counts = labelled_df.mapInArrow(
        _count_ngrams, "language string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["language"]).to_pylist())
    counts = np.zeros((_BUCKETS, len(languages)))
    language_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["bucket"].to_numpy(), language_indices] = totals["count"].to_numpy()

    frequencies = counts / counts.sum(axis=0)
    background = (frequencies.sum(axis=1, keepdims=True) + 1 / _BUCKETS) / (
        len(languages) + 1
    )
    smoothed = (1 - _BACKGROUND_WEIGHT) * frequencies + _BACKGROUND_WEIGHT * background
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32), penalty)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``mixture``, computed only from each row's full text.

    ``mixture`` maps each detected language to its weight, and ``lang_pred`` is the one with the largest weight;
    ties are broken by name. ``score`` is that weight times the probability of the mixture relative to the
    excluded languages. A text that is null or has no letters gets ``und``, with score 0 and an empty mixture.
    All rows are preserved, including duplicates, and an empty input produces an empty result.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "mixture")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    min_score: float = 0.4,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    model_broadcast = broadcast_model(spark, model)

    def identify(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.identify(texts)

    return F.arrow_udf(identify, _RESULT)(sanitize_text(text_column))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the four-byte sliding windows that end in or just after a word, and the window count per text."""
    padded = pc.binary_join_element_wise(
        "  ", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = ragged_bytes(padded)
    letters = np.concatenate((np.full(3, _SPACE, np.uint8), _LETTERS_ONLY[data]))
    windows = np.ndarray(len(data), "<u4", letters, strides=1)
    word_mask = (letters[3:] != _SPACE) | (letters[2:-1] != _SPACE)
    return windows[word_mask], np.add.reduceat(word_mask, offsets[:-1], dtype=np.int64)


def _hash_ngrams(windows: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram at the end of each window."""
    for table_index, order in enumerate(ORDERS):
        ngrams = windows >> (32 - 8 * order)
        yield (ngrams * _MULTIPLIER >> (32 - BUCKET_BITS)) + (
            table_index << BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_BUCKETS, np.int64)
    )
    for batch in batches:
        valid_rows = batch.filter(_has_letter(batch["text"]))
        for language in pc.unique(valid_rows["language"]):
            windows, _ = _extract_byte_windows(
                valid_rows["text"].filter(pc.equal(valid_rows["language"], language))
            )
            for buckets in _hash_ngrams(windows):
                counts_by_language[language.as_py()] += np.bincount(
                    buckets, minlength=_BUCKETS
                )
    for language, counts in counts_by_language.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "bucket": seen,
                "count": counts[seen],
            }
        )


def _select_languages(
    log_likelihoods: np.ndarray, spans: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages, and return the mixture weights and their log-likelihood.

    ``spans`` holds the number of spans per text. Each text starts with its most likely language. The next candidate
    is the language with the largest potential gain, assuming it is assigned every span that it fits better.
    Selection stops for a text when the gain does not exceed the penalty.
    """
    text_ids = parent_indices(spans)
    span_offsets = lengths_to_offsets(spans)[:-1]
    one_hot = np.eye(log_likelihoods.shape[1], dtype=bool)
    best_language = np.add.reduceat(log_likelihoods, span_offsets).argmax(axis=1)
    weights = one_hot[best_language].astype(float)
    span_loglik = log_likelihoods[
        np.arange(len(log_likelihoods)), best_language[text_ids]
    ]

    is_active = np.ones(len(spans), bool)
    for _ in range(log_likelihoods.shape[1] - 1):
        max_gain = np.add.reduceat(
            np.maximum(log_likelihoods - span_loglik[:, None], 0), span_offsets
        ) * (weights == 0)
        is_active &= max_gain.max(axis=1) > penalties
        if not is_active.any():
            break
        candidate_mask = (weights > 0) | one_hot[max_gain.argmax(axis=1)]
        new_weights = weights.copy()
        new_loglik = span_loglik.copy()
        new_weights[is_active], new_loglik[is_active[text_ids]] = _estimate_shares(
            log_likelihoods[is_active[text_ids]],
            spans[is_active],
            candidate_mask[is_active],
        )
        is_active &= np.add.reduceat(new_loglik - span_loglik, span_offsets) > penalties
        weights = np.where(is_active[:, None], new_weights, weights)
        span_loglik = np.where(is_active[text_ids], new_loglik, span_loglik)
    return weights, np.add.reduceat(span_loglik, span_offsets)


def _estimate_shares(
    log_likelihoods: np.ndarray, spans: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mixture weights of each text's ``allowed`` languages by expectation-maximisation.

    Returns the weights and each span's log-likelihood under them.
    """
    span_offsets = lengths_to_offsets(spans)[:-1]
    likelihoods = np.exp(log_likelihoods)
    weights = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        joint = likelihoods * np.repeat(weights, spans, axis=0)
        weights = (
            np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), span_offsets)
            / spans[:, None]
        )
    return weights, np.log(
        (likelihoods * np.repeat(weights, spans, axis=0)).sum(axis=1)
    )
