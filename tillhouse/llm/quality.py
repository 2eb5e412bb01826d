"""Text quality classifier trained with positive-unlabelled (PU) learning.

A small network over text statistics minimises the non-negative risk of Kiryo et al., "Positive-
unlabeled learning with non-negative risk estimator" (2017). This requires the class prior, the
fraction of good text in the corpus. Following Garg et al. (2021), it is estimated as the fraction
of the corpus in a preliminary model's top score range divided by that of the trusted set.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    as_list_array,
    as_matrix,
    apply_text_udf,
    owners,
    sum_batches,
    to_utf8_buffer,
    with_text_fields,
)
from tillhouse.llm.corpus import hash_sample
from tillhouse.llm.fitting import minimise_with_adam, probability
from tillhouse.llm.words import (
    CAPITAL,
    CHAR_CLASSES,
    LETTER,
    classify_characters,
    combine_hashes,
    lag_within_text,
    split_words,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, staging_area

FEATURES = (
    *("spaces", "punctuation", "symbols", "digits", "capitals", "small_letters"),
    *("capitals_among_letters", "byte_entropy", "log_words", "log_words_per_line"),
    *("log_word_length", "short_words", "long_words", "doubled_words"),
    *("repeated_words", "repeated_pairs", "repeated_triples"),
)

_UNITS, _BATCH, _SCORE_BINS = 16, 1024, 2000

# Weight decay is divided by the number of trusted examples to avoid overfitting a small set.
_RANKER_DECAY = 15.0
_CLASSIFIER_DECAY = 2.0
_MOST_DECAY = 0.05


class QualityModel(NamedTuple):
    """The estimated class ``prior`` of good text, and a network over standardised features."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.spread)[1]


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = 30_000,
    steps: int = 900,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``docs``, using those with a ``doc_id`` in ``trusted`` as positives.

    The network is fitted on at most ``max_examples`` trusted and as many unlabelled documents,
    sampled by hash. The prior is estimated from all documents, and assumes that trusted ones are
    representative of good text. With too few trusted documents, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    with staging_area(docs.sparkSession):
        features_df = stage(_build_labelled_features(docs, trusted))
        samples = [
            _sample_features(df, max_examples)
            for df in (features_df.where("trusted"), features_df)
        ]
        (positives, positive_folds), (unlabelled, _) = samples
        if len(np.unique(positive_folds)) < 2:
            return QualityModel(0.5, np.zeros(1), np.ones(1), _init_weights(rng))

        mean = unlabelled.mean(axis=0)
        std = unlabelled.std(axis=0).clip(0.01)
        rankers = [QualityModel(0.5, mean, std, _init_weights(rng)) for _ in range(2)]
        for fold, ranker in enumerate(rankers):
            train_examples = [features[folds != fold] for features, folds in samples]
            _train(
                ranker,
                train_examples,
                _cross_entropy_gradients,
                _RANKER_DECAY,
                steps // 3,
                rng,
            )
        model = rankers[0]._replace(prior=_estimate_prior(features_df, rankers))
    risk_gradients = partial(non_negative_risk, prior=model.prior)
    _train(
        model, [positives, unlabelled], risk_gradients, _CLASSIFIER_DECAY, steps, rng
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document-level quality ``score`` from 0 to 1, replacing any column of that name.

    A text that is null or has no words scores 0. Rows are scored independently, without a shuffle.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = extract_text_features(texts)
        return [model.scores(features) * (features[:, FEATURES.index("log_words")] > 0)]

    return with_text_fields(docs, score_batch, "score double")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. No feature uses a language-specific vocabulary."""
    data, offsets = to_utf8_buffer(texts)
    byte_text_indices = owners(offsets)

    def frequencies(values: np.ndarray, n_classes: int) -> np.ndarray:
        counts = np.bincount(
            byte_text_indices * n_classes + values, minlength=len(texts) * n_classes
        )
        return counts.reshape(-1, n_classes) / np.diff(offsets).clip(1)[:, None]

    class_freqs = frequencies(classify_characters(data), len(CHAR_CLASSES))
    byte_freqs = frequencies(data, 256)
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    word_text_indices = owners(words.offsets)
    hashes = words.hashes()
    prev_hashes = lag_within_text(hashes, words.offsets)
    bigrams = combine_hashes(prev_hashes, hashes)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_indices, values, len(texts)) / n_words.clip(1)

    def duplicate_ratio(ngrams: np.ndarray) -> np.ndarray:
        # Pack the text index into the high bits so that one sort orders n-grams within each text.
        sorted_keys = np.sort(word_text_indices.astype(np.uint64) << 40 | ngrams >> 24)
        return mean_per_text(np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0)

    columns = [
        *class_freqs.T,
        class_freqs[:, CAPITAL]
        / (class_freqs[:, CAPITAL] + class_freqs[:, LETTER]).clip(1e-9),
        -(byte_freqs * np.log2(byte_freqs.clip(1e-12))).sum(axis=1),
        np.log1p(n_words),
        np.log1p(n_words / (1 + byte_freqs[:, ord("\n")] * np.diff(offsets))),
        np.log1p(mean_per_text(lengths)),
        *(
            mean_per_text(lengths <= 3),
            mean_per_text(lengths > 20),
            mean_per_text(hashes == prev_hashes),
        ),
        *map(
            duplicate_ratio,
            (
                hashes,
                bigrams,
                combine_hashes(lag_within_text(bigrams, words.offsets), hashes),
            ),
        ),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the sigmoid-loss PU risk with respect to each score's logit.

    The negative-class risk is the unlabelled risk minus the expected contribution of positives.
    It can fall below zero only by overfitting, in which case the step is gradient ascent on it.
    """
    positive_grad, unlabelled_grad = (
        s * (1 - s) / len(s) for s in (positive, unlabelled)
    )
    if unlabelled.mean() - prior * positive.mean() < 0:
        return prior * positive_grad, -unlabelled_grad
    return -2 * prior * positive_grad, unlabelled_grad


def _cross_entropy_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy gradients for classifying trusted versus unlabelled text."""
    return (positive - 1) / len(positive), unlabelled / len(unlabelled)


def _build_labelled_features(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    udf_result = apply_text_udf(
        lambda texts: [as_list_array(extract_text_features(texts))],
        "features array<float>",
    )
    sample_hash = F.xxhash64("doc_id", "text").alias("draw")
    fold = F.pmod(F.hash("text"), F.lit(2)).alias("half")
    features_df = docs.select(
        "doc_id", sample_hash, fold, udf_result["features"].alias("features")
    )
    trusted_flags = (
        trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    return (
        lookup(features_df, trusted_flags, ["doc_id"])
        .fillna({"trusted": False})
        .drop("doc_id")
    )


def _sample_features(
    features_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``limit`` rows and return their features and fold assignments."""
    table = hash_sample(features_df, F.col("draw"), limit).toArrow()
    return as_matrix(table["features"], len(FEATURES)), table["half"].to_numpy()


def _estimate_prior(features_df: DataFrame, rankers: list[QualityModel]) -> float:
    """Estimate the class prior as the ratio of corpus to trusted fractions above a threshold.

    The score threshold minimises the ratio's upper confidence bound. Scores are out-of-fold: each
    fold is scored by the ranker that was not trained on it.
    """

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        features = as_matrix(batch["features"], len(FEATURES))
        scores = np.choose(
            batch["half"].to_numpy(), [ranker.scores(features) for ranker in rankers]
        )
        bins = ((1 - scores) * (_SCORE_BINS - 1)).astype(int)
        trusted_bins = bins[batch["trusted"].to_numpy(zero_copy_only=False)]
        return np.stack(
            [
                np.bincount(indices, minlength=_SCORE_BINS)
                for indices in (trusted_bins, bins)
            ]
        )

    counts = sum_batches(features_df.drop("draw"), compute_histograms, (2, _SCORE_BINS))
    totals = counts.sum(axis=1, keepdims=True)
    trusted_fraction, corpus_fraction = (counts.cumsum(axis=1) / totals).clip(1e-9)
    margin = np.sqrt(np.log(4 / 0.1) / (2 * totals)).sum()
    best_bin = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return float(min(1, corpus_fraction[best_bin] / trusted_fraction[best_bin]))


def _init_weights(rng: np.random.Generator) -> list[np.ndarray]:
    hidden_weights = rng.normal(0, len(FEATURES) ** -0.5, (len(FEATURES), _UNITS))
    return [hidden_weights, np.zeros(_UNITS), np.zeros(_UNITS), np.zeros(1)]


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, probability(hidden @ output_weights + output_bias)


def _train(
    model: QualityModel,
    examples: list[np.ndarray],
    loss_gradients: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    decay: float,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place on trusted and unlabelled ``examples`` using ``loss_gradients``."""
    weights = model.weights
    standardised = [(features - model.centre) / model.spread for features in examples]
    decay = min(decay / len(examples[0]), _MOST_DECAY)

    def compute_gradients() -> list[np.ndarray]:
        inputs = np.vstack([rng.choice(features, _BATCH) for features in standardised])
        hidden, scores = _forward(weights, inputs)
        d_output = np.concatenate(loss_gradients(*np.split(scores, 2)))
        d_hidden = np.outer(d_output, weights[2]) * (hidden > 0)
        return [
            inputs.T @ d_hidden + decay * weights[0],
            d_hidden.sum(axis=0),
            hidden.T @ d_output + decay * weights[2],
            d_output.sum(keepdims=True),
        ]

    minimise_with_adam(weights, compute_gradients, steps, rate=0.01)
