from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_multiset, collect_column
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read
from tillhouse.llm.fitting import probability
from tillhouse.llm.quality import (
    FEATURES,
    fit_quality,
    non_negative_risk,
    score_quality,
    extract_text_features,
)


@pytest.fixture(scope="module")
def mixture(spark):
    """Build a corpus of 60% clean prose and 40% text corrupted in one of two ways."""

    def make_text(n):
        clean = prose(n, 40 + n % 97)
        return (
            clean
            if n % 10 < 6
            else clean.upper().replace(" ", "!! ") if n % 2 else clean[:20] * 20
        )

    return documents(spark, [(n, make_text(n)) for n in range(3000)])


@pytest.fixture(scope="module")
def model(mixture):
    return fit_quality(mixture, mixture.where("doc_id % 10 < 6 AND doc_id < 1200"))


def test_estimates_positive_class_prior(model):
    assert model.prior == pytest.approx(0.6, abs=0.03)


def test_detects_low_quality_text_without_negative_labels(mixture, model):
    scored_rows = score_quality(mixture, model).select("doc_id", "score").collect()
    assert (
        np.mean([(score >= 0.7) == (doc_id % 10 < 6) for doc_id, score in scored_rows])
        >= 0.99
    )


def test_held_out_error_rates_are_within_bounds(spark, large_corpus_dir):
    scored_df = jobs.quality_scores(spark, large_corpus_dir).where("held_out")
    labelled_df = scored_df.join(read(spark, large_corpus_dir, "labels"), "doc_id")
    confusion = collect_multiset(labelled_df, "quality", "predicted")
    assert (
        confusion[0, 1] <= 0.03 * confusion[0, 0]
        and confusion[1, 0] <= 0.01 * confusion[1, 1]
    )


@pytest.mark.parametrize("prior, overfitted", [(0.3, False), (0.95, True)])
def test_non_negative_risk_gradient_matches_finite_difference(prior, overfitted):
    def objective(log_odds):
        positive, unlabelled = probability(log_odds).mean(axis=1)
        negative_class_risk = unlabelled - prior * positive
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else prior * (1 - positive) + negative_class_risk
        )

    log_odds = np.array([[2.0, 1.0], [0.5, -1.0]])
    step = np.array([[1, 3], [-2, 5]]) * 1e-6
    gradients = np.array(non_negative_risk(*probability(log_odds), prior))
    finite_difference = objective(log_odds + step) - objective(log_odds)
    assert (gradients * step).sum() == pytest.approx(finite_difference, rel=1e-3)


def test_features_are_computed_independently_per_text():
    texts = ["Go go, go ON!", *EDGE_CASE_TEXTS[1:-1], "on"]
    batched = extract_text_features(pa.array(texts))
    assert np.isfinite(batched).all()
    assert batched == pytest.approx(
        np.vstack([extract_text_features(pa.array([t])) for t in texts])
    )
    features_by_name = dict(zip(FEATURES, batched[0]))
    expected = dict(
        capitals=3 / 13, punctuation=2 / 13, doubled_words=0.5, repeated_pairs=0.25
    )
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )


def test_edge_case_rows_are_scored_and_blank_text_scores_zero(odd_docs, model):
    scored_rows = score_quality(odd_docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in scored_rows)


def test_score_is_neutral_without_positive_examples(spark):
    docs_df = documents(spark, [(1, "some words")])
    assert collect_column(
        score_quality(docs_df, fit_quality(docs_df, docs_df.limit(0))), "score"
    ) == [0.5]
