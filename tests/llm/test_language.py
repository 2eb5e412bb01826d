from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, read_rows
from tests.support import collect_multiset
from tillhouse.llm.corpus import in_fold, read
from tillhouse.llm.gru import PADDING, Network
from tillhouse.llm.language import fit_languages, identify_languages, label_passages


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_languages(read(spark, corpus_dir, "documents").where(~in_fold(0, 5)))


@pytest.fixture
def network():
    return Network(
        *(w.astype(float) for w in Network.untrained(3, 4, np.random.default_rng(8)))
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(9)
    windows = rng.integers(0, 5, (7, 3))
    labels = np.array([0, 3, 1])
    windows[4:, 1] = PADDING

    def compute_loss(net):
        target_probs = net.probabilities(windows)[:, labels, np.arange(3)]
        return -np.log(target_probs[windows != PADDING]).mean()

    for name, weights, grad in zip(
        Network._fields, network, network.gradients(windows, labels)
    ):
        step = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + delta}))
            for delta in (step, -step)
        )
        assert (grad * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_prediction_uses_bidirectional_context(network):
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    assert len(set(network.probabilities(windows)[1, 0])) == 3


def test_accuracy_on_held_out_documents(spark, corpus_dir, model):
    result = identify_languages(
        read(spark, corpus_dir, "documents").where(in_fold(0, 5)), model
    )
    assert (
        result.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_mixed_language_scores_and_passage_labels_cover_full_text(
    spark, corpus_dir, model
):
    rows = read_rows(corpus_dir, "documents", "lang", "text")
    french, english = (
        " ".join(row[1] for row in rows if row[0] == lang) for lang in ("fr", "en")
    )
    french = french[:100_000]
    english = english[:330_000]
    docs = documents(spark, [(1, french + english), (2, None)])
    result, _ = identify_languages(docs, model).collect()
    assert (result.lang_pred, result.score) == ("en", result.lang_scores["en"])
    assert result.lang_scores == pytest.approx(
        {"de": 0, "en": 0.75, "es": 0, "fr": 0.25}, abs=0.04
    )

    [passages], [null_text_passages] = (
        label_passages(docs, model).select("passages").collect()
    )
    labels = [lang for start, end, lang in passages for _ in range(start, end)]
    expected = ["fr"] * len(french.encode()) + ["en"] * len(english.encode())
    assert null_text_passages == [] and np.mean(np.array(labels) == expected) >= 0.97


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    result = identify_languages(odd_docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(EDGE_CASE_ROWS)
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_scores) == ("und", 0, None)


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_training_handles_zero_or_one_language(spark, lang, expected):
    docs = documents(spark, [(1, "some words")]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    assert collect_multiset(
        identify_languages(docs, fit_languages(docs)), "lang_pred"
    ) == {(expected,): 1}
