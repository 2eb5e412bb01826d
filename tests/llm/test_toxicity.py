"""Toxicity scoring tests. The abusive sentences are synthetic and refer to no real person."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, create_dataframe, prose
from tests.support import collect_multiset
from tillhouse.llm import jobs
from tillhouse.llm.corpus import in_fold, read
from tillhouse.llm.levenshtein import LexiconTrie, allowed_edits
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def predict_toxic_texts(spark, model, texts):
    scored_rows = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    return [row.text for row in scored_rows if row.score >= 0.5]


@pytest.fixture(scope="module")
def seeded(spark):
    seed_terms = ["Idiot", "worthless", "scum"]
    return fit_toxicity(
        documents(spark, []), create_dataframe(spark, "labels", []), seed_terms
    )


def test_nearest_term_matches_brute_force_edit_distance():
    rng = Random(7)

    def generate_words(count):
        return [
            "".join(rng.choices("aab日", k=rng.randint(1, 12))) for _ in range(count)
        ]

    terms = [*generate_words(25), "z" * 29]
    queries = [*generate_words(400), "", "z" * 31, "z" * 32, "z" * 99]
    for word, *actual in zip(queries, *LexiconTrie(terms).nearest(queries)):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            (edits, i) for edits, i in distances if edits <= allowed_edits(terms[i])
        ]
        assert tuple(actual) == min(candidates, default=(-1, -1))[::-1]


def test_detects_misspelled_and_obfuscated_terms(spark, seeded):
    abusive = [
        "what an IDIOT",
        "you idiiot",
        "you 1d10t",
        "you id!ot",
        "so wortless",
        "5cum",
    ]
    benign = ["a scrum of players", "an idea", "worth less", "1010"]
    assert predict_toxic_texts(spark, seeded, abusive + benign) == abusive


def test_distinguishes_quotation_from_abuse(spark, seeded):
    abusive = [
        "You are an idiot.",
        '"Fine" is all an idiot gets to "know"',
        "Ann's idiot isn't in",
    ]
    quoted = [
        'The witness said "you are an idiot" and left.',
        "A sign read “worthless scum” in red, and another «idiot».",
        "The word idiot comes from Greek.",
        "'Don't be an idiot' is a line in the play. " * 8,
    ]
    assert predict_toxic_texts(spark, seeded, abusive + quoted) == abusive


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_abuse(spark, seeded):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (99, f"{EDGE_CASE_ROWS[9][1]} you worthless idiot")]
    )
    filtered_df = drop_toxic(docs_df, seeded)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)


def test_learns_toxic_terms_but_not_benign_lookalikes_or_words_from_duplicates(spark):
    toxic = [f"{prose(n, 30)} grumbler {prose(n + 500, 5)}" for n in range(30)]
    near_duplicates = [
        f"{prose(900, 200)} bystander sat by the grumbler {n}" for n in range(30)
    ]
    clean = [f"{prose(n)} {'crumbler' * (n % 9 == 0)}" for n in range(100, 400)]
    docs_df = documents(spark, enumerate(toxic + near_duplicates + clean))
    labels_df = create_dataframe(
        spark, "labels", [(n, None, int(n < 60)) for n in range(360)]
    )
    model = fit_toxicity(docs_df, labels_df)
    assert list(model.lexicon.terms) == ["grumbler"]
    texts = ["a grumbler", "a grumbbler and a grumler", "a crumbler", "a bystander"]
    assert predict_toxic_texts(spark, model, texts) == texts[:2]
    with pytest.raises(ValueError, match="more than 0"):
        fit_toxicity(docs_df, labels_df, max_words=0)


def test_learns_stem_from_word_forms_seen_only_once(spark):
    toxic = [
        f"{prose(n, 30)} grumb{prose(n, 2).replace(' ', '')} grumb{n}" for n in range(8)
    ]
    docs_df = documents(spark, enumerate(toxic + [prose(n) for n in range(100, 200)]))
    model = fit_toxicity(
        docs_df,
        create_dataframe(spark, "labels", [(n, None, int(n < 8)) for n in range(108)]),
    )
    texts = ["the grumbiest of grumbkins", "a grumpy gardener"]
    assert (
        not model.lexicon.terms
        and predict_toxic_texts(spark, model, texts) == texts[:1]
    )


def test_held_out_error_rates_are_within_bounds(spark, large_corpus_dir):
    scored_df = jobs.toxicity_scores(spark, large_corpus_dir).where("held_out")
    labelled_df = scored_df.join(read(spark, large_corpus_dir, "labels"), "doc_id")
    confusion = collect_multiset(labelled_df, "toxic", "predicted")
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.005 * confusion[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    docs_df, labels_df = (
        read(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(F.col("toxic") - in_fold(0, 5).cast("int"))
    )
    baseline, perturbed = (
        jobs.train_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert (
        baseline.lexicon == perturbed.lexicon
        and baseline.curve.tolist() == perturbed.curve.tolist()
    )
