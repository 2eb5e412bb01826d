"""Learn an abusive-word lexicon from labelled texts, distinguishing terms from benign lookalikes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_batches, owners, cache_per_worker
from tillhouse.llm.corpus import collect_bounded
from tillhouse.llm.fitting import log_odds, probability
from tillhouse.llm.levenshtein import MAX_TERM_LENGTH, LexiconTrie
from tillhouse.llm.words import combine_hashes, lag_within_text, split_words
from tillhouse.sources.staging import stage

# Symbols used inside a word to obfuscate it, and the mapping from leetspeak back to letters.
JOINERS = b"@$!*"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# Minimum abuse probability for a candidate term to be stored.
MIN_WEIGHT = 0.005

# Prior log odds that a word is an abusive term, and how much a term raises the odds of toxicity.
_TERM_LOG_ODDS, _TERM_LIFT = math.log(1e-3), 70
_MISSPELLING_PRIOR = 0.8

# Stems are fixed-length word prefixes, matched longest first.
_STEM_LENGTHS = (7, 6, 5, 4)
_STEM_LOG_ODDS = math.log(1e-4)


class Lexicon(NamedTuple):
    """Learned abuse probabilities for words and stems.

    ``terms`` maps each term to the probability that an unseen fuzzy match is also abusive.
    ``weights`` holds the probability for known words, including benign words that resemble a
    term, and ``stems`` holds it for unseen words by prefix. ``evidence`` is the log-likelihood
    ratio that one clean text and one toxic text each contribute to their words' log odds.
    """

    terms: dict[str, float]
    weights: dict[str, float]
    stems: dict[str, float]
    evidence: tuple[float, float]


def learn_lexicon(
    examples: DataFrame, seed_terms: Sequence[str], max_words: int
) -> Lexicon:
    """Score every word in ``examples`` (``text``, ``label``) by its likelihood ratio."""
    counts_df = stage(_count_words(examples))
    n_toxic, n_clean = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    clean_llr = -math.log1p(
        (_TERM_LIFT - 1) * (n_toxic / (n_toxic + n_clean) if n_toxic else 0.5)
    )
    toxic_llr = clean_llr + math.log(_TERM_LIFT)
    evidence = (F.col("toxic") * toxic_llr + F.col("clean") * clean_llr).alias(
        "evidence"
    )
    words_df = counts_df.select(
        "word", (F.col("toxic") + F.col("clean")).alias("seen"), evidence
    )

    candidates_df = words_df.where(
        F.col("evidence") + _TERM_LOG_ODDS >= log_odds(MIN_WEIGHT)
    )
    candidates = collect_bounded(candidates_df, max_words, "suspected terms")
    candidates = candidates.sort_by([("evidence", "descending"), ("word", "ascending")])
    posteriors = probability(
        candidates["evidence"].to_numpy() + _TERM_LOG_ODDS
    ).tolist()
    weights = dict(zip(candidates["word"].to_pylist(), posteriors))
    weights |= {term.lower(): 1.0 for term in seed_terms}

    terms = {word: weight for word, weight in weights.items() if weight >= 0.5}
    stems = _score_stems(words_df, clean_llr, toxic_llr, max_words)
    match_priors, match_weights = _score_fuzzy_matches(
        words_df, terms, stems, max_words
    )
    weights |= {
        word: max(weight, weights.get(word, 0.0))
        for word, weight in match_weights.items()
    }
    return Lexicon(match_priors, weights, stems, (clean_llr, toxic_llr))


def find_nearest_terms(trie: LexiconTrie, words: Sequence[str]) -> np.ndarray:
    """Return the index of each word's nearest term, or -1. Leetspeak adds no edit distance."""
    plain_flags = (word.isalpha() or word.isdigit() for word in words)
    normalised = [
        word if is_plain else word.translate(_LEETSPEAK_TABLE)
        for word, is_plain in zip(words, plain_flags)
    ]
    return trie.nearest(normalised)[0]


def get_stem_weights(stems: dict[str, float], words: Sequence[str]) -> np.ndarray:
    """Return the weight of each word's longest matching stem, or 0 if none matches."""
    word_array = pa.array(words, pa.string())
    stem_array = pa.array(stems, pa.string())
    stem_indices = (
        pc.index_in(pc.utf8_slice_codeunits(word_array, 0, n), stem_array)
        for n in _STEM_LENGTHS
    )
    return np.array([*stems.values(), 0.0])[
        pc.coalesce(*stem_indices).fill_null(-1).to_numpy()
    ]


def _count_words(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` texts and deduplicated ``toxic`` texts containing each ``word``.

    Duplicates of one toxic text would make all of its rare words look abusive, so a word counts
    once per near-duplicate group (``family``), and only if it ends a distinct trigram there.
    """
    occurrences_df = map_batches(
        examples,
        _extract_word_occurrences,
        "word string, family long, phrase long, clean long",
    )
    return (
        occurrences_df.where(F.length("word") <= MAX_TERM_LENGTH)
        .groupBy("word", "family")
        .agg(F.min("phrase").alias("phrase"), F.sum("clean").alias("clean"))
        .groupBy("word")
        .agg(F.count_distinct("phrase").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _extract_word_occurrences(batch: pa.RecordBatch) -> Iterator[Sequence]:
    """Yield the distinct words of each toxic text, then document frequencies for clean texts.

    ``phrase`` is the hash of the trigram ending at the word's first occurrence. ``family`` is the
    text's minimum trigram hash (MinHash), which its near duplicates usually share.
    """
    words = split_words(batch["text"], JOINERS)
    vocab = pa.array(words.distinct, pa.string())
    hashes = words.hashes()
    text_idx = owners(words.offsets)
    prev_hashes = lag_within_text(hashes, words.offsets)
    trigram_hashes = combine_hashes(
        combine_hashes(lag_within_text(prev_hashes, words.offsets), prev_hashes), hashes
    ).view(np.int64)
    min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_idx, trigram_hashes)

    _, first_idx = np.unique(text_idx * len(vocab) + words.codes, return_index=True)
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)[text_idx[first_idx]]
    toxic_idx, (codes, counts) = first_idx[is_toxic], np.unique_counts(
        words.codes[first_idx[~is_toxic]]
    )
    yield vocab.take(words.codes[toxic_idx]), min_hashes[
        text_idx[toxic_idx]
    ], trigram_hashes[toxic_idx], 0 * toxic_idx
    yield vocab.take(codes), pa.nulls(len(codes)), pa.nulls(len(codes)), counts


def _score_fuzzy_matches(
    words_df: DataFrame,
    terms: dict[str, float],
    stems: dict[str, float],
    max_words: int,
) -> tuple[dict[str, float], dict[str, float]]:
    """Return abuse probabilities for unseen matches, by term, and observed matches, by word."""
    term_list = list(terms)
    get_trie = cache_per_worker(words_df.sparkSession, lambda: LexiconTrie(term_list))

    def find_matches(batch: pa.RecordBatch) -> Iterator[Sequence]:
        words = batch["word"].to_pylist()
        term_idx = find_nearest_terms(get_trie(), words)
        stem_weights = get_stem_weights(stems, words)
        is_match = (term_idx >= 0) | (stem_weights > 0)
        yield *batch.filter(is_match).columns, term_idx[is_match], stem_weights[
            is_match
        ]

    schema = "word string, seen long, evidence double, term long, by_stem double"
    matches = collect_bounded(
        map_batches(words_df, find_matches, schema), max_words, "lookalike words"
    )
    matched_words, doc_counts, evidence, term_idx, stem_weights = (
        column.to_numpy() for column in matches.columns
    )

    # Use rare words as a proxy for unseen words.
    is_rare = (doc_counts <= 2) & (term_idx >= 0)
    n_rare = np.bincount(term_idx[is_rare], minlength=len(terms))
    n_misspelt = np.bincount(term_idx[is_rare & (evidence > 0)], minlength=len(terms))
    base_rate = (n_misspelt.sum() + _MISSPELLING_PRIOR * len(terms)) / max(
        1, n_rare.sum() + len(terms)
    )
    priors = (n_misspelt + base_rate) / (n_rare + 1) * np.array(list(terms.values()))
    posteriors = probability(
        log_odds(np.maximum(np.append(priors, 0)[term_idx], stem_weights)) + evidence
    )
    return dict(zip(terms, priors.tolist())), dict(
        zip(matched_words, posteriors.tolist())
    )


def _score_stems(
    words_df: DataFrame, clean_llr: float, toxic_llr: float, max_words: int
) -> dict[str, float]:
    """Map each abusive stem to the smoothed fraction of its word forms with positive evidence.

    In an inflected language, no single form may be frequent enough to learn. Each form counts
    once, so a frequent term cannot flag every word that shares its prefix. The toxic forms must
    also diverge immediately after the stem.
    """

    def extract_stem(length: int) -> Column:
        next_char = F.ascii(F.substring("word", length + 1, 1))
        return F.struct(
            F.substring("word", 1, length).alias("stem"), next_char.alias("next")
        )

    forms_df = words_df.select(
        F.inline(F.array_distinct(F.array(*map(extract_stem, _STEM_LENGTHS)))),
        "evidence",
    )
    is_toxic = F.col("evidence") > 0
    n_toxic = F.count_if(is_toxic)
    n_clean = F.count_if(~is_toxic)
    toxic_next_char = F.when(is_toxic, F.col("next"))
    is_significant = n_toxic * toxic_llr + n_clean * clean_llr + _STEM_LOG_ODDS > 0
    scored_df = forms_df.groupBy("stem").agg(
        (n_toxic / (n_toxic + n_clean + 1)).alias("share"),
        (is_significant & (F.min(toxic_next_char) < F.max(toxic_next_char))).alias(
            "abusive"
        ),
    )
    abusive_stems = collect_bounded(
        scored_df.where("abusive"), max_words, "abusive stems"
    )
    return dict(
        zip(abusive_stems["stem"].to_pylist(), abusive_stems["share"].to_pylist())
    )
