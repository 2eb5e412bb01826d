"""Toxicity scoring based on a lexicon, fuzzy matching and the context of each hit.

The probability that a hit is abusive is the probability that its word is an abusive term, times
the probability that such a term is used abusively in that context type. A logistic regression then
combines a text's strongest hit, hit count and hit density. Each component starts from a prior that
distinguishes quotation from abuse and is updated from the labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    as_list_array,
    as_matrix,
    apply_text_udf,
    map_batches,
    cache_per_worker,
    sanitize_text,
)
from tillhouse.llm.corpus import sample_labels
from tillhouse.llm.fitting import fit_logistic, probability
from tillhouse.llm.levenshtein import LexiconTrie
from tillhouse.llm.lexicon import (
    JOINERS,
    MIN_WEIGHT,
    Lexicon,
    learn_lexicon,
    find_nearest_terms,
    get_stem_weights,
)
from tillhouse.llm.words import Words, split_words
from tillhouse.sources.staging import stage, staging_area

THRESHOLD = 0.5

# Bit flags that define a context type, and how each shifts the prior log odds of abuse.
QUOTED, REPORTED, ADDRESSED = 1, 2, 4
_PLAIN_LOG_ODDS = 1.2
_SHIFTS = {QUOTED: -3.0, REPORTED: -1.5, ADDRESSED: 1.2}
_NUM_CONTEXTS = 1 << len(_SHIFTS)
_PRIOR_TEXTS = 20

# Prior coefficients for the intercept, strongest hit, hit count and hit density.
_PRIOR_CURVE = np.array([-4.0, 6.0, 2.0, 0.0])
_PRIOR_PRECISION = 0.5
_MAX_LOG_ODDS_WITHOUT_HIT = -2.0

# Search windows for quotation marks and cue words, in words on each side of a hit.
_QUOTE_WINDOW, _CUE_WINDOW = 12, 4
_QUOTATION = re.compile(
    r"“[^“”]*”|„[^„“”]*[“”]|«[^«»]*»|‘[^‘’]*’"
    r"""|(?<!\w)"(?=\S)[^"]*(?<=\S)"|(?<!\w)'(?=\S)(?:[^']|\b'\b)*'(?!\w)"""
)
# Cue words for reported or mentioned speech and for direct address, in four languages.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quoted word words term insult slur sagte schrieb nannte wort "
    "beleidigung dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

_REMEMBERED_WORDS = 500_000
_REMEMBERED_BYTES = 128


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    abuse_by_context: np.ndarray
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``toxic``).

    The lexicon always includes ``seed_terms``, and contains nothing else unless both classes are
    present. Null labels are ignored, and conflicting labels resolve to toxic. Raises an error if
    the lexicon would exceed ``max_words``, since it is broadcast.
    """
    with staging_area(docs.sparkSession):
        sampled_labels = F.broadcast(
            stage(sample_labels(labels, "toxic", max_examples))
        )
        examples = docs.select("doc_id", sanitize_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        lexicon = learn_lexicon(examples, seed_terms, max_words)
        profiles, is_toxic = _profile_examples(examples, lexicon, max_examples)

    shifts = sum(
        shift * (np.arange(_NUM_CONTEXTS) & flag > 0) for flag, shift in _SHIFTS.items()
    )
    abuse_probs = probability(_PLAIN_LOG_ODDS + shifts)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(lexicon, abuse_probs, _PRIOR_CURVE)
    has_hit = profiles[:, :_NUM_CONTEXTS] >= THRESHOLD
    abuse_probs = (has_hit[is_toxic].sum(0) + _PRIOR_TEXTS * abuse_probs) / (
        has_hit.sum(0) + _PRIOR_TEXTS
    )
    coefficients = fit_logistic(
        _build_features(profiles, abuse_probs), is_toxic, _PRIOR_CURVE, _PRIOR_PRECISION
    )
    # Cap the intercept so no text is toxic without a hit, even if the lexicon misses many examples.
    coefficients[0] = min(coefficients[0], _MAX_LOG_ODDS_WITHOUT_HIT)
    return ToxicityModel(lexicon, abuse_probs, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1 and the likely abusive ``terms``.

    A null or empty text gets the same low score as any text without a hit. Rows are scored
    independently, without a shuffle, and existing columns with those names are replaced.
    """
    result = _build_toxicity_column(docs.sparkSession, model)
    return docs.withColumns({name: result[name] for name in ("score", "terms")})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(
        _build_toxicity_column(docs.sparkSession, model)["score"] < threshold
    )


class _Hits(NamedTuple):
    """The text index, word, weight and context flags of each hit, and each text's word count."""

    text: np.ndarray
    word: list[str]
    weight: np.ndarray
    context: np.ndarray
    n_words: np.ndarray

    def profiles(self) -> np.ndarray:
        """Return each text's max weight and sum of squared weights by context, then its word count.

        Squaring keeps many low-confidence hits in a long text from adding up to a confident one.
        """
        max_weights, sum_squares = np.zeros((2, len(self.n_words), _NUM_CONTEXTS))
        np.maximum.at(max_weights, (self.text, self.context), self.weight)
        np.add.at(sum_squares, (self.text, self.context), self.weight**2)
        return np.column_stack([max_weights, sum_squares, self.n_words])


class _LexiconMatcher:
    """Finds lexicon hits in texts. Each worker caches the trie lookup for each distinct word."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._trie = LexiconTrie(list(lexicon.terms))
        self._weights: dict[bytes, float] = {}

    def hits(self, texts: pa.Array) -> _Hits:
        words = split_words(texts, JOINERS)
        weights = self._weigh(words.distinct)
        positions = np.flatnonzero((weights >= MIN_WEIGHT)[words.codes])
        text_indices = words.text_of(positions)
        codes = words.codes[positions]
        contexts = np.array(
            [_get_context_flags(words, *hit) for hit in zip(positions, text_indices)],
            np.int64,
        )
        matched_words = [words.distinct[code].decode() for code in codes]
        return _Hits(
            text_indices,
            matched_words,
            weights[codes],
            contexts,
            np.diff(words.offsets),
        )

    def _weigh(self, words: list[bytes]) -> np.ndarray:
        if len(self._weights) > _REMEMBERED_WORDS:
            self._weights = {}
        uncached = [
            w for w in words if w not in self._weights and len(w) < _REMEMBERED_BYTES
        ]
        decoded = [word.decode() for word in uncached]
        term_weights = np.array([*self._lexicon.terms.values(), 0.0])
        fuzzy_weights = term_weights[find_nearest_terms(self._trie, decoded)]
        fallback_weights = np.maximum(
            fuzzy_weights, get_stem_weights(self._lexicon.stems, decoded)
        ).tolist()
        self._weights.update(
            zip(uncached, map(self._lexicon.weights.get, decoded, fallback_weights))
        )
        return np.array([self._weights.get(word, 0.0) for word in words])


def _get_context_flags(words: Words, position: int, text_index: int) -> int:
    """Return the context flags for the word at ``position``, which is in text ``text_index``."""
    first = words.offsets[text_index]
    last = words.offsets[text_index + 1] - 1
    low = position - _QUOTE_WINDOW - 1
    high = position + _QUOTE_WINDOW + 1
    start = words.ends[low] if low >= first else words.byte_offsets[text_index]
    end = words.starts[high] if high <= last else words.byte_offsets[text_index + 1]
    prefix = words.data[start : words.starts[position]].tobytes().decode()
    window = prefix + words.data[words.starts[position] : end].tobytes().decode()
    quoted = any(
        match.start() < len(prefix) < match.end()
        for match in _QUOTATION.finditer(window)
    )

    nearby_codes = words.codes[
        max(first, position - _CUE_WINDOW) : min(last, position + _CUE_WINDOW) + 1
    ]
    nearby_words = {words.distinct[code].decode() for code in nearby_codes.tolist()}
    reported, addressed = (
        not nearby_words.isdisjoint(cues)
        for cues in (_REPORTED_SPEECH_WORDS, _SECOND_PERSON_WORDS)
    )
    return QUOTED * quoted + REPORTED * reported + ADDRESSED * addressed


def _build_features(profiles: np.ndarray, abuse_by_context: np.ndarray) -> np.ndarray:
    max_weights, sum_squares, n_words = np.hsplit(
        profiles, [_NUM_CONTEXTS, 2 * _NUM_CONTEXTS]
    )
    weighted_hits = (sum_squares * abuse_by_context**2).sum(axis=1)
    hit_density = 100 * weighted_hits / (n_words[:, 0] + 50)
    max_hit_prob = (max_weights * abuse_by_context).max(axis=1)
    return np.column_stack(
        [
            np.ones(len(weighted_hits)),
            max_hit_prob,
            *np.log1p([weighted_hits, hit_density]),
        ]
    )


def _build_toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    lexicon, abuse_by_context, coefficients = model
    get_matcher = cache_per_worker(spark, lambda: _LexiconMatcher(lexicon))

    def score_batch(texts: pa.Array) -> Sequence:
        hits = get_matcher().hits(texts)
        terms_by_text: list[set[str]] = [set() for _ in hits.n_words]
        for hit_index in np.flatnonzero(hits.weight >= THRESHOLD):
            terms_by_text[hits.text[hit_index]].add(hits.word[hit_index])
        log_odds = (
            _build_features(hits.profiles(), abuse_by_context) * coefficients
        ).sum(axis=1)
        return probability(log_odds), [sorted(terms) for terms in terms_by_text]

    return apply_text_udf(score_batch, "score double, terms array<string>")


def _profile_examples(
    examples: DataFrame, lexicon: Lexicon, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hit profiles and labels, using leave-one-out word weights for each text."""
    get_matcher = cache_per_worker(
        examples.sparkSession, lambda: _LexiconMatcher(lexicon)
    )
    odds_factor_by_label = np.exp(lexicon.evidence)

    def profile_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        hits = get_matcher().hits(batch["text"])
        odds_factor = odds_factor_by_label[
            batch["label"].cast(pa.int8()).to_numpy()[hits.text]
        ]
        held_out_hits = hits._replace(
            weight=hits.weight / (hits.weight + (1 - hits.weight) * odds_factor)
        )
        yield batch["doc_id"], batch["label"], as_list_array(held_out_hits.profiles())

    profiles_df = map_batches(
        examples, profile_batch, "doc_id long, label boolean, profile array<double>"
    )
    # Examples can outnumber the sampled labels only when there are duplicate doc_ids.
    table = profiles_df.orderBy(F.xxhash64("doc_id"), "profile").limit(limit).toArrow()
    return as_matrix(table["profile"], 2 * _NUM_CONTEXTS + 1), table["label"].to_numpy()
