"""Language identification with a small byte-level recurrent network.

The network classifies every byte, and the probabilities are mean-pooled per document. Texts are
split into windows of ``WINDOW`` bytes, so texts of any length can share a fixed-size batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    as_list_array,
    lengths_to_offsets,
    apply_text_udf,
    owners,
    to_utf8_buffer,
    sanitize_text,
    with_text_fields,
)
from tillhouse.llm.fitting import minimise_with_adam
from tillhouse.llm.gru import PADDING, Network
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, staging_area

UNDETERMINED = "und"
WINDOW = 96

_TRAINING_WINDOWS, _WINDOWS_AT_ONCE = 64, 1024

# Maps each byte to its input id: the byte value, with A-Z lower-cased.
_BYTE_TO_INPUT_ID = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: Network


def fit_languages(
    docs: DataFrame,
    max_examples: int = 10_000,
    units: int = 8,
    steps: int = 500,
    seed: int = 0,
    excerpt_length: int = 400,
) -> LanguageModel:
    """Train on excerpts from at most ``max_examples`` rows, roughly balanced by ``lang``.

    Each excerpt is up to ``excerpt_length`` characters from anywhere in its text, which bounds the
    sample size. Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model
    predicts only ``und``. Eight ``units`` suffice for a handful of languages; increase it for more.
    """
    examples = _sample_excerpts(docs, max_examples, excerpt_length)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = Network.untrained(units, max(1, len(languages)), rng)
    data, offsets = to_utf8_buffer(examples["text"].combine_chunks())
    sample_probs = 1 / (np.bincount(labels)[labels] * len(languages))

    def compute_gradients() -> Network:
        batch_idx = rng.choice(len(labels), _TRAINING_WINDOWS, p=sample_probs)
        text_starts = offsets[batch_idx]
        ends = offsets[batch_idx + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, ends - WINDOW // 2), endpoint=True
        )
        return network.gradients(_encode_windows(data, starts, ends), labels[batch_idx])

    if len(languages) > 1:
        minimise_with_adam(network, compute_gradients, steps, rate=0.03)
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's predicted language ``lang_pred``, its ``score``, and ``lang_scores``.

    ``lang_scores`` maps every language to its pooled probability, which reveals mixed-language
    texts. Ties go to the language that sorts first. A text that is null or has no letters gets
    ``und``, score 0 and a null map. Rows are scored independently, without a shuffle, and existing
    columns with these names are overwritten.
    """
    languages, network = model

    def mean_pool(texts: pa.Array) -> Sequence:
        sums = np.zeros((len(texts), len(languages)))
        for text_idx, is_valid, probs in _predict_windows(texts, network):
            np.add.at(
                sums,
                text_idx,
                np.einsum("plw,pw->lw", probs, is_valid.astype(np.float32)).T,
            )
        return [as_list_array(sums / sums.sum(axis=1, keepdims=True).clip(1e-9))]

    pooled = F.when(
        _has_letter(), apply_text_udf(mean_pool, "pooled array<double>")["pooled"]
    )
    lang_codes = F.lit(languages)
    max_score = F.array_max(pooled)
    predicted = F.get(lang_codes, (F.array_position(pooled, max_score) - 1).cast("int"))
    return docs.withColumns(
        {
            "lang_pred": F.coalesce(predicted, F.lit(UNDETERMINED)),
            "score": F.coalesce(max_score, F.lit(0.0)),
            "lang_scores": F.map_from_arrays(lang_codes, pooled),
        }
    )


def label_passages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``passages``: the spans of consecutive bytes with the same predicted ``lang``.

    ``start`` and ``end`` are zero-based UTF-8 byte offsets, with ``end`` exclusive. A null or empty
    text has no passages.
    """
    languages, network = model

    def labels_to_spans(labels: np.ndarray) -> list[tuple[int, int, str]]:
        boundaries = [
            *np.flatnonzero(np.diff(labels, prepend=-1)).tolist(),
            len(labels),
        ]
        return [
            (start, end, languages[labels[start]])
            for start, end in pairwise(boundaries)
        ]

    def predict_passages(texts: pa.Array) -> Sequence:
        batches = [
            probs.argmax(axis=1).T[is_valid.T]
            for _, is_valid, probs in _predict_windows(texts, network)
        ]
        labels = np.concatenate([np.zeros(0, np.int64), *batches])
        return [
            [
                labels_to_spans(doc_labels)
                for doc_labels in np.split(labels, to_utf8_buffer(texts)[1][1:-1])
            ]
        ]

    schema = "passages array<struct<start: int, end: int, lang: string>>"
    return with_text_fields(docs, predict_passages, schema)


def _predict_windows(
    texts: pa.Array, network: Network
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (text indices, non-padding mask, label probabilities) for each batch of windows."""
    data, offsets = to_utf8_buffer(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW))
    text_idx = owners(window_offsets)
    starts = (
        offsets[text_idx]
        + (np.arange(len(text_idx)) - window_offsets[text_idx]) * WINDOW
    )
    for start in range(0, len(text_idx), _WINDOWS_AT_ONCE):
        batch = slice(start, start + _WINDOWS_AT_ONCE)
        windows = _encode_windows(data, starts[batch], offsets[text_idx[batch] + 1])
        yield text_idx[batch], windows != PADDING, network.probabilities(windows)


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _encode_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    byte_idx = starts + np.arange(WINDOW)[:, None]
    return np.where(
        byte_idx < ends,
        _BYTE_TO_INPUT_ID.take(data.take(byte_idx, mode="clip")),
        PADDING,
    )


def _sample_excerpts(docs: DataFrame, limit: int, length: int) -> pa.Table:
    """Sample up to ``limit`` rows and an excerpt of each. Both use hashing for reproducibility."""
    labelled = docs.select("doc_id", "lang", "text").where(
        F.isnotnull("lang") & _has_letter()
    )
    with staging_area(docs.sparkSession):
        lang_counts = stage(labelled.groupBy("lang").count())
        bucket = F.pmod(F.xxhash64("doc_id", "text"), F.col("count"))
        max_offset = F.greatest(F.length(sanitize_text()) - length, F.lit(0))
        start = F.pmod(F.hash("doc_id", "text"), max_offset + 1) + 1
        excerpt = F.substr(sanitize_text(), start, F.lit(length))
        sample = lookup(labelled, lang_counts, ["lang"]).where(
            bucket * lang_counts.count() < limit
        )
        excerpts = sample.select(bucket.alias("draw"), "lang", excerpt.alias("text"))
        return excerpts.orderBy(*excerpts.columns).limit(limit).toArrow()
