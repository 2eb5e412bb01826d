"""Detect benchmark passages in training text, tolerating a few word substitutions.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes only the words that its mask marks
with 1. A hash match between a document and a benchmark item gives a candidate alignment, which is
then verified word by word around the match.

A corpus has more seeds than words, so to limit the shuffle a Bloom filter of the benchmark's seeds
(at most 16 MiB) first drops those that can't match. The join and verification remove false
positives.

Items generated from the same template share seeds, so a document containing the template phrase
would join to all of them. To bound this fan-out, frequent seeds are expanded to hashes of whole
overlaps, each of which needs only one representative item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    as_list_array,
    map_batches,
    cache_per_worker,
    sanitize_text,
)
from tillhouse.llm.corpus import KEY_FIELD, join_on_document_key, document_key
from tillhouse.llm.spans import covered_positions, merged, span, total_length
from tillhouse.llm.words import GOLDEN_RATIO_64, split_words
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, stage_result

# The Bloom filter has 2^10 to 2^21 blocks of 64 bits, and a seed sets three bits in one block.
_FILTER_ORDERS = (10, 21)

# Padding values for positions beyond either end of a text. Real word hashes are forced to be odd.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 2

# Seeds in more item contexts than this are expanded; at this size expansion costs about the same.
_MOST_CONTEXTS = 64


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    The ``masks`` must be lossless: for any substitution positions, some mask has to fit in the
    window and avoid them. Items too short for an overlap must match exactly and in full. Items
    shorter than ``min_words`` are ignored, as they are indistinguishable from common phrases.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 8

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with 1, and fit in the window")
        if self.min_words < min(map(len, self.masks)) or self.window > 31:
            raise ValueError(
                "min_words must hold a mask, and the window is 31 words at most"
            )
        placements = self._placements()
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {mismatches}")

    @property
    def reach(self) -> int:
        """The maximum number of words by which an overlap can start before its seed."""
        return self.window - min(map(len, self.masks))

    @property
    def shapes(self) -> list[int]:
        """The minimal match patterns of an overlap, as bitmasks over the first seed's context."""
        min_matches = self.window - self.substitutions
        placements = self._placements()
        gapped = [
            {0, *rest} for rest in combinations(range(1, self.window), min_matches - 1)
        ]
        whole_items = [
            set(range(length)) for length in range(self.min_words, min_matches)
        ]

        def to_bitmask(matches: set[int]) -> int:
            seed_start = min(
                min(placement) for placement in placements if placement <= matches
            )
            return sum(1 << (self.reach - seed_start + pos) for pos in matches)

        return [to_bitmask(matches) for matches in gapped + whole_items]

    def _placements(self) -> list[set[int]]:
        """Return the word positions each mask selects, at each offset where it fits the window."""
        return [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Flag documents that overlap a benchmark item (``item_id``, ``text``) as ``contaminated``.

    Words are lowercased runs of letters and digits. ``overlaps`` holds the merged spans of word
    positions (zero-based, end-exclusive), ``n_overlap_words`` their total length, and ``item_ids``
    the matched items. If several items share a passage, the smallest id may represent them all.

    Null and empty texts on either side never match, and duplicate rows get identical results.
    Existing columns with these four names are replaced.
    """
    return join_on_document_key(
        docs, _find_overlaps(docs, benchmark, rule or OverlapRule())
    ).withColumns(
        {
            "contaminated": F.isnotnull("overlaps"),
            "n_overlap_words": F.coalesce(total_length(F.col("overlaps")), F.lit(0)),
            "overlaps": F.coalesce("overlaps", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    return join_on_document_key(
        docs,
        _find_overlaps(docs, benchmark, rule or OverlapRule()).select("key"),
        "anti",
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the ``key``, ``overlaps`` and ``item_ids`` of each contaminated document."""

    def compute_overlaps() -> DataFrame:
        candidates = _find_seed_matches(docs, benchmark, rule).withColumn(
            "equal", _word_match_bitmask()
        )
        verified = candidates.select(
            "key", "item_id", F.explode(_overlap_spans(rule)).alias("span")
        )
        doc_overlaps = verified.groupBy("key").agg(
            covered_positions(F.collect_set("span")).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return doc_overlaps.select(
            "key", merged(F.col("words")).alias("overlaps"), "item_ids"
        )

    return stage_result(docs.sparkSession, compute_overlaps)


def _find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join each document seed to a bounded number of item contexts with the same seed."""
    item_seeds = _extract_seeds(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"), rule, _ITEM_EDGE
    )
    min_matches = F.least("n_words", F.lit(rule.window - rule.substitutions))
    contexts = stage(
        item_seeds.where(F.col("n_words") >= rule.min_words)
        .groupBy("seed", "context", min_matches.alias("needed"))
        .agg(F.min("key.doc_id").alias("item_id"))
    )
    flagged_seeds = contexts.groupBy("seed").agg(
        (F.count("*") > _MOST_CONTEXTS).alias("crowded")
    )
    frequent_seeds = stage(flagged_seeds.where("crowded"))

    # Deduplicate expanded seeds, whose items share a whole overlap. Keep other contexts distinct.
    context_key = F.when(F.isnull("crowded"), F.col("context")).alias("apart")
    expanded = _expand_frequent_seeds(contexts, frequent_seeds, rule).select(
        "seed", "needed", context_key, "item_id", F.col("context").alias("item_context")
    )
    seed_index = keep_first(
        expanded, ["seed", "needed", "apart"], ["item_id", "item_context"]
    )
    doc_seeds = _extract_seeds(
        docs, rule, _DOCUMENT_EDGE, _build_bloom_filter(contexts.select("seed"))
    )
    return lookup(
        _expand_frequent_seeds(doc_seeds, frequent_seeds, rule),
        stage(seed_index.drop("apart")),
        ["seed"],
        "inner",
    )


def _expand_frequent_seeds(
    seeds: DataFrame, frequent_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Replace each frequent seed with one hash of its context per pattern in ``rule.shapes``."""

    def hash_masked_context(shape: Column) -> Column:
        words = F.filter("context", lambda _, pos: F.getbit(shape, pos) == 1)
        return F.xxhash64("seed", shape, words)

    expanded = F.when(
        F.col("crowded"), F.transform(F.lit(rule.shapes), hash_masked_context)
    )
    flagged_seeds = lookup(seeds, frequent_seeds, ["seed"])
    return flagged_seeds.withColumn(
        "seed", F.explode(expanded.otherwise(F.array("seed")))
    )


def _extract_seeds(
    docs: DataFrame,
    rule: OverlapRule,
    pad_value: int,
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return each ``seed`` passing the filter, with its ``position`` and surrounding word hashes."""
    context_offsets = np.arange(-rule.reach, rule.window)

    def hash_seeds(batch: pa.RecordBatch) -> Iterator[Sequence]:
        words = split_words(batch["text"])
        hashes = words.hashes()
        short_hashes = hashes.astype(np.int32) | 1
        for mask_index, mask in enumerate(rule.masks):
            seeds = np.full(max(0, len(hashes) - len(mask) + 1), mask_index, np.uint64)
            for offset in _mask_positions(mask):
                seeds *= GOLDEN_RATIO_64
                seeds += hashes[offset : offset + len(seeds)]
            positions = (
                np.flatnonzero(seed_filter(seeds))
                if seed_filter
                else np.arange(len(seeds))
            )
            positions = positions[
                words.text_of(positions) == words.text_of(positions + len(mask) - 1)
            ]
            for chunk in np.array_split(positions, len(positions) // 50_000 + 1):
                doc_indices = words.text_of(chunk)
                word_indices = chunk[:, None] + context_offsets
                start = words.offsets[doc_indices]
                end = words.offsets[doc_indices + 1]
                in_bounds = (word_indices >= start[:, None]) & (
                    word_indices < end[:, None]
                )
                context = np.where(
                    in_bounds, short_hashes.take(word_indices, mode="clip"), pad_value
                )
                keys = batch["key"].take(doc_indices)
                signed_seeds = seeds[chunk].view(np.int64)
                yield keys, signed_seeds, chunk - start, end - start, as_list_array(
                    context
                )

    schema_ddl = (
        f"{KEY_FIELD}, seed long, position int, n_words int, context array<int>"
    )
    return map_batches(
        docs.select(document_key(), sanitize_text().alias("text")),
        hash_seeds,
        schema_ddl,
    )


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the ``seed`` column and return its membership test.

    There are no false negatives, and few false positives unless there are millions of seeds.
    """
    log2_blocks = int(np.clip((2 * item_seeds.count()).bit_length(), *_FILTER_ORDERS))

    def locate_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit1, bit2, bit3 = (
            np.uint64(1) << (seeds >> shift & 63) for shift in (24, 30, 36)
        )
        return (seeds >> 64 - log2_blocks).view(np.int64), (bit1 | bit2 | bit3).view(
            np.int64
        )

    def locate_batch_bits(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield locate_bits(batch["seed"].to_numpy().view(np.uint64))

    seed_bits = map_batches(item_seeds, locate_batch_bits, "at long, bits long")
    nonzero_blocks = (
        seed_bits.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(1 << log2_blocks, np.int64)
    blocks[nonzero_blocks["at"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    get_blocks = cache_per_worker(item_seeds.sparkSession, lambda: blocks)

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        block_indices, bits = locate_bits(seeds)
        return get_blocks()[block_indices] & bits == bits

    return might_contain


def _word_match_bitmask() -> Column:
    """Return a bitmask with bit i set if the document and item contexts match at word i."""

    def match_bit(word: Column, pos: Column) -> Column:
        return F.call_function(
            "shiftleft", (word == F.get("item_context", pos)).cast("long"), pos
        )

    bits = F.transform("context", match_bit)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _overlap_spans(rule: OverlapRule) -> Column:
    """Return the span from first to last matching word of each qualifying window around a seed."""
    window_masks = ((1 << rule.window) - 1 << shift for shift in range(rule.reach + 1))
    windows = F.array(
        *(F.col("equal").bitwiseAND(F.lit(mask)) for mask in window_masks)
    )
    qualifying = F.filter(
        F.array_distinct(windows), lambda bits: F.bit_count(bits) >= F.col("needed")
    )
    context_start = F.col("position") - rule.reach

    def to_span(match_bits: Column) -> Column:
        lowest_bit = F.bit_count(match_bits.bitwiseAND(-match_bits) - 1)
        return span(
            context_start + lowest_bit, context_start + F.length(F.bin(match_bits))
        )

    return F.transform(qualifying, to_span)
