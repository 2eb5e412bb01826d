"""Weighted SimHash fingerprints and near-neighbour search by Hamming distance.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling"
(2007). The bits are split into blocks, and neighbours can differ in at most ``radius`` of them.
One table is keyed on each choice of the remaining blocks, so neighbours always share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf, map_batches
from tillhouse.llm.hamming import (
    BITS,
    BLOCK_SIZE,
    ENTRY_COST,
    bit_mask,
    find_close_pairs,
    pack_bits,
    build_tiles,
    unpack_bits,
)
from tillhouse.llm.words import combine_hashes, lag_within_text, split_words
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, stage_result

RADIUS = 3

# Small enough that a batch of integer weights sums exactly in float32.
_TERMS_AT_ONCE = 1 << 15


def weighted_simhash(column: str = "text") -> Column:
    """Compute a 64-bit fingerprint of each text, independently of the rest of the corpus.

    Terms are lower-case word bigrams, weighted by log-scaled term frequency. Each term adds its
    weight to the bits set in its hash and subtracts it from the others. A fingerprint bit is set
    only if its total is positive, so a text that is null or has no words gets zero.
    """

    def compute_simhash(terms: np.ndarray) -> int:
        terms, counts = np.unique(terms, return_counts=True)
        weights = np.rint(8 * (1 + np.log(counts))).astype(np.float32)
        bit_totals = np.zeros(BITS)
        for start in range(0, len(terms), _TERMS_AT_ONCE):
            batch = slice(start, start + _TERMS_AT_ONCE)
            bit_totals += (
                2 * (weights[batch] @ unpack_bits(terms[batch])) - weights[batch].sum()
            )
        return pack_bits(bit_totals > 0).item()

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        words = split_words(texts)
        hashes = words.hashes()
        terms = combine_hashes(lag_within_text(hashes, words.offsets), hashes)
        return [
            [
                compute_simhash(doc_terms)
                for doc_terms in np.split(terms, words.offsets[1:-1])
            ]
        ]

    return apply_text_udf(fingerprint_batch, "fingerprint long", column)["fingerprint"]


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_neighbours(
    df: DataFrame,
    radius: int = RADIUS,
    n_blocks: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the neighbours of each distinct fingerprint in (``doc_id``, ``fingerprint``) rows.

    ``neighbours`` lists the other fingerprints within ``radius`` bits (at most 43,744 for radius 3)
    and is only shuffled if selected. ``n_near`` counts the other rows within the radius, including
    exact duplicates. ``first_near_id`` is the minimum id within the radius, including the
    fingerprint's own rows. Null fingerprints are ignored.

    By default, ``n_blocks`` grows with the input size, giving more tables with smaller buckets.
    """
    grouped = df.where(F.isnotnull("fingerprint")).groupBy("fingerprint")
    min_doc_id = F.min(F.col("doc_id").cast("long")).alias("least")
    distinct = stage(grouped.agg(F.count("*").alias("copies"), min_doc_id))
    masks = build_table_masks(
        radius, n_blocks or choose_block_count(distinct.count(), radius)
    )

    # Masking a table's blocks groups the same fingerprints as permuting them to the front.
    buckets = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))
    entries = distinct.select("*", F.posexplode(buckets).alias("table", "bucket"))
    entries = entries.withColumns({"probes": F.lit(True), "listed": F.lit(True)})
    matches = map_batches(
        build_tiles(entries, block_size),
        lambda batch: _summarise_neighbours(batch["entries"], masks, radius),
        "fingerprint long, others array<long>, their_copies long, their_least long",
    )
    neighbours = matches.groupBy("fingerprint").agg(
        F.sort_array(F.flatten(F.collect_list("others"))).alias("others"),
        F.sum("their_copies").alias("their_copies"),
        F.min("their_least").alias("their_least"),
    )
    return lookup(distinct, neighbours, ["fingerprint"]).select(
        "fingerprint",
        F.coalesce("others", F.array()).alias("neighbours"),
        (F.col("copies") - 1 + F.coalesce("their_copies", F.lit(0))).alias("n_near"),
        F.least("least", "their_least").alias("first_near_id"),
    )


def with_near_counts(df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``n_near`` and ``first_near_id`` columns. The input is read twice, so stage it first."""

    def count_neighbours() -> DataFrame:
        return find_neighbours(df, radius).drop("neighbours")

    # Staged counts share no shuffle with this join, so Spark can split skewed partitions.
    counts = stage_result(df.sparkSession, count_neighbours)
    return lookup(df.drop("n_near", "first_near_id"), counts, ["fingerprint"])


def build_table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return one bit mask per table, selecting that table's leading blocks."""
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"the blocks must outnumber the radius, and be {BITS} at most")
    blocks = np.array_split(range(BITS), n_blocks)
    return [
        bit_mask(chain(*leading)) for leading in combinations(blocks, n_blocks - radius)
    ]


def choose_block_count(total: int, radius: int) -> int:
    """Return the lowest-cost block count for ``total`` uniformly distributed fingerprints."""

    def estimate_cost(n_blocks: int) -> float:
        return comb(n_blocks, radius) * (
            ENTRY_COST + total / 2 ** (BITS * (1 - radius / n_blocks))
        )

    return min(range(radius + 1, BITS + 1), key=estimate_cost)


def _summarise_neighbours(
    tiles: pa.ListArray, masks: list[int], radius: int
) -> Iterator[Sequence]:
    """Aggregate neighbours per fingerprint, counting each pair only in its first matching table."""
    entries = pa.Table.from_struct_array(tiles.flatten())
    fingerprints = entries["fingerprint"].to_numpy()
    tables = entries["table"].to_numpy()
    for probe_idx, match_idx in find_close_pairs(tiles, radius):
        diff_bits = fingerprints[probe_idx] ^ fingerprints[match_idx]
        table = tables[probe_idx]
        is_first = np.ones(len(probe_idx), bool)
        for table_idx, mask in enumerate(masks):
            is_first &= (table <= table_idx) | (diff_bits & mask != 0)
        pairs = entries.take(match_idx[is_first]).append_column(
            "own", [fingerprints[probe_idx[is_first]]]
        )
        aggregations = [("fingerprint", "list"), ("copies", "sum"), ("least", "min")]
        summary = pairs.group_by("own", use_threads=False).aggregate(aggregations)
        names = ("own", "fingerprint_list", "copies_sum", "least_min")
        yield [summary[name].combine_chunks() for name in names]
