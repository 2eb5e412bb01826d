"""Link similar fingerprints using the generalised pigeonhole principle.

Based on Qin et al., "GPH: similarity search in Hamming space" (2018). The bits are split into m
partitions, with thresholds of at least -1 that sum to radius - m + 1. Any pair within the radius
is then within the threshold in at least one partition. Each fingerprint uses the thresholds that
minimise its estimated cost, skipping partitions where it has many candidates and probing further
in others. The estimates affect only performance, never correctness.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import map_batches, sum_batches
from tillhouse.llm.hamming import (
    BITS,
    BLOCK_SIZE,
    ENTRY_COST,
    bit_mask,
    find_close_pairs,
    build_tiles,
    unpack_bits,
)
from tillhouse.sources.staging import stage

# Maximum bits per histogram. Wider partitions are split into segments, assumed to be independent.
_SEGMENT_BITS = 16

_ENTRY = "table int, bucket long, fingerprint long, probes boolean, listed boolean"


class Partition(NamedTuple):
    """A subset of the fingerprint's bit positions, split into ``segments``.

    ``shells[s][value, d]`` is the fraction of fingerprints at Hamming distance exactly ``d`` from
    ``value`` in segment ``s``.
    """

    segments: list[np.ndarray]
    shells: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        return np.concatenate(self.segments)

    def costs(self, bits: np.ndarray, total: int, radius: int) -> np.ndarray:
        """Estimate each fingerprint's probe cost at every threshold from -1 to ``radius``."""
        fractions = np.zeros((len(bits), radius + 1))
        fractions[:, 0] = 1
        for segment, shells in zip(self.segments, self.shells):
            segment_fractions = shells[_get_segment_values(bits, segment)]
            convolved = [
                (fractions[:, : d + 1] * segment_fractions[:, d::-1]).sum(axis=1)
                for d in range(radius + 1)
            ]
            fractions = np.stack(convolved, axis=1)
        n_probes = np.array([comb(len(self.bits), d) for d in range(radius + 1)], float)
        return np.pad(
            (total * fractions + ENTRY_COST * n_probes).cumsum(axis=1), ((0, 0), (1, 0))
        )


def link_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    partitions: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``radius``.

    ``fingerprints_df`` must be unique on ``fingerprint`` and is scanned several times. Each task
    reduces its verified pairs to a spanning forest, which avoids emitting every pair in a cluster
    of near duplicates. By default, larger inputs use fewer, wider bit ``partitions``.
    """
    total = fingerprints_df.count()
    layout = _plan_partitions(
        fingerprints_df,
        total,
        radius,
        partitions or choose_partition_count(total, radius),
    )

    def index_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = unpack_bits(fingerprints)
        thresholds = allocate_thresholds(
            [partition.costs(bits, total, radius) for partition in layout]
        )
        for table, partition in enumerate(layout):
            yield from _generate_index_entries(
                table, partition.bits, fingerprints, thresholds[:, table]
            )

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[Sequence]:
        fingerprints = batch["entries"].flatten().field("fingerprint").to_numpy()
        for pairs in find_close_pairs(batch["entries"], radius):
            yield _build_spanning_edges(fingerprints[pairs])

    entries_df = map_batches(fingerprints_df, index_batch, _ENTRY)
    # A retried task may emit a different spanning forest, so materialise edges before any shuffle.
    return stage(
        map_batches(
            build_tiles(entries_df, block_size), verify_candidates, "a long, b long"
        )
    )


def choose_partition_count(total: int, radius: int) -> int:
    """Return the lowest-cost partition count for ``total`` uniformly distributed fingerprints."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = (
            len(split) for split in np.array_split(range(radius + 1), n_partitions)
        )
        n_probes = sum(comb(width, d) for budget in budgets for d in range(budget))
        return n_probes * (ENTRY_COST + total / 2**width)

    return min(range(1, radius + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, total: int, n_groups: int
) -> list[np.ndarray]:
    """Build ``n_groups`` evenly sized groups, greedily adding the most correlated unassigned bit.

    ``cooccurrences[i, j]`` is how many of the ``total`` fingerprints have both bits i and j set.
    """
    joint_probs = cooccurrences / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()).clip(1e-9)
    abs_corr = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_corr, 0)

    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, n_groups)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return each fingerprint's minimum-cost thresholds that satisfy the pigeonhole constraint.

    ``costs[p][f, t + 1]`` is the cost of threshold t in partition p for fingerprint f. Dynamic
    programming allocates radius + 1 units across partitions, where u units give threshold u - 1.
    """
    budget = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, units::-1] + cost[:, : units + 1]
            for units in range(budget + 1)
        ]
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))

    remaining = np.full(len(min_costs), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(len(remaining)), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1


def _plan_partitions(
    fingerprints_df: DataFrame, total: int, radius: int, n_partitions: int
) -> list[Partition]:
    """Choose the bit partitions and build their histograms in two passes over the fingerprints."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        return bits.T @ bits

    groups = group_correlated_bits(
        sum_batches(fingerprints_df, count_cooccurrences, (BITS, BITS)),
        total,
        n_partitions,
    )
    segment_groups = [
        np.array_split(group, -(-len(group) // _SEGMENT_BITS)) for group in groups
    ]
    segments = [segment for group in segment_groups for segment in group]
    n_bins = 1 << _SEGMENT_BITS

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["fingerprint"].to_numpy())
        return np.stack(
            [
                np.bincount(_get_segment_values(bits, segment), minlength=n_bins)
                for segment in segments
            ]
        )

    fractions = iter(
        sum_batches(fingerprints_df, compute_histograms, (len(segments), n_bins))
        / max(total, 1)
    )
    return [
        Partition(
            group,
            [
                _compute_hamming_shells(next(fractions), len(segment), radius)
                for segment in group
            ],
        )
        for group in segment_groups
    ]


def _get_segment_values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _compute_hamming_shells(
    fractions: np.ndarray, width: int, radius: int
) -> np.ndarray:
    values = np.arange(1 << width)
    shells = np.zeros((len(values), radius + 1), np.float32)
    shells[:, 0] = fractions[values]
    for bit in range(width):
        shells[:, 1:] += shells[values ^ (1 << bit), :-1]
    return shells


def _generate_index_entries(
    table: int, bits: np.ndarray, fingerprints: np.ndarray, thresholds: np.ndarray
) -> Iterator[Sequence]:
    """Index each fingerprint in its own bucket and emit probes for buckets within its threshold."""
    mask = bit_mask(bits)
    table_ids = np.full(len(fingerprints), table, np.int32)
    yield table_ids, fingerprints & mask, fingerprints, thresholds >= 0, np.ones(
        len(table_ids), bool
    )
    for distance in range(1, thresholds.max(initial=0) + 1):
        queries = fingerprints[thresholds >= distance]
        is_probe = np.ones(len(queries), bool)
        for flipped_bits in combinations(bits, distance):
            yield table_ids[: len(queries)], (
                queries ^ bit_mask(flipped_bits)
            ) & mask, queries, is_probe, ~is_probe


def _build_spanning_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking the values in ``pairs`` to their connected component's minimum."""
    values, codes = np.unique(pairs.ravel(), return_inverse=True)
    a, b = codes.reshape(2, -1)
    root = np.arange(len(values))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    has_parent = root != np.arange(len(values))
    return values[has_parent], values[root[has_parent]]
