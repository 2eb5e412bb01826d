"""Compare the 64-bit fingerprints in each bucket by Hamming distance, handling skewed buckets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage

BITS = 64

# Shuffling one entry to its bucket takes about as long as verifying this many candidates.
ENTRY_COST = 256

BLOCK_SIZE = 2048

_BUCKET = ("table", "bucket")
_PAIRS_PER_BATCH = 1 << 19


def bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in map(int, bits))


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view(np.int64)


def as_hex(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def build_tiles(entries: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Group the ``entries`` of each bucket into arrays of bounded size.

    An entry assigns a ``fingerprint`` to a ``bucket`` of a ``table``, on the build side
    (``listed``), the probe side (``probes``) or both. Skewed buckets are hash-partitioned into
    blocks of about ``block_size``. Each pair of blocks forms a tile, and tiles are distributed
    across all tasks.
    """
    sizes = entries.groupBy(*_BUCKET).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_sizes = lookup(entries, stage(sizes.where(F.col("blocks") > 1)), _BUCKET)
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated = with_sizes.withColumns(
        {
            "own": F.pmod(F.xxhash64("fingerprint"), n_blocks),
            "other": F.explode(F.sequence(F.lit(0), n_blocks - 1)),
        }
    )
    side = F.signum(F.col("own") - F.col("other")).cast("byte").alias("side")
    entry = F.struct(*entries.drop("bucket").columns, side)
    tile_key = F.sort_array(F.array("own", "other"))
    tiles = replicated.groupBy(*_BUCKET, tile_key).agg(
        F.collect_list(entry).alias("entries")
    )
    has_candidates = (F.size("entries") > 1) & F.array_contains("entries.listed", True)
    return tiles.where(has_candidates).select("entries")


def find_close_pairs(tiles: pa.ListArray, radius: int) -> Iterator[np.ndarray]:
    """Yield bounded batches of (probe, build) entry pairs that differ in 1 to ``radius`` bits.

    Each batch holds two rows of indices into ``tiles.flatten()``. Pairs stay local to the task.
    """
    fingerprints = tiles.flatten().field("fingerprint").to_numpy().view(np.uint64)
    pairs, n_pairs = [], 0
    for probe_idx, build_idx in _iter_comparison_groups(tiles):
        distances = np.bitwise_count(
            fingerprints[probe_idx, None] ^ fingerprints[build_idx]
        )
        rows, columns = np.nonzero((distances > 0) & (distances <= radius))
        if len(rows):
            pairs.append(np.stack([probe_idx[rows], build_idx[columns]]))
            n_pairs += len(rows)
        if n_pairs >= _PAIRS_PER_BATCH:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _iter_comparison_groups(
    tiles: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices to compare: all pairs in a single-block tile, otherwise cross-block pairs."""
    entries = tiles.flatten()
    is_probe, is_build, sides = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("probes", "listed", "side")
    )
    offsets = tiles.offsets.to_numpy() - tiles.offsets[0].as_py()
    for side in np.unique(sides):
        probe_idx = np.flatnonzero(is_probe & (sides == side))
        build_idx = np.flatnonzero(is_build & (sides == -side))
        spans = (
            pairwise(np.searchsorted(idx, offsets).tolist())
            for idx in (probe_idx, build_idx)
        )
        for (probe_start, probe_end), (build_start, build_end) in zip(*spans):
            if build_start < build_end:
                step = max(1, _PAIRS_PER_BATCH // (build_end - build_start))
                for start in range(probe_start, probe_end, step):
                    yield probe_idx[start : min(start + step, probe_end)], build_idx[
                        build_start:build_end
                    ]
