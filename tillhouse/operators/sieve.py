"""Bloom filter pre-filtering to reduce shuffle size when few rows can match.

The filter is built from the target keys and stored as a table of at most 2^20 words, so it can be
broadcast regardless of the key count. Rows it rejects are guaranteed not to match and skip the
shuffle. The remaining rows go through the exact join or aggregation, so false positives increase
the shuffle size but never change the result.

Each side of a split rescans the input, which must be deterministic and cheap to read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup

_WORD_BITS, _BITS_PER_KEY = 20, 3


def split_candidate_matches(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible null-safe matches in ``table`` and definite non-matches."""
    left_dtypes, right_dtypes = (df.select(*join_keys).dtypes for df in (rows, table))
    if left_dtypes != right_dtypes:
        raise ValueError(
            f"keys of different types don't hash alike: {left_dtypes} and {right_dtypes}"
        )
    return _split(_with_key_hash(rows, join_keys), _with_key_hash(table, join_keys))


def split_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates on ``keys`` and rows known to be unique.

    The split shuffles only one 64-bit hash per row.
    """
    hashed_df = _with_key_hash(rows, keys)
    return _split(
        hashed_df, hashed_df.groupBy("_hash").count().where(F.col("count") > 1)
    )


def distinct_rows(rows: DataFrame, hash_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows.distinct()`` for mostly unique data, shuffling only candidate duplicates.

    To avoid hashing every column, set ``hash_by`` to columns that distinguish most rows.
    """
    candidates_df, unique_df = split_candidate_duplicates(rows, hash_by or rows.columns)
    return unique_df.unionByName(candidates_df.distinct())


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a ``lookup`` optimized for low match rates, shuffling only candidate matches."""
    candidates_df, unmatched_df = split_candidate_matches(rows, table, join_keys)
    joined_df = lookup(candidates_df, table, join_keys, how, match_nulls=match_nulls)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_df
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("_hash", F.xxhash64(*keys))


def _split(rows: DataFrame, target_hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass and fail a Bloom filter built from ``target_hashes``.

    A hash's upper bits select the word, and each 6-bit group of its lower bits selects a bit in
    that word.
    """
    word_index = F.shiftrightunsigned("_hash", 64 - _WORD_BITS)
    bit_offsets = (
        F.shiftright("_hash", 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bit_masks = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)

    bloom_filter = target_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask

    def filter_rows(condition: Column) -> DataFrame:
        return joined_df.where(condition).drop("_hash", "_word", "_bits")

    return filter_rows(is_candidate), filter_rows(~is_candidate)
