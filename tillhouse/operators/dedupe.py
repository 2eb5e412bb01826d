"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import fingerprint


def keep_top(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Null keys are grouped like any other value."""
    return keep_top(df, keys, order_by, 1, "_position").drop("_position")


def select_from_distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Compute ``df.distinct().select(*columns)`` without shuffling the other columns.

    The other columns are replaced by a 128-bit hash. Distinct rows are merged only if they match
    on ``columns`` and their hashes collide, with probability below 10^-14 for a trillion such rows.
    """
    hash_cols = fingerprint([name for name in df.columns if name not in columns])
    return (
        df.withColumns(hash_cols)
        .select(*columns, *hash_cols)
        .distinct()
        .drop(*hash_cols)
    )
