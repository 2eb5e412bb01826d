"""Global sequence numbers and running totals without a single-partition window.

Rows are staged with their partition id and their index within the partition. Materializing these
keeps the numbering stable across later task retries. Only one aggregate per partition is then
collected to compute each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage

_PARTITION = "_partition"
_ROW_INDEX = "_place"

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_sequence(
    df: DataFrame,
    output_col: str,
    start: int = 1,
    order_by: Sequence[Column | str] = (),
    step: int = 1,
) -> DataFrame:
    """Prepend ``output_col``, a gapless sequence beginning at ``start``.

    With ``order_by``, the sequence follows that order regardless of input partitioning.
    Otherwise it follows the existing row order, which avoids a shuffle.
    """
    indexed_df = _place(df, order_by)
    global_index = _partition_offset(indexed_df, F.count("*")) + F.col(_ROW_INDEX)
    return indexed_df.select(
        (global_index * step + start).alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    rank_col: str,
    total_col: str,
) -> DataFrame:
    """Add a 1-based row number and the running total of ``value_col``, which must be non-null."""
    indexed_df = _place(df, order_by)
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(_PARTITION).orderBy(_ROW_INDEX)
    )
    return indexed_df.select(
        *df.columns,
        (_partition_offset(indexed_df, F.count("*")) + F.col(_ROW_INDEX) + 1).alias(
            rank_col
        ),
        (_partition_offset(indexed_df, F.sum(value_col)) + local_running_total).alias(
            total_col
        ),
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key. Unlike a window, this splits hot keys across tasks."""
    numbered_df = with_sequence(df, output_col, order_by=[*keys, *order_by])
    group_offsets = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    return lookup(numbered_df, group_offsets, keys, match_nulls=True).select(
        *df.columns, (F.col(output_col) - F.col("_first") + 1).alias(output_col)
    )


def assign_stable_keys(
    df: DataFrame, existing_df: DataFrame, key_col: str, next_key: int
) -> DataFrame:
    """Reuse surrogate keys from ``existing_df`` and assign new ones starting at ``next_key``.

    Rows are matched null-safely on all columns of ``existing_df`` except ``key_col``.
    """
    natural_key = [column for column in existing_df.columns if column != key_col]
    joined_df = stage(lookup(df, existing_df, natural_key, match_nulls=True))
    unmatched_df = joined_df.where(F.isnull(key_col)).drop(key_col)
    numbered_df = with_sequence(unmatched_df, key_col, next_key, order_by=natural_key)
    return numbered_df.unionByName(joined_df.where(F.isnotnull(key_col)))


def _place(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    ordered_df = df.orderBy(*order_by) if order_by else df
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return stage(
        ordered_df.withColumns(
            {_PARTITION: F.spark_partition_id(), _ROW_INDEX: row_index}
        )
    )


def _partition_offset(indexed_df: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of ``agg_expr`` over all partitions preceding each row's partition."""
    partition_totals = indexed_df.groupBy(_PARTITION).agg(agg_expr.alias("measure"))
    totals_by_id = dict(partition_totals.collect())
    preceding_totals = (
        totals_by_id.get(partition_id, 0)
        for partition_id in range(max(totals_by_id, default=0))
    )
    data_type = partition_totals.schema["measure"].dataType.simpleString()
    # Pass one literal that Spark constant-folds into an array, avoiding a JVM call per partition.
    offsets = F.split(
        F.lit(",".join(map(str, accumulate(preceding_totals, initial=0)))), ","
    )
    return F.get(offsets.cast(f"array<{data_type}>"), F.col(_PARTITION))
