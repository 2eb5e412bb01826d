"""Sales cube over every combination of the dashboard's dimensions, with exact distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.operators.joins import union_all
from tillhouse.schema import MONEY_TOTAL

# Dimension sets are encoded as bitmasks. ``rolled_up`` marks the dimensions a row aggregates over.
DIMENSION_BITS = {"order_year": 8, "region": 4, "segment": 2, "category": 1}

_ALL_DIMENSIONS_MASK = sum(DIMENSION_BITS.values())
_CELL_KEY = ["rolled_up", *DIMENSION_BITS]
_DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_id"}


def build_sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate line, order and customer counts, sales and profit for all 16 grouping sets.

    A plain ``cube`` over four dimensions with two distinct counts would expand each line into
    48 rows. To avoid that, rows are pre-aggregated as far as possible before being expanded.
    """
    base_grain_columns = {"order_year": F.year("order_date"), "rolled_up": F.lit(0)}
    base_totals = (
        select_from_distinct_rows(
            lines, "order_date", "region", "segment", "category", "sales", "profit"
        )
        .withColumns(base_grain_columns)
        .groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("line_count"), *sum_columns("sales", "profit"))
    )
    keyed_lines = lines.withColumns(base_grain_columns)
    counts = [
        _count_distinct(keyed_lines, key, name)
        for name, key in _DISTINCT_COUNTS.items()
    ]
    return (
        union_all(
            [_roll_up(base_totals, F.lit(_ALL_DIMENSIONS_MASK)), *counts],
            fill_missing=True,
        )
        .groupBy(*_CELL_KEY)
        .agg(
            *sum_columns("line_count", *_DISTINCT_COUNTS),
            *(
                F.sum(name).cast(MONEY_TOTAL).alias(name)
                for name in ("sales", "profit")
            ),
        )
        .fillna(0, list(_DISTINCT_COUNTS))
    )


def _roll_up(df: DataFrame, dimension_mask: Column) -> DataFrame:
    """Emit each row once per subset of ``dimension_mask``, additionally rolling up that subset."""
    subset = F.col("subset")
    masked_columns = {
        name: F.when(subset.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in DIMENSION_BITS.items()
    }
    return (
        df.withColumn("subset", F.explode(F.sequence(F.lit(0), dimension_mask)))
        .where(subset.bitwiseAND(dimension_mask) == subset)
        .withColumns({**masked_columns, "rolled_up": F.col("rolled_up") + subset})
        .drop("subset")
    )


def _count_distinct(lines: DataFrame, key: str, output_column: str) -> DataFrame:
    """Return partial counts in ``output_column`` that sum to each cell's distinct ``key`` count.

    A key can be double-counted only across dimensions that vary among its lines; for an order,
    that is rarely more than the category. Counts are additive across the other dimensions. Each
    window partition has one row per base-grain cell, so even a hot key is bounded by the cube size.
    """
    key_window = Window.partitionBy(key)
    varying_mask = sum(
        F.when(
            F.equal_null(dimension, F.first(dimension).over(key_window)), 0
        ).otherwise(bit)
        for dimension, bit in DIMENSION_BITS.items()
    )
    key_cells = (
        lines.where(all_not_null(key))
        .select(key, *_CELL_KEY)
        .distinct()
        .withColumn("varying", varying_mask)
        .withColumn("varying", F.bit_or("varying").over(key_window))
    )
    distinct_key_cells = _roll_up(key_cells, F.col("varying")).distinct()
    counts = distinct_key_cells.groupBy(*_CELL_KEY, "varying").agg(
        F.count("*").alias(output_column)
    )
    return _roll_up(counts, _ALL_DIMENSIONS_MASK - F.col("varying")).drop("varying")
