"""Streaming tables derived from order lines.

These use no watermark, because rows and their duplicates may arrive arbitrarily late.
Deduplication state holds a 128-bit fingerprint per line instead of the full row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import fingerprint
from tillhouse.functions.money import sum_columns
from tillhouse.functions.predicates import all_not_null
from tillhouse.maintenance.changes import CHANGE_ORDER, is_delete
from tillhouse.schema import NOT_RETURNED, RETURNED
from tillhouse.streaming.runtime import KeyedTable, deduplicate_arrow_batches

DAILY_SALES = KeyedTable("daily_sales", key=("order_date", "region", "category"))
ORDER_FLAGS = KeyedTable("order_flags", key=("order_id",))
PRODUCT_CONFLICTS = KeyedTable("product_conflicts", key=("conflict", "shared_value"))

# Versioned by change time, so a late-arriving change cannot overwrite newer state.
LINE_STATES = KeyedTable("line_states", key=("row_id",), version=CHANGE_ORDER)


def daily_sales(lines_df: DataFrame) -> DataFrame:
    """Compute running totals of deduplicated order lines by day, region and category."""
    aggregations = [
        F.count("*").alias("line_count"),
        *sum_columns("sales", "profit", "quantity"),
    ]
    deduplicated_df = _deduplicate_lines(
        lines_df, *DAILY_SALES.key, "sales", "profit", "quantity"
    )
    return deduplicated_df.groupBy(*DAILY_SALES.key).agg(*aggregations)


def line_states(changes_df: DataFrame) -> DataFrame:
    """Map each change event to the resulting order line state. Deletes become tombstones."""
    payload_columns = (
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "sales",
        "quantity",
        "profit",
    )
    return changes_df.select(
        "row_id",
        "change_id",
        "changed_at",
        is_delete().alias("is_deleted"),
        *(F.when(~is_delete(), F.col(name)).alias(name) for name in payload_columns),
    )


def order_flags(lines_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Compute running totals and the return flag for each order.

    The streams are unioned and aggregated instead of joined, so state is one row per order for
    any number of lines and returns. A return is held in state until a line of its order arrives.
    """
    deduplicated_df = _deduplicate_lines(
        lines_df.where(all_not_null("order_id")), "order_id", "order_date", "sales"
    )
    valid_returns_df = returns_df.where(
        all_not_null("order_id") & (F.col("returned") == RETURNED)
    )
    return (
        deduplicated_df.unionByName(valid_returns_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count_if(F.isnull("returned")).alias("line_count"),
            *sum_columns("sales"),
            F.when(F.count("returned") > 0, RETURNED)
            .otherwise(NOT_RETURNED)
            .alias("is_returned"),
        )
        .where(F.col("line_count") > 0)
    )


def product_conflicts(lines_df: DataFrame) -> DataFrame:
    """Emit a conflict as soon as a product ID has multiple names or a name has multiple IDs."""
    product_columns = ("product_id", "product_name")
    stacked_mappings = F.stack(
        F.lit(2),
        F.lit("id"),
        *product_columns,
        F.lit("name"),
        *reversed(product_columns),
    )
    return (
        deduplicate_arrow_batches(
            lines_df.where(all_not_null(*product_columns)).select(*product_columns)
        )
        .dropDuplicates()
        .select(stacked_mappings.alias("conflict", "shared_value", "variant"))
        .groupBy(*PRODUCT_CONFLICTS.key)
        .agg(
            F.count("*").alias("variant_count"),
            F.min("variant").alias("first_variant"),
            F.max("variant").alias("last_variant"),
        )
        .where(F.col("variant_count") > 1)
    )


def _deduplicate_lines(lines_df: DataFrame, *columns: str) -> DataFrame:
    hash_columns = fingerprint(lines_df.columns)
    hashed_df = lines_df.withColumns(hash_columns).select(*columns, *hash_columns)
    return (
        deduplicate_arrow_batches(hashed_df)
        .dropDuplicates(list(hash_columns))
        .drop(*hash_columns)
    )
