"""Detect invalid order lines and names, and lines that the warehouse would duplicate or merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.functions.predicates import all_not_null
from tillhouse.functions.text import concat_matching_labels, split_name
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.operators.joins import lookup
from tillhouse.plans.dimensions import ADDRESS_COLUMNS, latest_corrections
from tillhouse.plans.sales import SOURCE_MEASURES, returned_orders
from tillhouse.schema import MONEY_TOTAL
from tillhouse.sources.staging import stage

_KEYS = ("row_id", "order_id", "customer_id", "product_id", "product_name")
_JOIN_FIELDS = ("order_date", "ship_date", "ship_mode", "postal_code", "region")

# Source columns that form the natural key of a warehouse order.
_ORDER_IDENTITY = [
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_name",
    "postal_code",
]


def flag_invalid_lines(lines: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the failed validation rules, or null for a valid line."""
    failure_conditions = {
        "missing_key": ~all_not_null(*_KEYS),
        "missing_join_field": ~all_not_null(*_JOIN_FIELDS),
        "missing_measure": ~all_not_null(*SOURCE_MEASURES),
        "ships_before_order": F.col("ship_date") < F.col("order_date"),
        "bad_quantity": F.col("quantity") <= 0,
        "negative_sales": F.col("sales") < 0,
        "bad_discount": ~F.col("discount").between(0, 1),
    }
    return lines.withColumn("reasons", concat_matching_labels(failure_conditions))


def find_irregular_names(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Find customer names not in "first last" format and flag those covered by a correction."""
    issue = (
        F.when(F.isnull("last_name"), "no_last_name")
        .when(F.col("first_name") == "", "no_first_name")
        .when(F.col("last_name").contains(" "), "extra_space")
    )
    irregular_names = (
        lines.select("customer_id", "customer_name")
        .withColumns(split_name("customer_name"))
        .withColumn("issue", issue)
        .where(all_not_null("customer_id", "issue"))
        .distinct()
    )
    correction_flags = latest_corrections(corrections).select(
        "customer_id", all_not_null("last_name").alias("corrected")
    )
    return lookup(irregular_names, correction_flags, ["customer_id"]).fillna(
        {"corrected": False}
    )


def collapse_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on all columns except ``row_id``, keeping the lowest ``row_id``.

    ``copies`` is the number of lines in each group and ``row_ids`` the number of distinct ids.
    """
    dedupe_columns = [name for name in lines.columns if name != "row_id"]
    row_counts = lines.groupBy(*lines.columns).count()
    deduplicated = row_counts.groupBy(*dedupe_columns).agg(
        F.min("row_id").alias("row_id"),
        F.sum("count").alias("copies"),
        F.count("row_id").alias("row_ids"),
    )
    return deduplicated.select(*lines.columns, "copies", "row_ids")


def summarise_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Report the duplicate groups from ``collapse_duplicates`` and their overcounted sales."""
    surplus_sales = F.col("sales") * (F.col("copies") - 1)
    return deduplicated.where(F.col("copies") > 1).select(
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "sales",
        "copies",
        "row_ids",
        F.col("row_id").alias("kept_row_id"),
        surplus_sales.cast(MONEY_TOTAL).alias("surplus_sales"),
    )


def shared_postal_codes(lines: DataFrame) -> DataFrame:
    """Find customers with multiple addresses for one postal code.

    ``sales_at_risk`` is the amount that fan-out in the address join would overcount.
    """
    joinable_lines = lines.where(all_not_null("customer_id", "postal_code"))
    sales_at_risk = F.col("sales") * (F.col("address_count") - 1)
    return (
        select_from_distinct_rows(joinable_lines, *ADDRESS_COLUMNS, "region", "sales")
        .groupBy(*ADDRESS_COLUMNS, "region")
        .agg(F.count("*").alias("line_count"), *sum_columns("sales"))
        .groupBy("customer_id", "postal_code")
        .agg(F.count("*").alias("address_count"), *sum_columns("line_count", "sales"))
        .where(F.col("address_count") > 1)
        .withColumn("sales", F.col("sales").cast(MONEY_TOTAL))
        .withColumn("sales_at_risk", sales_at_risk.cast(MONEY_TOTAL))
    )


def find_order_key_collisions(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Find source orders that share a warehouse order key and flag conflicting return statuses."""
    source_orders = lines.where(all_not_null("order_id")).select(
        *_ORDER_IDENTITY, "order_id"
    )
    order_counts = source_orders.distinct().groupBy(*_ORDER_IDENTITY).count()
    shared_keys = stage(order_counts.where(F.col("count") > 1))
    collisions = lookup(
        source_orders, shared_keys, _ORDER_IDENTITY, "semi", match_nulls=True
    ).distinct()
    flagged_orders = stage(
        lookup(collisions, returned_orders(returns), ["order_id"]).select(
            *source_orders.columns, all_not_null("came_back").alias("is_returned")
        )
    )
    collision_stats = flagged_orders.groupBy(*_ORDER_IDENTITY).agg(
        F.count("*").alias("order_count"),
        F.min("order_id").alias("first_order_id"),
        (F.min("is_returned") != F.max("is_returned")).alias("flags_conflict"),
    )
    return lookup(
        flagged_orders, collision_stats, _ORDER_IDENTITY, match_nulls=True
    ).select(
        *source_orders.columns,
        "order_count",
        "first_order_id",
        "is_returned",
        "flags_conflict",
    )
