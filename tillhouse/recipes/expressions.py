"""Recipes for the column expressions that renumber ids, split names and round amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import identifiers, money, text
from tillhouse.schema import MONEY_TOTAL
from tillhouse.sources.extracts import read_lines


def product_id_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first seven characters of each line's product id."""
    return _select_with_derived(
        spark, data_dir, "product_id", prefix=identifiers.product_prefix("product_id")
    )


def product_id_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last eight characters of each line's product id."""
    return _select_with_derived(
        spark, data_dir, "product_id", suffix=identifiers.product_suffix("product_id")
    )


def product_id_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric suffix of each product id, or null if it has none."""
    return _select_with_derived(
        spark, data_dir, "product_id", number=identifiers.product_number("product_id")
    )


def fallback_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback id each product would get on a collision, or null if there is none."""
    return _select_with_derived(
        spark, data_dir, "product_id", spare_id=identifiers.renumbered("product_id")
    )


def first_space_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-based position of the first space in each customer name, or 0 if absent."""
    return _select_with_derived(
        spark, data_dir, "customer_name", first_space=F.instr("customer_name", " ")
    )


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each customer name, excluding trailing spaces."""
    length = text.trimmed_length("customer_name")
    return _select_with_derived(spark, data_dir, "customer_name", name_length=length)


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer name at its first space."""
    return _select_with_derived(
        spark, data_dir, "customer_name", **text.split_name("customer_name")
    )


def line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each line's exact cost of goods sold, in currency units and in cents."""
    cost = F.col("sales") - F.col("profit")
    cost_columns = {
        "cost": cost.cast(MONEY_TOTAL),
        "cost_in_cents": (cost * 100).cast(MONEY_TOTAL),
    }
    return _select_with_derived(spark, data_dir, "sales", **cost_columns)


def sales_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line's sales to two decimal places, with ties rounded away from zero."""
    return _select_with_derived(
        spark, data_dir, "sales", rounded_sales=money.to_cents("sales")
    )


def discount_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's discount to a whole-number percentage."""
    return _select_with_derived(
        spark, data_dir, "discount", discount_rate_pct=money.to_percent("discount")
    )


def _select_with_derived(
    spark: SparkSession, data_dir: str, source: str, **derived: Column
) -> DataFrame:
    return (
        read_lines(spark, data_dir)
        .withColumns(derived)
        .select("row_id", source, *derived)
    )
