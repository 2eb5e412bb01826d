"""Recipes for selecting, filtering, counting, numbering and sorting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_percent
from tillhouse.functions.predicates import ascending
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.numbering import with_group_row_number, with_sequence
from tillhouse.plans.dimensions import ADDRESS_COLUMNS, LISTING_COLUMNS, build_customers
from tillhouse.sources.extracts import read_corrections, read_labels, read_lines

_SHARED_IDS = """
WITH named AS (SELECT DISTINCT product_id, product_name FROM {lines})
SELECT product_id, count(product_name) AS name_count
FROM named WHERE product_id IS NOT NULL GROUP BY product_id HAVING name_count > 1
"""


def lines_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns for a spreadsheet, using aliases that require quoting in SQL."""
    return read_lines(spark, data_dir).select(
        F.col("order_id").alias("Order"),
        F.col("product_name").alias("Product"),
        F.col("sales").alias("Net Sales"),
        to_percent("discount").alias("Discount %"),
    )


def lines_shipped_by(
    spark: SparkSession, data_dir: str, ship_mode: str = "Express"
) -> DataFrame:
    """Filter the order lines by an exact match on ``ship_mode``."""
    return read_lines(spark, data_dir).where(F.col("ship_mode") == ship_mode)


def customers_without_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers who still have no last name after the manual corrections."""
    labels = read_labels(spark, data_dir)
    corrections = read_corrections(spark, data_dir)
    customers = build_customers(read_lines(spark, data_dir), labels, corrections)
    return customers.where(F.isnull("last_name"))


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line's profit as ``gain``, ``loss``, ``even`` or, if null, ``unknown``."""
    profit = F.col("profit")
    outcome = (
        F.when(profit > 0, "gain").when(profit < 0, "loss").when(profit == 0, "even")
    )
    lines = read_lines(spark, data_dir)
    return lines.select("row_id", profit, outcome.otherwise("unknown").alias("outcome"))


def shared_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids with multiple names, using Spark SQL with a CTE."""
    return spark.sql(_SHARED_IDS, lines=read_lines(spark, data_dir))


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer addresses, treating nulls as equal."""
    return read_lines(spark, data_dir).select(*ADDRESS_COLUMNS, "region").distinct()


def lines_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per region, including a group for null regions."""
    return (
        read_lines(spark, data_dir)
        .groupBy("region")
        .agg(F.count("*").alias("line_count"))
    )


def numbered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two row numbers to each product listing, one partitioned by id and one by name."""
    listings = read_lines(spark, data_dir).select(*LISTING_COLUMNS).distinct()
    by_id = with_group_row_number(
        listings, ["product_id"], ascending(LISTING_COLUMNS), "nth_of_id"
    )
    return with_group_row_number(
        by_id, ["product_name"], ascending(LISTING_COLUMNS), "nth_of_name"
    )


def first_listing_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by product name, keeping the first in sort order."""
    listings = read_lines(spark, data_dir).select(*LISTING_COLUMNS).distinct()
    return keep_first(listings, ["product_name"], ascending(LISTING_COLUMNS))


def customers_by_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by descending line count, breaking ties by customer id."""
    lines = read_lines(spark, data_dir)
    line_counts = lines.groupBy("customer_id").agg(F.count("*").alias("line_count"))
    sort_order = [F.desc("line_count"), F.asc_nulls_last("customer_id")]
    return with_sequence(line_counts, "position", order_by=sort_order).orderBy(
        "position"
    )
