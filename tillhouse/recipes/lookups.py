"""Recipes that apply the migration's lookup joins to the order lines, before rows are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.predicates import ascending
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import enrich, lookup
from tillhouse.plans.dimensions import (
    LISTING_COLUMNS,
    build_customer_details,
    build_people,
)
from tillhouse.plans.warehouse import resolve_with_returns
from tillhouse.sources.extracts import read_lines, read_people, read_returns


def lines_with_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join lines to their regional managers, dropping lines with no matching region."""
    lines = read_lines(spark, data_dir).select("row_id", "region")
    return lookup(lines, read_people(spark, data_dir), ["region"], "inner")


def lines_with_return_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lines to their order's return flags.

    Unmatched lines get a null flag. Conflicting flags produce one row per flag.
    """
    lines = read_lines(spark, data_dir).select("row_id", "order_id")
    return lookup(lines, read_returns(spark, data_dir).distinct(), ["order_id"])


def lines_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to every address that matches its customer id and postal code."""
    lines = read_lines(spark, data_dir)
    join_keys = ["customer_id", "postal_code"]
    customer_details = build_customer_details(
        lines, build_people(read_people(spark, data_dir))
    )
    addresses = customer_details.select(*join_keys, "customer_details_id", "city")
    return lookup(lines.select("row_id", *join_keys), addresses, join_keys)


def listings_with_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product listing to the product name that sorts first for its id."""
    listings = read_lines(spark, data_dir).select(*LISTING_COLUMNS).distinct()
    first_listings = keep_first(listings, ["product_id"], ascending(LISTING_COLUMNS))
    name_lookup = first_listings.select(
        "product_id", F.col("product_name").alias("first_product_name")
    )
    return lookup(listings, name_lookup, ["product_id"])


def lines_with_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with the product, address, return and region lookups."""
    resolved, returns = resolve_with_returns(spark, data_dir)
    lookups = [(returns, ["order_id"]), (resolved.people, ["region"])]
    enriched = enrich(resolved.lines.drop("region_id"), lookups)
    return enriched.select(
        "row_id", "product_id", "customer_details_id", "returned", "region_id"
    )
