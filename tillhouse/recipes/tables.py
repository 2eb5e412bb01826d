"""Recipes for reading, creating, loading and rebuilding tables and temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.updates import conform, insert_into
from tillhouse.plans.dimensions import LISTING_COLUMNS
from tillhouse.schema import BIGINT, DATE, INT, MONEY, ORDER_RETURNS, Field, Table
from tillhouse.sources.extracts import read_lines, read_returns
from tillhouse.sources.store import TableStore

DELIVERY_NOTES = Table(
    "delivery_notes",
    (
        Field("order_id"),
        Field("ship_date", DATE),
        Field("postal_code"),
        Field("quantity", INT),
        Field("sales", MONEY),
        Field("signed_by"),
    ),
)
RETURN_NOTICES = Table(
    "return_notices",
    (
        Field("return_id", BIGINT),
        Field("order_id"),
        Field("returned"),
        Field("refund", MONEY),
    ),
    primary_key="return_id",
    generated_key=True,
    first_key=ORDER_RETURNS.first_key,
)


def all_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every row and column of the order extract."""
    return read_lines(spark, data_dir)


def create_delivery_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lines with a declared schema, casting types and adding a missing column as null."""
    notes = conform(read_lines(spark, data_dir), DELIVERY_NOTES)
    return TableStore(spark, out_dir).replace(DELIVERY_NOTES.name, notes)


def insert_return_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the distinct returns to a table with a generated surrogate key."""
    notices = read_returns(spark, data_dir).select("order_id", "returned").distinct()
    return insert_into(TableStore(spark, out_dir), RETURN_NOTICES, notices)


def listings_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product listings per category using temporary views.

    Registers the ``staged_lines`` view and the ``product_listings`` view derived from it.
    """
    read_lines(spark, data_dir).createOrReplaceTempView("staged_lines")
    listings = spark.table("staged_lines").select(*LISTING_COLUMNS).distinct()
    listings.createOrReplaceTempView("product_listings")
    return spark.sql(
        "SELECT category, count(*) AS listings FROM product_listings GROUP BY ALL"
    )


def rebuild_product_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop the ``product_listings`` table and view, then recreate the table from the extract."""
    store = TableStore(spark, out_dir)
    name = "product_listings"
    store.drop(name)
    spark.catalog.dropTempView(name)
    return store.create_if_missing(
        name, read_lines(spark, data_dir).select(*LISTING_COLUMNS).distinct()
    )
