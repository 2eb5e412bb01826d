"""Build the people, product, customer and address dimensions.

Invalid keys in the extracts are passed through. The migration is responsible for deciding which
rows can be published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import renumbered
from tillhouse.functions.predicates import ascending, descending, all_not_null
from tillhouse.functions.text import split_name
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import with_sequence
from tillhouse.operators.updates import update_from
from tillhouse.schema import (
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_PEOPLE,
    DIM_PRODUCTS,
    Table,
)

LISTING_COLUMNS = ["product_id", "product_name", "category", "subcategory"]
ADDRESS_COLUMNS = ["customer_id", "country", "city", "state", "postal_code"]


def with_ordered_key(df: DataFrame, table: Table) -> DataFrame:
    """Assign surrogate keys in attribute order so that rebuilds produce the same keys."""
    attributes_df = df.select(*table.attributes)
    sort_order = ascending(table.attributes)
    return with_sequence(attributes_df, table.primary_key, table.first_key, sort_order)


def build_people(people: DataFrame) -> DataFrame:
    """Assign a ``region_id`` starting at 101 to every manager row, including duplicates."""
    return with_ordered_key(people, DIM_PEOPLE)


def first_region_ids(dim_people: DataFrame) -> DataFrame:
    """Return the minimum ``region_id`` per region, for lookups that must not fan out."""
    return dim_people.groupBy("region").agg(F.min("region_id").alias("region_id"))


def deduplicate_listings(lines: DataFrame) -> DataFrame:
    """Return the first listing per product name, with its ``action`` and ``new_product_id``.

    The product name is the natural key because source ids are reused. Each id is reserved for the
    name that sorts first among its listings, even if that name is retained under a different id.
    Other products with that id are renumbered.
    """
    listings = (
        lines.where(all_not_null("product_id", "product_name"))
        .select(*LISTING_COLUMNS)
        .distinct()
    )
    canonical_listings = keep_first(
        listings, ["product_name"], ascending(LISTING_COLUMNS)
    )
    id_owners = keep_first(listings, ["product_id"], ascending(LISTING_COLUMNS)).select(
        "product_id", "product_name", F.lit(True).alias("owns_id")
    )
    owns_id = F.col("owns_id")
    new_id = F.when(owns_id, F.col("product_id")).otherwise(renumbered("product_id"))
    return canonical_listings.join(
        id_owners, ["product_id", "product_name"], "left"
    ).select(
        *LISTING_COLUMNS,
        F.when(owns_id, "kept").otherwise("renumbered").alias("action"),
        new_id.alias("new_product_id"),
    )


def build_products(lines: DataFrame) -> DataFrame:
    """Build one row per product name. Renumbered ids may still be null or duplicated."""
    canonical_listings = deduplicate_listings(lines)
    return canonical_listings.select(
        F.col("new_product_id").alias("product_id"), *DIM_PRODUCTS.attributes
    )


def product_crosswalk(lines: DataFrame) -> DataFrame:
    """Map source listings to warehouse ids and an action: kept, renumbered, merged or dropped."""
    canonical_listings = deduplicate_listings(lines).select(
        "product_name",
        F.struct(*LISTING_COLUMNS).alias("survivor"),
        "action",
        "new_product_id",
    )
    is_valid = all_not_null("product_id", "product_name")
    action = (
        F.when(~is_valid, "dropped")
        .when(F.struct(*LISTING_COLUMNS) == F.col("survivor"), F.col("action"))
        .otherwise("merged")
    )
    return lookup(
        lines.select(*LISTING_COLUMNS).distinct(), canonical_listings, ["product_name"]
    ).select(
        *LISTING_COLUMNS,
        action.alias("action"),
        F.when(is_valid, F.col("new_product_id")).alias("new_product_id"),
    )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the first and last name from each customer's latest manual correction."""
    latest_df = keep_first(corrections, ["customer_id"], [F.desc("correction_id")])
    return latest_df.select("customer_id", "first_name", "last_name")


def build_customers(
    lines: DataFrame, labels: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Join distinct (id, name, segment) rows to gender labels, then split and correct the names.

    Customers without a label are dropped, and those with two names or labels appear twice.
    """
    customers = lines.select("customer_id", "customer_name", "segment").distinct()
    genders = labels.select("customer_id", F.col("gender_label").alias("gender"))
    labelled_df = lookup(customers, genders, ["customer_id"], "inner")
    parsed_df = labelled_df.withColumns(split_name("customer_name")).select(
        *DIM_CUSTOMERS.columns
    )
    return update_from(parsed_df, latest_corrections(corrections), ["customer_id"])


def current_customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer with the name and segment from their latest order line."""
    sort_order = [
        *descending(["order_date", "row_id"]),
        *ascending(["customer_name", "segment"]),
    ]
    latest_df = keep_first(
        lines.where(all_not_null("customer_id")), ["customer_id"], sort_order
    )
    return latest_df.select("customer_id", "customer_name", "segment")


def customer_addresses(lines: DataFrame, dim_people: DataFrame) -> DataFrame:
    """Join distinct addresses to every manager row for their region, dropping unknown regions."""
    addresses = lines.select(*ADDRESS_COLUMNS, "region").distinct()
    regions = dim_people.select("region", "region_id")
    return lookup(addresses, regions, ["region"], "inner").drop("region")


def build_customer_details(lines: DataFrame, dim_people: DataFrame) -> DataFrame:
    """The customers' addresses, with a ``customer_details_id`` from 2000."""
    return with_ordered_key(customer_addresses(lines, dim_people), DIM_CUSTOMER_DETAILS)
