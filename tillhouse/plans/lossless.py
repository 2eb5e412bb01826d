"""Build a warehouse with exactly one fact row per distinct source line.

The standard plan drops, merges or duplicates lines when the extracts are dirty. Here each
dimension has exactly one row for every value a line references, so no lookup can miss or fan out.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.identifiers import digest
from tillhouse.functions.money import fact_measures
from tillhouse.functions.predicates import ascending, all_not_null
from tillhouse.functions.text import split_name
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import enrich, lookup
from tillhouse.operators.sieve import distinct_rows
from tillhouse.operators.updates import conform, update_from
from tillhouse.plans.dimensions import (
    ADDRESS_COLUMNS,
    build_people,
    current_customers,
    first_region_ids,
    latest_corrections,
    deduplicate_listings,
    with_ordered_key,
)
from tillhouse.plans.sales import (
    LINE_KEY,
    SOURCE_MEASURES,
    assign_sales_keys,
    returned_orders,
)
from tillhouse.schema import (
    BIGINT,
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    DIM_PEOPLE,
    DIM_PRODUCTS,
    FACT_ORDER_SALES,
    NOT_RETURNED,
    PRODUCT_ID,
    RETURNED,
    Field,
)
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.staging import stage

# Orders and facts retain their source ids for lineage back to the source line.
TRACED_ORDERS = replace(
    DIM_ORDERS, fields=(*DIM_ORDERS.fields, Field("source_order_id"))
)
TRACED_FACTS = replace(
    FACT_ORDER_SALES, fields=(*FACT_ORDER_SALES.fields, Field("row_id", BIGINT))
)

GENERATED_ID_PREFIX = "GEN#"

_ORDER_KEY = [*LINE_KEY, "source_order_id"]


def build_lossless_warehouse(extracts: Extracts) -> dict[str, DataFrame]:
    """Build the six warehouse tables, keyed by table name. Long name values are not truncated."""
    (people, regions, customer_details), products, customers, returns = (
        run_concurrently(
            extracts.lines.sparkSession,
            [
                lambda: _build_location_tables(extracts),
                lambda: stage(_build_products(extracts.lines)),
                lambda: stage(_build_customers(extracts)),
                lambda: stage(returned_orders(extracts.returns)),
            ],
        )
    )
    lines = distinct_rows(extracts.lines).select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "region",
        "product_name",
        *ADDRESS_COLUMNS,
        *SOURCE_MEASURES,
    )
    product_ids = products.select("product_name", "product_id")
    lines = enrich(lines, [(regions, ["region"]), (product_ids, ["product_name"])])
    lines = lookup(
        lines, customer_details, DIM_CUSTOMER_DETAILS.attributes, match_nulls=True
    )
    sales = lookup(lines, returns, ["order_id"]).select(
        "row_id",
        F.col("order_id").alias("source_order_id"),
        *LINE_KEY,
        "region_id",
        F.when(F.col("came_back"), RETURNED)
        .otherwise(NOT_RETURNED)
        .alias("is_returned"),
        *fact_measures(),
    )
    sales = assign_sales_keys(sales, _ORDER_KEY)
    return {
        DIM_PEOPLE.name: people,
        DIM_PRODUCTS.name: products,
        DIM_CUSTOMERS.name: customers,
        DIM_CUSTOMER_DETAILS.name: customer_details,
        DIM_ORDERS.name: distinct_rows(conform(sales, TRACED_ORDERS), _ORDER_KEY),
        FACT_ORDER_SALES.name: conform(sales, TRACED_FACTS),
    }


def _build_location_tables(
    extracts: Extracts,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the people dimension, a lookup with one id per region, and the address dimension.

    Regions without a manager get a placeholder row in the people dimension.
    """
    addresses = stage(extracts.lines.select(*ADDRESS_COLUMNS, "region").distinct())
    source_regions = addresses.where(all_not_null("region")).select("region").distinct()
    unmatched_regions = source_regions.join(extracts.people, "region", "anti")
    people = build_people(
        extracts.people.unionByName(unmatched_regions, allowMissingColumns=True)
    )
    regions = first_region_ids(people)
    customer_details = with_ordered_key(
        lookup(addresses, regions, ["region"]), DIM_CUSTOMER_DETAILS
    )
    return people, regions, customer_details


def _build_products(lines: DataFrame) -> DataFrame:
    """Build one row per product name.

    A product keeps its source id if it wasn't renumbered, fits the length limit and doesn't start
    with ``GENERATED_ID_PREFIX``. Otherwise its id is generated from a hash of its name.
    """
    product_attributes = (
        lines.where(all_not_null("product_name"))
        .select(*DIM_PRODUCTS.attributes)
        .distinct()
    )
    products = keep_first(
        product_attributes, ["product_name"], ascending(["category", "subcategory"])
    )
    source_id = F.col("product_id")
    valid_listings = deduplicate_listings(lines).where(
        (F.col("action") == "kept")
        & (F.length(source_id) <= PRODUCT_ID.max_length)
        & ~source_id.startswith(GENERATED_ID_PREFIX)
    )
    generated_id = F.concat(F.lit(GENERATED_ID_PREFIX), digest(["product_name"]))
    product_id = F.coalesce(
        source_id, F.left(generated_id, F.lit(PRODUCT_ID.max_length))
    )
    joined_df = products.join(
        valid_listings.select("product_name", "product_id"), "product_name", "left"
    )
    return joined_df.select(product_id.alias("product_id"), *DIM_PRODUCTS.attributes)


def _build_customers(extracts: Extracts) -> DataFrame:
    """Build one row per customer. Gender is null if their labels are missing or conflicting."""
    resolved_gender = F.when(
        F.min("gender_label") == F.max("gender_label"), F.min("gender_label")
    )
    genders = extracts.labels.groupBy("customer_id").agg(
        resolved_gender.alias("gender")
    )
    customers = current_customers(extracts.lines).join(genders, "customer_id", "left")
    parsed_df = customers.withColumns(split_name("customer_name")).select(
        *DIM_CUSTOMERS.columns
    )
    return update_from(
        parsed_df, latest_corrections(extracts.corrections), ["customer_id"]
    )
