"""Validate and apply product renames from users authorized to update the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.access.permissions import TABLE_WILDCARD
from tillhouse.functions.predicates import descending
from tillhouse.maintenance.renames import join_product_renames
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import enrich, lookup
from tillhouse.schema import DIM_PRODUCTS, STG_ORDERS

NOT_PERMITTED = "not_permitted"


def get_product_editors(members_df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Return each ``user_name`` allowed to update products by direct grant or direct role."""
    covers_products = F.col("object_name").isin(DIM_PRODUCTS.name, TABLE_WILDCARD)
    grantees_df = grants_df.where(
        covers_products & (F.col("privilege") == "update")
    ).select("grantee")
    role_members_df = lookup(
        members_df, grantees_df.toDF("role_name"), ["role_name"], "semi"
    )
    return (
        grantees_df.union(role_members_df.select("member_name"))
        .toDF("user_name")
        .distinct()
    )


def validate_edits(
    edits_df: DataFrame, editors_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Deduplicate edits and add a rejection ``reason``, which is null for valid edits."""
    lookups = [
        (editors_df.withColumn("permitted", F.lit(True)), ["user_name"]),
        (
            products_df.select("product_id", F.lit(True).alias("known")).distinct(),
            ["product_id"],
        ),
    ]
    reason = (
        F.when(F.isnull("permitted"), NOT_PERMITTED)
        .when(F.isnull("product_name"), "missing_name")
        .when(
            F.length("product_name") > STG_ORDERS.field("product_name").max_length,
            "too_long",
        )
        .when(F.isnull("known"), "unknown_product")
    )
    return enrich(edits_df.distinct(), lookups).select(
        *edits_df.columns, reason.alias("reason")
    )


def get_latest_renames(
    products_df: DataFrame,
    valid_edits_df: DataFrame,
    prior_renames_df: DataFrame | None,
) -> DataFrame:
    """Return the latest rename for each ``old_name`` across new edits and prior renames."""
    names_df = products_df.select("product_id", F.col("product_name").alias("old_name"))
    latest_first = descending(["edited_at", "edit_id", "product_name"])
    latest_edits_df = keep_first(valid_edits_df, ["product_id"], latest_first)
    renames_df = lookup(names_df, latest_edits_df, ["product_id"], "inner")
    renames_df = renames_df.select("old_name", "product_name", "edited_at", "edit_id")
    if prior_renames_df is not None:
        renames_df = renames_df.unionByName(prior_renames_df)
    return keep_first(renames_df, ["old_name"], latest_first)


def rename_products(
    products_df: DataFrame, renames_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Apply the latest valid renames, adding the old name, edit ID and denied edit count."""
    denied_counts_df = (
        rejected_df.where(F.col("reason") == NOT_PERMITTED)
        .groupBy("product_id")
        .count()
    )
    return lookup(
        join_product_renames(products_df, renames_df), denied_counts_df, ["product_id"]
    ).select(
        *products_df.drop("product_name").columns,
        "old_name",
        "product_name",
        F.col("edit_id").alias("applied_edit_id"),
        F.coalesce("count", F.lit(0)).alias("denied_edits"),
    )
