"""Entity resolution for products and customers that appear under multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import fingerprint
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup, spread
from tillhouse.sources.staging import stage


def product_families(lines: DataFrame) -> DataFrame:
    """Group product (ID, name) pairs into connected components by shared ID or name."""
    valid_lines = lines.where(all_not_null("product_id", "product_name"))
    pairs = valid_lines.select("product_id", "product_name").distinct()
    # Link each ID to the minimum ID for its name to avoid generating all pairwise edges.
    min_ids = keep_first(pairs, ["product_name"], ["product_id"]).toDF(
        "anchor", "product_name"
    )
    edges = stage(lookup(pairs, min_ids, ["product_name"]))
    components = connected_components(edges.select("product_id", "anchor"))

    grouped = lookup(edges, components.toDF("product_id", "group_id"), ["product_id"])
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "product_id"))
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("product_id").alias("id_count"),
        F.count_if(F.col("product_id") == F.col("anchor")).alias("name_count"),
    )
    return lookup(grouped.drop("anchor"), group_sizes, ["group_id"])


def duplicate_customers(lines: DataFrame) -> DataFrame:
    """Cluster customers linked by a shared postal code and names within edit distance 1."""
    customers = stage(
        lines.where(all_not_null("customer_id", "customer_name", "postal_code"))
        .select(
            "customer_id", "postal_code", F.lower(F.trim("customer_name")).alias("name")
        )
        .where(F.col("name") != "")
        .distinct()
    )
    names = customers.groupBy("name", "postal_code").agg(
        F.min("customer_id").alias("holder")
    )
    exact_matches = lookup(customers, names, ["name", "postal_code"])
    edges = exact_matches.select("customer_id", "holder").union(_one_edit_links(names))

    components = connected_components(edges).toDF("customer_id", "master_id")
    group_sizes = components.groupBy("master_id").agg(F.count("*").alias("group_size"))
    return lookup(components, group_sizes, ["master_id"])


def _one_edit_links(names: DataFrame) -> DataFrame:
    """Build edges between customers with names one edit apart, without pairwise comparison.

    Each name expands to (prefix, wildcard, suffix) patterns, where the wildcard matches zero or
    one character. Two distinct names are one edit apart if and only if they share a pattern.
    All names sharing a pattern match each other, so each is linked to a single representative.
    A pattern has at most one name per wildcard character, regardless of postal code skew.
    """
    length = F.length("name")
    split_index = F.col("cut")
    patterns = (
        spread(names)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), 2 * length)))
        .withColumn("before", F.left("name", F.shiftright(split_index, 1)))
        .withColumn("after", F.right("name", length - F.shiftright(split_index + 1, 1)))
    )
    pattern_hash = fingerprint(["before", "after"])
    representative_id = F.min("holder").over(
        Window.partitionBy(*pattern_hash, "postal_code")
    )
    return patterns.withColumns(pattern_hash).select("holder", representative_id)
