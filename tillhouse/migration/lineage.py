"""Trace row-level lineage from source lines to the migrated orders and fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import guid_to_binary, binary_guid, binary_to_guid
from tillhouse.functions.money import fact_measures
from tillhouse.functions.predicates import all_not_null
from tillhouse.maintenance.renames import source_products
from tillhouse.operators.constraints import read_with_quarantine
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.sieve import (
    distinct_rows,
    sparse_lookup,
    split_candidate_duplicates,
)
from tillhouse.plans.sales import LINE_KEY, SOURCE_MEASURES, resolve_lines
from tillhouse.schema import (
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    FACT_ORDER_SALES,
    STG_ORDERS,
)
from tillhouse.sources.store import TableStore, quarantine_of

_OUTPUT_COLUMNS = [
    "row_id",
    "source_order_id",
    "customer_id",
    "product_name",
    "source_sales",
]
_MEASURES = ["sales", "quantity", "discount_rate_pct", "profit"]


def line_crosswalk(lines: DataFrame, store: TableStore) -> DataFrame:
    """Return one row per distinct source line and matching order, published or quarantined.

    ``line_id`` is a GUID derived from the whole line, because ``row_id`` is not a reliable key.
    ``order_sales_id`` identifies the published fact row with the line's measures, if any, and
    ``reason`` is the order's quarantine reason, if any. ``order_id`` is null only for lines that
    were never migrated.
    """
    lines_with_id = distinct_rows(lines.select(*STG_ORDERS.columns)).select(
        binary_guid(STG_ORDERS.columns).alias("line_id"),
        F.col("order_id").alias("source_order_id"),
        F.col("sales").alias("source_sales"),
        *("row_id", "customer_id", "product_name", "postal_code"),
        *("order_date", "ship_date", "ship_mode", *SOURCE_MEASURES),
    )
    products = [
        store.load(source_products(store)),
        store.read(quarantine_of(DIM_PRODUCTS.name)),
    ]
    resolved = resolve_lines(
        lines_with_id,
        union_all(df.select(*DIM_PRODUCTS.columns) for df in products),
        read_with_quarantine(store, DIM_CUSTOMER_DETAILS.name).drop("reason"),
    )
    keyed_lines = resolved.select(
        "line_id",
        *_OUTPUT_COLUMNS,
        binary_guid(LINE_KEY).alias("order_id"),
        all_not_null(*LINE_KEY).alias("keeps_measures"),
        *fact_measures(),
    )

    order_id = guid_to_binary("order_id").alias("order_id")
    is_stored = F.lit(True).alias("is_stored")
    has_fact = F.isnotnull("order_sales_id")
    orders = read_with_quarantine(store, DIM_ORDERS.name).select(
        order_id, "reason", is_stored
    )
    facts = store.read(FACT_ORDER_SALES.name).select(
        "order_sales_id", order_id, *_MEASURES
    )
    joined = lookup(
        keyed_lines, facts.where(has_fact), ["order_id", *_MEASURES], match_nulls=True
    )
    # A published fact row implies a published order, so only unmatched lines need the order lookup.
    unmatched = lookup(joined.where(~has_fact), orders, ["order_id"])
    lineage = union_all(
        [joined.where(has_fact).select("*", is_stored), unmatched], fill_missing=True
    )
    return lineage.select(
        binary_to_guid("line_id").alias("line_id"),
        *_OUTPUT_COLUMNS,
        F.when(F.col("is_stored"), binary_to_guid("order_id")).alias("order_id"),
        F.when(F.col("keeps_measures"), F.col("order_sales_id")).alias(
            "order_sales_id"
        ),
        "reason",
    )


def line_outcomes(crosswalk: DataFrame) -> DataFrame:
    """Return the order counts, fact count and outcome for each line in a ``line_crosswalk``."""
    fact_key = ["order_sales_id"]
    line_columns = ["line_id", *_OUTPUT_COLUMNS]
    lines_per_fact = (
        crosswalk.where(all_not_null(*fact_key))
        .groupBy(*fact_key)
        .agg(F.count("*").alias("sharing"))
    )
    shared_facts = lines_per_fact.where(F.col("sharing") > 1)
    conditions = {
        "built_orders": F.isnotnull("order_id"),
        "published_orders": F.isnotnull("order_id") & F.isnull("reason"),
        "fact_rows": F.isnotnull("order_sales_id"),
        "shared_rows": F.isnotnull("sharing"),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    indicators = [
        condition.cast("bigint").alias(name) for name, condition in conditions.items()
    ]
    candidate_duplicates, unique = split_candidate_duplicates(crosswalk, ["line_id"])
    grouped = (
        lookup(candidate_duplicates, shared_facts, fact_key)
        .groupBy(*line_columns)
        .agg(*counts)
    )
    line_stats = grouped.unionByName(
        sparse_lookup(unique, shared_facts, fact_key).select(*line_columns, *indicators)
    )
    outcome = (
        F.when(F.col("published_orders") == 0, "quarantined")
        .when(F.col("fact_rows") == 0, "measures_lost")
        .when(F.col("fact_rows") > 1, "multiplied")
        .when(F.col("shared_rows") > 0, "merged")
        .otherwise("intact")
    )
    classified = line_stats.withColumn("outcome", outcome).drop(
        "line_id", "shared_rows"
    )
    return classified.withColumnsRenamed(
        {"source_order_id": "order_id", "source_sales": "sales"}
    )
