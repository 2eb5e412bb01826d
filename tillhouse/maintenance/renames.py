"""Persist product renames across warehouse refreshes.

Order lines join to products on the source name, and a refresh may reassign product ids. The store
therefore keeps a copy of the products with their source names and keys renames by those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.operators.joins import enrich, lookup
from tillhouse.schema import DIM_PRODUCTS, FACT_ORDER_SALES
from tillhouse.sources.store import StoredTable, TableStore

SOURCE_PRODUCTS = "source_products"
PRODUCT_RENAMES = "product_renames"

# Authorized edits that were already processed. Their product ids may have been reassigned since.
PROCESSED_EDITS = "settled_edits"

RENAME_TABLES = [SOURCE_PRODUCTS, PRODUCT_RENAMES, PROCESSED_EDITS]


def source_products(store: TableStore) -> StoredTable:
    """Return the published products with no renames applied."""
    return store.tables.get(SOURCE_PRODUCTS) or store.tables[DIM_PRODUCTS.name]


def join_product_renames(products: DataFrame, renames: DataFrame) -> DataFrame:
    """Join source products to ``renames`` and apply them, keeping the original as ``old_name``."""
    joined = lookup(
        products.withColumnRenamed("product_name", "old_name"), renames, ["old_name"]
    )
    return joined.withColumn("product_name", F.coalesce("product_name", "old_name"))


def reapply_renames(store: TableStore, products: StoredTable) -> dict[str, StoredTable]:
    """Reapply stored renames to rebuilt ``products`` and return the tables to publish."""
    if PRODUCT_RENAMES not in store:
        return {}
    renamed = join_product_renames(store.load(products), store.read(PRODUCT_RENAMES))
    return {
        **{name: store.tables[name] for name in RENAME_TABLES if name in store},
        DIM_PRODUCTS.name: store.write(
            DIM_PRODUCTS.name, renamed.select(*DIM_PRODUCTS.columns)
        ),
        SOURCE_PRODUCTS: products,
    }


def sales_by_source_and_stored_name(store: TableStore) -> DataFrame:
    """Return each published product's source name, stored name, applied edit id and sales."""
    source_names = store.load(source_products(store)).select(
        "product_id", "product_name"
    )
    edits = store.read(PRODUCT_RENAMES).select("old_name", "edit_id")
    facts = store.read(FACT_ORDER_SALES.name).groupBy("product_id")
    lookups = [
        (source_names.toDF("product_id", "source_name"), ["product_id"]),
        (edits.toDF("source_name", "applied_edit_id"), ["source_name"]),
        (
            facts.agg(F.count("*").alias("fact_rows"), *sum_columns("sales")),
            ["product_id"],
        ),
    ]
    products = enrich(store.read(DIM_PRODUCTS.name), lookups).fillna(0, ["fact_rows"])
    return products.select(
        "product_id",
        "source_name",
        "product_name",
        "applied_edit_id",
        "fact_rows",
        "sales",
    )
