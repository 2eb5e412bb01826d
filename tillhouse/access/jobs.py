"""Job entry points for reporting on permissions and their usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.access import audit, edits
from tillhouse.access.permissions import (
    resolve_direct_permissions,
    resolve_inherited_permissions,
    read_policy,
)
from tillhouse.maintenance.renames import (
    PRODUCT_RENAMES,
    PROCESSED_EDITS,
    SOURCE_PRODUCTS,
    source_products,
)
from tillhouse.operators.constraints import write_with_quarantine
from tillhouse.operators.joins import lookup, union_all
from tillhouse.plans.dimensions import build_products
from tillhouse.schema import (
    ACCESS_GRANTS,
    ACCESS_LOG,
    DIM_PRODUCTS,
    PRODUCT_EDITS,
    ROLE_MEMBERS,
)
from tillhouse.sources.extracts import read_lines, read_table
from tillhouse.sources.store import TableStore, quarantine_of

PERMISSIONS = "permissions"
GRANTED_STATEMENTS = "granted_statements"
DENIED_STATEMENTS = "denied_statements"


def effective_permissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's effective table permissions from role, user and schema-wide grants."""
    permissions_df = resolve_direct_permissions(read_policy(spark, data_dir))
    return TableStore(spark, out_dir).replace(PERMISSIONS, permissions_df)


def nested_role_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permissions users inherit through nested roles, with the inheritance depth."""
    return resolve_inherited_permissions(read_policy(spark, data_dir))


def access_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify logged statements as granted or denied and write them to separate tables."""
    log_df = read_table(spark, data_dir, ACCESS_LOG)
    audited_df = audit.check_event_permissions(log_df, read_policy(spark, data_dir))
    store = TableStore(spark, out_dir)
    table_names = (GRANTED_STATEMENTS, DENIED_STATEMENTS)
    destination = F.when(F.col("granted"), GRANTED_STATEMENTS).otherwise(
        DENIED_STATEMENTS
    )
    store.commit(
        store.write_split(
            audited_df, destination, dict.fromkeys(table_names, audited_df.columns)
        )
    )
    return union_all(map(store.read, table_names))


def unused_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find permissions unused for 30 days, as candidates for revocation."""
    log_df = read_table(spark, data_dir, ACCESS_LOG)
    return audit.find_unused_permissions(log_df, read_policy(spark, data_dir))


def apply_product_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply authorized renames to the product dimension and quarantine rejected edits.

    Renames persist across later edit batches, refreshes and fact table rebuilds.
    Replayed edits are skipped because their product ID may have been reassigned.
    """
    store = TableStore(spark, out_dir)
    products_table = DIM_PRODUCTS.name
    edits_table = PRODUCT_EDITS.name
    store.create_if_missing(products_table, build_products(read_lines(spark, data_dir)))
    products_df = store.load(source_products(store))
    edits_df, members_df, grants_df = (
        read_table(spark, data_dir, table)
        for table in (PRODUCT_EDITS, ROLE_MEMBERS, ACCESS_GRANTS)
    )
    validated_df = edits.validate_edits(
        edits_df, edits.get_product_editors(members_df, grants_df), products_df
    )
    validation_tables = write_with_quarantine(store, edits_table, validated_df)

    valid_df, rejected_df = (
        store.load(validation_tables[name])
        for name in (edits_table, quarantine_of(edits_table))
    )
    authorized_dfs = [
        valid_df,
        rejected_df.where(F.col("reason") != edits.NOT_PERMITTED),
    ]
    if PROCESSED_EDITS in store:
        authorized_dfs.append(store.read(PROCESSED_EDITS))
        valid_df = lookup(valid_df, store.read(PROCESSED_EDITS), ["edit_id"], "anti")
    processed_ids_df = union_all(
        df.select("edit_id") for df in authorized_dfs
    ).distinct()

    prior_renames_df = store.read(PRODUCT_RENAMES) if PRODUCT_RENAMES in store else None
    renames = store.write(
        PRODUCT_RENAMES,
        edits.get_latest_renames(products_df, valid_df, prior_renames_df),
    )
    renamed_products = store.write(
        products_table,
        edits.rename_products(products_df, store.load(renames), rejected_df),
    )
    state_tables = {
        SOURCE_PRODUCTS: source_products(store),
        PRODUCT_RENAMES: renames,
        PROCESSED_EDITS: store.write(PROCESSED_EDITS, processed_ids_df),
    }
    store.commit(
        {
            **validation_tables,
            **state_tables,
            products_table: renamed_products.narrowed(DIM_PRODUCTS.columns),
        }
    )
    return store.load(renamed_products).drop("category", "subcategory")
