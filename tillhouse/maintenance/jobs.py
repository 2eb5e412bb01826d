"""Entry points for jobs that modify stored tables.

Each job updates its table in ``out_dir``, first creating it from the extract if it doesn't exist.
Change batches may be applied to the same directory out of order or more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.maintenance import customers, evolution, totals
from tillhouse.maintenance.changes import (
    CHANGE_ORDER,
    describe_changes,
    split_into_batches,
    get_latest_changes,
)
from tillhouse.maintenance.merging import merge_changes
from tillhouse.maintenance.ranges import write_distinct
from tillhouse.operators.updates import insert_into, next_key
from tillhouse.plans.dimensions import (
    build_people,
    current_customers,
    customer_addresses,
)
from tillhouse.schema import DIM_CUSTOMER_DETAILS
from tillhouse.sources.extracts import (
    read_changes,
    read_lines,
    read_people,
    read_returns,
)
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import TableStore

ORDER_LINES = "order_lines"
CUSTOMERS = "customers"
CUSTOMER_VERSIONS = "customer_versions"


def merge_order_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserted, updated and deleted lines into the stored order table."""
    store = _init_order_store(spark, data_dir, out_dir)
    merge_changes(
        store,
        ORDER_LINES,
        read_changes(spark, data_dir),
        _get_column_fills(spark, data_dir),
    )
    return store.read(ORDER_LINES)


def merge_after_schema_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed while adding a region key and a return flag to the order table.

    The key is added first and the flag halfway through the feed. Lines merged later, by this job
    or by ``merge_order_changes``, are populated with every column in the table's current schema.
    """
    store = _init_order_store(spark, data_dir, out_dir)
    fills = _get_column_fills(spark, data_dir)
    batches = split_into_batches(read_changes(spark, data_dir), len(fills))
    for (column, fill), batch in zip(fills.items(), batches):
        if column not in store.tables[ORDER_LINES].schema.names:
            evolution.backfill(store, ORDER_LINES, fill)
        merge_changes(store, ORDER_LINES, batch, fills)
    return store.read(ORDER_LINES)


def diff_extract_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the change feed's net effect on each line."""
    latest = stage(get_latest_changes(read_changes(spark, data_dir)))
    return describe_changes(read_lines(spark, data_dir), latest)


def append_new_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new addresses from the change feed to the dimension, continuing its key sequence."""
    store = TableStore(spark, out_dir)
    table = DIM_CUSTOMER_DETAILS
    with staging_area(spark):
        people = build_people(read_people(spark, data_dir))
        if table.name not in store:
            insert_into(
                store, table, customer_addresses(read_lines(spark, data_dir), people)
            )
        first_new_key = next_key(store.read(table.name), table)
        addresses = customers.append_unseen_addresses(
            store, read_changes(spark, data_dir), people
        )
    return addresses.withColumn("is_new", F.col(table.primary_key) >= first_new_key)


def upsert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one current row per customer, recording the action taken by the latest upsert."""
    store = TableStore(spark, out_dir)
    existing = store.create_if_missing(
        CUSTOMERS, current_customers(read_lines(spark, data_dir))
    )
    upserted = customers.upsert(existing, read_changes(spark, data_dir))
    return store.replace(CUSTOMERS, upserted).drop(*CHANGE_ORDER)


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each customer's name and segment."""
    history = customers.build_customer_versions(read_lines(spark, data_dir))
    return TableStore(spark, out_dir).replace(CUSTOMER_VERSIONS, history)


def sales_by_customer_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by each customer's name and segment as of the order date."""
    history = customer_history(spark, data_dir, out_dir)
    return customers.aggregate_sales_by_version(read_lines(spark, data_dir), history)


def backfill_region_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add a region key to the stored order table and backfill it from the managers' sheet."""
    store = TableStore(spark, out_dir)
    store.create_if_missing(ORDER_LINES, read_lines(spark, data_dir))
    backfilled = evolution.backfill(
        store, ORDER_LINES, _get_column_fills(spark, data_dir)["region_id"]
    )
    return backfilled.select(
        "row_id", "order_id", "customer_id", "region", "sales", "region_id"
    )


def alter_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the stored order table to a new schema, quarantining lines without an order id."""
    store = TableStore(spark, out_dir)
    store.create_if_missing(ORDER_LINES, read_lines(spark, data_dir))
    migrated = evolution.migrate_lines_schema(store, ORDER_LINES)
    return migrated.select(
        "row_id", "order_id", "postal_code", "sales", "discount_rate_pct"
    )


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly totals, rewriting only the affected months."""
    store = TableStore(spark, out_dir)
    lines = read_lines(spark, data_dir)
    if totals.MONTHLY_TOTALS not in store:
        totals.store_monthly_totals(store, lines)
    affected_months = totals.refresh_affected_months(
        store, lines, read_changes(spark, data_dir)
    )
    is_rewritten = totals.month_partition_name("order_month").isin(affected_months)
    return store.read(totals.MONTHLY_TOTALS).withColumn("rewritten", is_rewritten)


def _init_order_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TableStore:
    """Open the store, creating the order table from the deduplicated extract if it is missing."""
    store = TableStore(spark, out_dir)
    if ORDER_LINES not in store:
        store.commit(
            {
                ORDER_LINES: write_distinct(
                    store, ORDER_LINES, read_lines(spark, data_dir)
                )
            }
        )
    return store


def _get_column_fills(spark: SparkSession, data_dir: str) -> dict[str, evolution.Fill]:
    """Map each optional order column to its fill function, which reads its sheet on demand."""

    def fill_region_id(lines: DataFrame) -> DataFrame:
        return evolution.with_region_id(
            lines, build_people(read_people(spark, data_dir))
        )

    def fill_is_returned(lines: DataFrame) -> DataFrame:
        return evolution.with_is_returned(lines, read_returns(spark, data_dir))

    return {"region_id": fill_region_id, "is_returned": fill_is_returned}
