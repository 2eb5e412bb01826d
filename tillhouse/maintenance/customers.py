"""Maintain customer data: current state (SCD Type 1), history (SCD Type 2) and new addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.functions.predicates import ascending, descending, all_not_null
from tillhouse.maintenance.changes import CHANGE_ORDER, get_upserted_lines, is_delete
from tillhouse.operators.dedupe import keep_first, select_from_distinct_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.updates import add_column, insert_into
from tillhouse.plans.dimensions import customer_addresses
from tillhouse.schema import DIM_CUSTOMER_DETAILS, ORDER_CHANGES
from tillhouse.sources.store import TableStore

TRACKED_COLUMNS = ["customer_name", "segment"]


def upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each customer's latest name and segment, and record the ``action`` taken.

    Each row stores its change's event time, so an older, late-arriving change cannot overwrite it.
    Deleting an order line never removes its customer.
    """
    for name in CHANGE_ORDER:
        target = add_column(target, ORDER_CHANGES.field(name))
    customer_changes = changes.where(~is_delete() & all_not_null("customer_id"))
    latest_changes = keep_first(
        customer_changes, ["customer_id"], descending(CHANGE_ORDER)
    )
    record = F.struct(
        F.struct(*CHANGE_ORDER).alias("version"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    merged = target.select("customer_id", record.alias("old")).join(
        latest_changes.select("customer_id", record.alias("new")), "customer_id", "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("later.state") != F.col("old.state"), "updated")
        .otherwise("unchanged")
    )
    current = merged.withColumn("later", F.greatest("old", "new"))
    return current.select(
        "customer_id", "later.state.*", action.alias("action"), "later.version.*"
    )


def build_customer_versions(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history, with a new version for each change of name or segment.

    Lines are first deduplicated to one per customer and day, so each window partition is bounded
    by the number of days even for skewed customer keys.
    """
    day_keys = ["customer_id", "order_date"]
    latest_first = [*descending(["row_id"]), *ascending(TRACKED_COLUMNS)]
    daily = keep_first(
        lines.where(all_not_null(*day_keys)), day_keys, latest_first
    ).select(*day_keys, *TRACKED_COLUMNS)

    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    state = F.struct(*TRACKED_COLUMNS)
    flagged = daily.withColumn(
        "starts", ~state.eqNullSafe(F.lag(state).over(customer_window))
    )
    valid_to = F.lead("order_date").over(customer_window)
    return flagged.where("starts").select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        *TRACKED_COLUMNS,
        F.col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def aggregate_sales_by_version(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate distinct order lines by the customer version valid on their order date.

    Lines without a customer or date get a null version. Versions are resolved once per customer
    and day, which allows an equi-join and avoids fan-out for customers with many versions.
    """
    day_keys = ["customer_id", "order_date"]
    version_keys = ["customer_id", "version"]
    version_starts = history.select(
        *version_keys, F.col("valid_from").alias("order_date")
    )
    days = (
        lines.where(all_not_null(*day_keys))
        .select(*day_keys)
        .unionByName(version_starts, allowMissingColumns=True)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    daily_versions = (
        days.groupBy(*day_keys)
        .agg(F.max("version").alias("starting"))
        .select(*day_keys, F.max("starting").over(customer_window).alias("version"))
    )

    measures = ["sales", "profit", "quantity"]
    versioned_lines = lookup(
        select_from_distinct_rows(lines, *day_keys, "order_id", *measures),
        daily_versions,
        day_keys,
    )
    totals = versioned_lines.groupBy(*version_keys).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        *sum_columns(*measures),
    )
    return lookup(totals, history, version_keys).select(
        *version_keys,
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "line_count",
        "order_count",
        *measures,
    )


def append_unseen_addresses(
    store: TableStore, changes: DataFrame, dim_people: DataFrame
) -> DataFrame:
    """Append new addresses from ``changes`` to the stored dimension and return the updated table."""
    table = DIM_CUSTOMER_DETAILS
    addresses = customer_addresses(get_upserted_lines(changes), dim_people)
    new_addresses = lookup(
        addresses, store.read(table.name), table.attributes, "anti", match_nulls=True
    )
    return insert_into(store, table, new_addresses)
