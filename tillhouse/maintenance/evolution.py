"""Schema evolution for the stored order lines. Each change is committed atomically."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_percent
from tillhouse.functions.text import format_postal_code
from tillhouse.maintenance.ranges import (
    repartition_by_id_range,
    rewrite_ranges,
    write_ranges,
)
from tillhouse.operators.constraints import NULL_KEY
from tillhouse.operators.joins import lookup
from tillhouse.operators.sieve import split_candidate_matches
from tillhouse.operators.updates import add_column, alter_column, update_from
from tillhouse.plans.dimensions import first_region_ids
from tillhouse.plans.sales import returned_orders
from tillhouse.schema import NOT_RETURNED, REGION_ID, RETURNED, Field
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore, quarantine_of

# Adds a column missing from the extract and the change feed, without dropping or duplicating rows.
# If it shuffles rows, it must repartition those rows by id range afterwards.
Fill = Callable[[DataFrame], DataFrame]


def backfill(store: TableStore, name: str, fill: Fill) -> DataFrame:
    """Add a column to a stored table, or recompute it if it exists, and return the table."""
    with staging_area(store.spark):
        store.commit({name: rewrite_ranges(store, name, fill(store.read(name)))})
    return store.read(name)


def migrate_lines_schema(store: TableStore, name: str) -> DataFrame:
    """Migrate order lines to string postal codes, integer percentages and a required order id.

    Lines with a null order id are written to the quarantine table with the old schema.
    """
    if not is_migrated(store.read(name)):
        (converted, rejected), quarantine = convert_to_new_schema(
            store.read(name)
        ), quarantine_of(name)
        written = write_ranges(store, name, converted)
        store.commit({name: written, quarantine: store.write(quarantine, rejected)})
    return store.read(name)


def with_region_id(lines: DataFrame, dim_people: DataFrame) -> DataFrame:
    return update_from(
        add_column(lines, REGION_ID), first_region_ids(dim_people), ["region"]
    )


def with_is_returned(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``is_returned``: "Yes" if the returns sheet marks the order exactly "Yes", else "No"."""
    flag = F.when(F.col("came_back"), RETURNED).otherwise(NOT_RETURNED)
    returned = returned_orders(returns)
    candidates, unmatched = split_candidate_matches(lines, returned, ["order_id"])
    joined = repartition_by_id_range(lookup(candidates, returned, ["order_id"]))
    combined = joined.unionByName(unmatched, allowMissingColumns=True)
    return combined.withColumn("is_returned", flag).drop("came_back")


def is_migrated(lines: DataFrame) -> bool:
    return "discount_rate_pct" in lines.columns


def convert_to_new_schema(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines in the new schema and the rejected lines with a ``reason``."""
    converted = (
        lines.where(F.isnotnull("order_id"))
        .withColumn("postal_code", format_postal_code(F.col("postal_code")))
        .withColumn("discount", to_percent("discount"))
        .withColumnRenamed("discount", "discount_rate_pct")
    )
    rejected = lines.where(F.isnull("order_id")).withColumn(
        "reason", F.lit(f"{NULL_KEY}:order_id")
    )
    return alter_column(converted, Field("order_id", required=True)), rejected
