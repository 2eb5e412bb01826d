"""Recipes for key generation, updates and schema changes. Each returns the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import guid
from tillhouse.functions.predicates import ascending
from tillhouse.operators.numbering import with_sequence
from tillhouse.operators.updates import (
    add_column,
    alter_column,
    update_from,
    update_where,
)
from tillhouse.plans.dimensions import latest_corrections
from tillhouse.schema import FACT_ORDER_SALES, MONEY, NOT_RETURNED, REGION_ID, Field
from tillhouse.sources.extracts import (
    read_changes,
    read_corrections,
    read_labels,
    read_lines,
    read_returns,
)

_SHIPMENT = ["order_id", "ship_date", "ship_mode", "postal_code"]


def renumbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys to the lines, since ``row_id`` has gaps and duplicates."""
    lines = read_lines(spark, data_dir).select("row_id", "order_id", "product_id")
    return with_sequence(
        lines, "line_id", FACT_ORDER_SALES.first_key, ascending(lines.columns)
    )


def shipments_with_guids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic GUID to each distinct shipment."""
    shipments = read_lines(spark, data_dir).select(*_SHIPMENT).distinct()
    return shipments.select(guid(_SHIPMENT).alias("shipment_id"), *_SHIPMENT)


def discounts_as_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert discounts entered as percentages to fractions, e.g. 20 to 0.2."""
    discount = F.col("discount")
    is_percentage = (discount > 1) & (discount <= 100)
    lines = read_lines(spark, data_dir).select("row_id", "order_id", "discount")
    return update_where(
        lines, is_percentage, {"discount": (discount / 100).cast(MONEY)}
    )


def corrected_label_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest manual name corrections to the customer labels."""
    corrections = latest_corrections(read_corrections(spark, data_dir))
    return update_from(read_labels(spark, data_dir), corrections, ["customer_id"])


def returns_completed_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ``returned`` flags from other rows with the same ``order_id``."""
    returns = read_returns(spark, data_dir)
    flags = returns.groupBy("order_id").agg(F.max("returned").alias("returned"))
    return update_from(returns, flags, ["order_id"], where=F.isnull("returned"))


def returns_defaulting_to_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ``returned`` flags with ``No``."""
    return read_returns(spark, data_dir).fillna({"returned": NOT_RETURNED})


def lines_with_empty_region_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a typed, initially null ``region_id`` column to the order lines."""
    return add_column(read_lines(spark, data_dir), REGION_ID)


def changes_with_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the change feed's ``row_id`` to a required string. A null value fails the job."""
    return alter_column(read_changes(spark, data_dir), Field("row_id", required=True))
