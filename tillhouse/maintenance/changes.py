"""Apply the CDC feed of inserts, updates and deletes to the order lines, and report its effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_or_zero
from tillhouse.functions.predicates import descending
from tillhouse.functions.text import concat_matching_labels
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.sieve import split_candidate_matches, sparse_lookup
from tillhouse.schema import MONEY_TOTAL, STG_ORDERS

# Changes are ordered by event time, not arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ``row_id``. Functions below take this as ``latest_changes``."""
    return keep_first(changes, ["row_id"], descending(CHANGE_ORDER))


def split_into_batches(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into ``n_batches`` equal-width ``change_id`` ranges, in arrival order."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return [changes] * n_batches
    starts = [min_id + (max_id - min_id + 1) * i // n_batches for i in range(n_batches)]
    open_ended = [changes.where(F.col("change_id") >= start) for start in starts]
    bounded = [
        df.where(F.col("change_id") < end) for df, end in zip(open_ended, starts[1:])
    ]
    return [*bounded, open_ended[-1]]


def filter_newer_changes(
    latest_changes: DataFrame, seen_changes: DataFrame, key: str
) -> DataFrame:
    """Keep changes whose ``key`` is absent from ``seen_changes`` or has an older version there."""
    version = F.struct(*CHANGE_ORDER)
    joined = lookup(
        latest_changes,
        seen_changes.select(key, version.alias("seen")),
        [key],
        match_nulls=True,
    )
    return joined.where(F.isnull("seen") | (version > F.col("seen"))).drop("seen")


def get_upserted_lines(changes: DataFrame) -> DataFrame:
    """Return the order lines from inserts and updates."""
    return changes.where(~is_delete()).select(*STG_ORDERS.columns)


def get_replaced_lines(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the existing lines that the changes delete or overwrite."""
    return sparse_lookup(lines, latest_changes.select("row_id"), ["row_id"], "semi")


def get_unchanged_lines(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    return lookup(lines, latest_changes.select("row_id"), ["row_id"], "anti")


def get_changed_line_versions(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return both the old and the new version of every changed line."""
    return get_replaced_lines(lines, latest_changes).unionByName(
        get_upserted_lines(latest_changes)
    )


def apply_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove all lines with a changed ``row_id``, then add the inserted and updated ones."""
    candidates, unmatched = split_candidate_matches(lines, latest_changes, ["row_id"])
    return union_all(
        [
            unmatched,
            get_unchanged_lines(candidates, latest_changes),
            get_upserted_lines(latest_changes),
        ]
    )


def describe_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the status, changed columns and sales delta per ``row_id``, omitting no-op changes.

    The status is ``ambiguous`` when several distinct lines shared that id.
    """
    value_columns = [name for name in STG_ORDERS.columns if name != "row_id"]
    old_lines = (
        get_replaced_lines(lines, latest_changes)
        .distinct()
        .groupBy("row_id")
        .agg(
            F.count("*").alias("old_versions"),
            F.sum("sales").alias("old_sales"),
            F.any_value(F.struct(*value_columns)).alias("old"),
        )
    )
    changed_columns = concat_matching_labels(
        {name: ~F.equal_null(f"old.{name}", name) for name in value_columns}
    )
    joined = latest_changes.join(old_lines, "row_id", "left").withColumn(
        "differing", changed_columns
    )

    status = (
        F.when(F.col("old_versions") > 1, "ambiguous")
        .when(F.isnull("old_versions"), F.when(~is_delete(), "added"))
        .when(is_delete(), "removed")
        .when(F.isnotnull("differing"), "changed")
    )
    sales_delta = amount_or_zero(F.when(~is_delete(), F.col("sales"))) - amount_or_zero(
        "old_sales"
    )
    return (
        joined.withColumn("status", status)
        .where(F.isnotnull("status"))
        .select(
            "row_id",
            "status",
            F.when(F.col("status") == "changed", F.col("differing")).alias(
                "changed_columns"
            ),
            sales_delta.cast(MONEY_TOTAL).alias("sales_delta"),
        )
    )
