"""Assign a unique ID to each product name, resolving collisions by linear probing.

On each attempt, every pending product adds another million to the numeric part of its ID. A free
ID goes to the earliest attempt that probes it, with ties broken by ascending name. Iterating
would take one Spark job per name sharing an ID, so the result is computed directly.

IDs with the same prefix and last six digits form a *bucket*, and the millions part is the *slot*.
Products with the same start slot form a *queue*. All queues advance one slot per attempt, so a
queue with a higher start reaches each slot first. A product's final slot is therefore its start
plus its queue position, offset by every higher queue and used ID it collides with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import (
    PRODUCT_NUMBER_LENGTH,
    RENUMBER_STEP,
    product_prefix,
    product_suffix,
)
from tillhouse.functions.parsing import matches_fully
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.numbering import with_group_row_number, with_running_total
from tillhouse.sources.staging import stage

_ID_BUCKET_KEY = ["prefix", "remainder"]

# Exclusive upper bound on start slots, because source ID numbers have at most eight digits.
_START_SLOTS = 10**PRODUCT_NUMBER_LENGTH // RENUMBER_STEP


def assign_free_ids(lines: DataFrame) -> DataFrame:
    """Return each name's minimum ``source_id``, unique ``product_id`` and ``attempt`` number."""
    listings = lines.where(all_not_null("product_id")).select(
        "product_id", "product_name"
    )
    listings = stage(listings.distinct())
    products = (
        listings.where(all_not_null("product_name"))
        .groupBy("product_name")
        .agg(F.min("product_id").alias("source_id"))
    )
    owners = products.groupBy("source_id").agg(F.min("product_name").alias("owner"))
    products = stage(lookup(products, owners, ["source_id"]))
    owns_id = F.col("product_name") == F.col("owner")

    unchanged = products.where(owns_id).drop("owner")
    assigned = [
        unchanged.withColumns({"product_id": F.col("source_id"), "attempt": F.lit(0)})
    ]
    pending = stage(_rank_pending_products(products.where(~owns_id).drop("owner")))

    # Two buckets can produce the same ID only if their prefix lengths differ, which requires a
    # source ID shorter than a full prefix. The longer prefix always needs fewer attempts.
    prefix_lengths = [
        row[0] for row in pending.select(F.length("prefix")).distinct().collect()
    ]
    for length in sorted(prefix_lengths, reverse=True):
        used_ids = union_all(
            df.select("product_id") for df in (listings, *assigned[1:])
        )
        assigned.append(
            stage(
                _allocate_ids(
                    pending.where(F.length("prefix") == length), used_ids, length
                )
            )
        )
    return union_all(assigned)


def _bucket_and_slot(number: Column, slot_column: str) -> dict[str, Column]:
    millions = F.call_function("div", number, F.lit(RENUMBER_STEP))
    return {"remainder": number % RENUMBER_STEP, slot_column: millions}


def _rank_pending_products(pending: DataFrame) -> DataFrame:
    digits = F.regexp_replace(product_suffix("source_id"), "[^0-9]", "")
    number = F.coalesce(digits.try_cast("bigint"), F.lit(0))
    bucketed = pending.withColumns(
        {"prefix": product_prefix("source_id"), **_bucket_and_slot(number, "start")}
    )
    return with_group_row_number(
        bucketed, [*_ID_BUCKET_KEY, "start"], ["product_name"], "place"
    )


def _allocate_ids(
    pending: DataFrame, used_ids: DataFrame, prefix_length: int
) -> DataFrame:
    queues = pending.groupBy(*_ID_BUCKET_KEY, "start").agg(F.count("*").alias("size"))
    suffix = F.substr("product_id", F.lit(prefix_length + 1))
    slots = (
        used_ids.where(matches_fully(suffix, "[1-9][0-9]*"))
        .withColumn("prefix", F.left("product_id", F.lit(prefix_length)))
        .withColumns(_bucket_and_slot(suffix.try_cast("bigint"), "slot"))
        .select(*_ID_BUCKET_KEY, "slot")
    )
    used_slots = stage(lookup(slots, queues, _ID_BUCKET_KEY, "semi").distinct())

    is_low_slot = F.col("slot") < _START_SLOTS
    assigned = _assign_slots(pending, queues, used_slots.where(is_low_slot))
    if not used_slots.where(~is_low_slot).isEmpty():
        assigned = _skip_high_slots(assigned, used_slots.where(~is_low_slot))
    number = F.col("slot") * RENUMBER_STEP + F.col("remainder")
    return assigned.select(
        "product_name",
        "source_id",
        F.concat("prefix", number.cast("string")).alias("product_id"),
        (F.col("slot") - F.col("start")).cast("int").alias("attempt"),
    )


def _assign_slots(
    pending: DataFrame, queues: DataFrame, low_slots: DataFrame
) -> DataFrame:
    """Assign each product a ``slot``. A bucket has at most 100 queues and 100 low slots.

    A reserved range covers ``size`` slots starting at ``first`` and takes precedence over queues
    that start below ``rank``.
    """
    start = F.col("start")
    queue_ranges = queues.select(
        *_ID_BUCKET_KEY, (start + 1).alias("first"), "size", start.alias("rank")
    )
    used_ranges = low_slots.select(*_ID_BUCKET_KEY, "slot", F.lit(1), "slot")
    sorted_ranges = F.sort_array(F.collect_list(F.struct("first", "size", "rank")))
    buckets = (
        queue_ranges.union(used_ranges)
        .groupBy(*_ID_BUCKET_KEY)
        .agg(sorted_ranges.alias("obstacles"))
    )

    def skip_reserved_range(slot: Column, reserved: Column) -> Column:
        has_collision = (start < reserved["rank"]) & (reserved["first"] <= slot)
        return F.when(has_collision, slot + reserved["size"]).otherwise(slot)

    slot = F.aggregate("obstacles", start + F.col("place"), skip_reserved_range)
    return (
        lookup(pending, buckets, _ID_BUCKET_KEY)
        .withColumn("slot", slot)
        .drop("obstacles")
    )


def _skip_high_slots(assigned: DataFrame, high_slots: DataFrame) -> DataFrame:
    """Shift slots past used IDs with more than eight digits, which are unbounded per bucket."""
    skip_markers = with_group_row_number(
        high_slots, _ID_BUCKET_KEY, ["slot"], "nth"
    ).select(
        *_ID_BUCKET_KEY,
        (F.col("slot") - F.col("nth") + 1).alias("slot"),
        F.lit(1).alias("hurdle"),
    )
    merged = union_all(
        [assigned.withColumn("hurdle", F.lit(0)), skip_markers], fill_missing=True
    )
    order_by = [*_ID_BUCKET_KEY, "slot", F.desc("hurdle")]
    running_totals = with_running_total(
        merged, "hurdle", order_by, "position", "passed"
    )
    bucket_offsets = running_totals.groupBy(*_ID_BUCKET_KEY).agg(
        F.min(F.col("passed") - F.col("hurdle")).alias("before")
    )
    products = lookup(
        running_totals.where(F.col("hurdle") == 0), bucket_offsets, _ID_BUCKET_KEY
    )
    return products.withColumn(
        "slot", F.col("slot") + F.col("passed") - F.col("before")
    )
