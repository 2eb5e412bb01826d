"""Join order lines to the dimensions and build the order, return and fact tables.

Each warehouse order corresponds to one line key, and its GUID is a hash of that key. Fact rows
can therefore derive the order ID and carry the region without joining back to the orders.

A line key containing a null matches no sale. The order is retained, but has null measures and
is never flagged as returned. Use the lossless plan to preserve those sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import guid
from tillhouse.functions.money import fact_measures
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.joins import enrich, lookup
from tillhouse.operators.numbering import with_sequence
from tillhouse.operators.sieve import sparse_lookup, split_candidate_duplicates
from tillhouse.operators.updates import conform
from tillhouse.schema import (
    DIM_ORDERS,
    FACT_ORDER_SALES,
    NOT_RETURNED,
    ORDER_RETURNS,
    ORDER_YEAR,
    RETURNED,
)

LINE_KEY = [
    "customer_details_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
]
SOURCE_MEASURES = ["sales", "quantity", "discount", "profit"]

_MAX_RANKED_FLAGS = 64


def resolve_lines(
    lines: DataFrame, products: DataFrame, details: DataFrame
) -> DataFrame:
    """Look up each line's product by name, and its address by customer and postal code.

    ``product_id`` is replaced with the warehouse ID. ``region_id`` and ``address_city`` come from
    the address. If a customer has several addresses with the same postal code, the join produces
    one row per address. Extra columns that the caller added to a dimension are passed through.
    """
    addresses = details.withColumnRenamed("city", "address_city").drop(
        "country", "state"
    )
    return enrich(
        lines.drop("product_id"),
        [
            (products.drop("category", "subcategory"), ["product_name"]),
            (addresses, ["customer_id", "postal_code"]),
        ],
    )


def conform_lines(
    resolved: DataFrame, returns: DataFrame, dim_people: DataFrame
) -> DataFrame:
    """Return distinct resolved lines with their return flags and each line's own region ID."""
    lookups = [
        (returns, ["order_id"]),
        (dim_people.select("region", "region_id"), ["region"]),
    ]
    return (
        enrich(resolved.drop("region_id"), lookups)
        .select(
            "order_id",
            "order_date",
            "ship_date",
            "ship_mode",
            "customer_id",
            "region_id",
            "product_id",
            "customer_details_id",
            "returned",
            *SOURCE_MEASURES,
            "address_city",
        )
        .distinct()
    )


def return_flags(returns: DataFrame) -> DataFrame:
    """Compute the maximum return flag per source order, so Yes takes precedence over No."""
    return returns.groupBy("order_id").agg(
        F.max(_default_to_not_returned("returned")).alias("returned")
    )


def greatest_flag(returns: DataFrame) -> Column:
    """Build an aggregate for the maximum ``is_returned`` of lines flagged from ``returns``.

    Spark uses sort aggregation for the maximum of a string, but not of a number. Flags are
    therefore compared by rank, unless there are too many distinct values to inline in the plan.
    """
    distinct_flags = (
        returns.select("returned")
        .dropna()
        .distinct()
        .limit(_MAX_RANKED_FLAGS + 1)
        .collect()
    )
    if len(distinct_flags) > _MAX_RANKED_FLAGS:
        return F.max("is_returned").alias("is_returned")
    sorted_flags = F.lit(
        sorted({NOT_RETURNED, *(row.returned for row in distinct_flags)})
    )
    rank = F.array_position(sorted_flags, F.col("is_returned")).cast("int")
    return F.element_at(sorted_flags, F.max(rank)).alias("is_returned")


def returned_orders(returns: DataFrame) -> DataFrame:
    """Select the distinct source orders flagged exactly Yes, with ``came_back`` set to true."""
    returned = returns.where((F.col("returned") == RETURNED) & all_not_null("order_id"))
    return returned.select("order_id").distinct().withColumn("came_back", F.lit(True))


def with_return_flag(resolved: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``is_returned`` to resolved lines, from the result of ``return_flags``."""
    return _with_is_returned(lookup(resolved, flags, ["order_id"]))


def resolve_and_flag(
    lines: DataFrame, products: DataFrame, details: DataFrame, flags: DataFrame
) -> DataFrame:
    """Combine ``resolve_lines`` and ``with_return_flag`` in one step.

    Flags are joined first, so that join shuffles only the lines of orders present in ``flags``,
    and the source order ID can be pruned before the other lookups.
    """
    flagged = sparse_lookup(lines, flags, ["order_id"])
    return _with_is_returned(resolve_lines(flagged, products, details))


def build_orders(resolved: DataFrame, returns: DataFrame) -> DataFrame:
    """Build one order per line key, with the maximum return flag across its lines."""
    flagged = with_return_flag(resolved, return_flags(returns))
    orders = flagged.groupBy(*LINE_KEY, "region_id").agg(greatest_flag(returns))
    return conform(orders.withColumn("order_id", guid(LINE_KEY)), DIM_ORDERS)


def distinct_sales(
    resolved: DataFrame,
    flag_agg: Column | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate lines to the fact grain: one row per order and distinct rounded measures.

    For flagged lines, pass the result of ``greatest_flag`` as ``flag_agg`` to retain the flag.
    The output includes the order's columns and ``extra_columns``, which must be constant per order.
    """
    masked = resolved.withColumns(
        {name: _if_line_key_present(name) for name in SOURCE_MEASURES}
    )
    grain = [*LINE_KEY, "region_id", *extra_columns, *fact_measures()]
    sales = (
        masked.select(*grain).distinct()
        if flag_agg is None
        else masked.groupBy(*grain).agg(flag_agg)
    )
    return sales.withColumn("order_id", guid(LINE_KEY))


def build_orders_from_sales(
    sales: DataFrame, flag_agg: Column, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the same orders as ``build_orders`` from flagged rows at the fact grain.

    Most orders have a single row and skip aggregation. ``sales`` should be staged.
    """
    columns = ["order_id", *LINE_KEY, "region_id", *extra_columns]
    candidate_duplicates, unique_sales = split_candidate_duplicates(sales, LINE_KEY)
    return (
        candidate_duplicates.groupBy(*columns)
        .agg(flag_agg)
        .unionByName(unique_sales.select(*columns, "is_returned"))
    )


def with_order_year(df: DataFrame) -> DataFrame:
    """Add the year column used to partition the order and fact tables."""
    return df.withColumn(ORDER_YEAR.name, F.year("order_date"))


def assign_sales_keys(
    sales: DataFrame, order_key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Assign ``order_sales_id`` starting at 4000001, in arbitrary order to avoid a global sort.

    ``order_id`` is derived from ``order_key`` afterwards, as it would double the staged data size.
    """
    primary_key = FACT_ORDER_SALES.primary_key
    first_key = FACT_ORDER_SALES.first_key
    return with_sequence(sales.drop("order_id"), primary_key, first_key).withColumn(
        "order_id", guid(order_key)
    )


def order_flags(resolved: DataFrame, returns: DataFrame) -> DataFrame:
    """Return one row per order and distinct return flag among its lines.

    Null flags default to No after deduplication, so an order can have two rows flagged No.
    """
    flagged = lookup(resolved, returns, ["order_id"])
    flags = flagged.select(
        *LINE_KEY, _if_line_key_present("returned").alias("returned")
    ).distinct()
    return flags.select(
        guid(LINE_KEY).alias("order_id"),
        _default_to_not_returned("returned").alias("returned"),
        "order_date",
        "customer_id",
        "product_id",
    )


def build_order_returns(resolved: DataFrame, returns: DataFrame) -> DataFrame:
    """Build the returns table from ``order_flags``, with ``return_id`` starting at 30001."""
    flags = order_flags(resolved, returns)
    return with_sequence(flags, ORDER_RETURNS.primary_key, ORDER_RETURNS.first_key)


def _with_is_returned(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "is_returned", _default_to_not_returned(_if_line_key_present("returned"))
    )


def _if_line_key_present(column_name: str) -> Column:
    return F.when(all_not_null(*LINE_KEY), F.col(column_name))


def _default_to_not_returned(flag: Column | str) -> Column:
    return F.coalesce(flag, F.lit(NOT_RETURNED))
