"""Market basket analysis with exact product pair counts for orders of any size.

Only regular baskets, those within the size limit, are exploded into pairs. Oversized baskets are
not, because nearly all of their pairs occur in no other order. A frequent pair must also appear
in a second order: either a regular one, which generates the pair, or another oversized one, in
which case the pair is in the overlap of the two. The oversized orders' contribution to each
candidate pair's count is added afterwards with a lookup.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.joins import enrich, lookup, salted_lookup
from tillhouse.operators.numbering import with_sequence
from tillhouse.sources.staging import stage

# Orders with at most this many products are never treated as oversized.
MIN_BASKET_LIMIT = 256

_MIN_ORDERS = 2
_OVERLAP_SALTS = 32


def find_frequent_product_pairs(
    lines: DataFrame, ordinary_basket: int = MIN_BASKET_LIMIT
) -> DataFrame:
    """Return product name pairs found in two or more orders, with order counts and ``lift``."""
    items = lines.where(all_not_null("order_id", "product_name")).select(
        "order_id", "product_name"
    )
    items = stage(items.distinct())
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    size_histogram = dict(
        basket_sizes.groupBy(F.ceil(F.log2("size"))).count().collect()
    )
    size_limit = _basket_limit(size_histogram, ordinary_basket)

    # Encode products as integers to shrink the large pair shuffle. The ids preserve name order.
    product_counts = items.groupBy("product_name").agg(F.count("*").alias("orders"))
    frequent_products = product_counts.where(F.col("orders") >= _MIN_ORDERS)
    products = with_sequence(frequent_products, "product", order_by=["product_name"])
    encoded = lookup(items, products.drop("orders"), ["product_name"], "inner").drop(
        "product_name"
    )

    if 2 ** max(size_histogram, default=0) <= size_limit:
        pairs = (
            _basket_pairs(encoded)
            .groupBy("a", "b")
            .agg(F.count("*").alias("pair_orders"))
        )
    else:
        pairs = _count_pairs_with_oversized_baskets(
            encoded, stage(basket_sizes.where(F.col("size") > size_limit))
        )

    lookups = [
        (products.toDF(side, f"product_{side}", f"orders_{side}"), [side])
        for side in "ab"
    ]
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = (
        F.col("pair_orders").cast("double")
        * sum(size_histogram.values())
        / lift_denominator
    )
    return enrich(pairs.where(F.col("pair_orders") >= _MIN_ORDERS), lookups).select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _basket_limit(size_histogram: dict[int, int], min_limit: int) -> int:
    """Return the smallest power of two N >= ``min_limit`` with at most N orders larger than N.

    N bounds both the size of a regular basket and the number of oversized orders per product.
    ``size_histogram`` maps each bucket, ``ceil(log2(basket size))``, to its order count.
    """
    for exponent in count((min_limit - 1).bit_length()):
        if (
            sum(n for bucket, n in size_histogram.items() if bucket > exponent)
            <= 2**exponent
        ):
            return 2**exponent


def _explode_pairs(df: DataFrame, array_column: str, *keep_columns: str) -> DataFrame:
    """Explode a sorted array of bounded size into all element pairs where ``a`` precedes ``b``."""
    exploded = df.select(
        *keep_columns, array_column, F.posexplode(array_column).alias("at", "a")
    )
    remaining_elements = F.slice(array_column, F.col("at") + 2, F.size(array_column))
    return exploded.select(*keep_columns, "a", F.explode(remaining_elements).alias("b"))


def _basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product")).alias("basket")
    )
    return _explode_pairs(baskets, "basket")


def _count_pairs_with_oversized_baskets(
    items: DataFrame, oversized_orders: DataFrame
) -> DataFrame:
    oversized_by_product = stage(
        lookup(items, oversized_orders, ["order_id"], "semi")
        .groupBy("product")
        .agg(F.sort_array(F.collect_list("order_id")).alias("outsized"))
    )
    regular_pairs = _basket_pairs(lookup(items, oversized_orders, ["order_id"], "anti"))
    candidates = (
        regular_pairs.withColumn("listed", F.lit(True))
        .unionByName(_overlap_pairs(oversized_by_product), allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(F.count("listed").alias("in_ordinary"))
    )
    lookups = [
        (oversized_by_product.toDF(side, f"outsized_{side}"), [side]) for side in "ab"
    ]
    oversized_count = F.coalesce(
        F.array_size(F.array_intersect("outsized_a", "outsized_b")), F.lit(0)
    )
    total_count = F.col("in_ordinary") + oversized_count
    return enrich(candidates, lookups).select(
        "a", "b", total_count.alias("pair_orders")
    )


def _overlap_pairs(oversized_by_product: DataFrame) -> DataFrame:
    """Return a superset of the product pairs shared by any two oversized orders.

    Candidates come from the pairwise overlaps of those orders. When many orders overlap heavily,
    this repeats the same pairs, so each order's overlaps are merged if that yields fewer pairs.
    """
    order_pairs = _explode_pairs(oversized_by_product, "outsized", "product")
    pairwise_overlaps = order_pairs.select(
        "product", F.struct("a", "b").alias("overlap")
    )
    merged_overlaps = order_pairs.select(
        "product", F.col("a").alias("overlap")
    ).distinct()
    overlaps = stage(min(pairwise_overlaps, merged_overlaps, key=_estimate_pair_count))
    left, right = (overlaps.withColumnRenamed("product", side) for side in "ab")
    joined = salted_lookup(left, right, ["overlap"], "a", _OVERLAP_SALTS)
    return joined.where(F.col("a") < F.col("b")).select("a", "b")


def _estimate_pair_count(overlaps: DataFrame) -> float:
    sizes = overlaps.groupBy("overlap").count()
    return sizes.agg(F.sum(F.col("count") / 2 * (F.col("count") - 1))).first()[0] or 0.0
