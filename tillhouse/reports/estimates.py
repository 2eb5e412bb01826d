"""Approximate aggregates from bounded-size sketches, for when exact ones need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.joins import lookup
from tillhouse.schema import MONEY

# 2**14 registers take 8 kB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14

PERCENTILES = (1, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A double has 15 significant digits, so amounts with four decimals round-trip up to this limit.
_EXACT_DOUBLE_LIMIT = 10**11

_SKETCH_COLUMNS = {"customers": "customer_id", "orders": "order_id"}


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return line counts and HyperLogLog sketches of customers and orders per region and month."""

    def build_sketch(name: str) -> Column:
        # Hash the ids first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(all_not_null(name), F.xxhash64(name)), SKETCH_PRECISION
        )

    return (
        lines.where(all_not_null("order_date"))
        .groupBy("region", F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            ),
        )
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_sketches`` into monthly, yearly and all-time estimates per region."""
    period_starts = [
        F.col("order_month").alias("month"),
        F.trunc("order_month", "year").alias("year"),
        F.lit(None).cast("date").alias("all"),
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    return (
        sketches.unpivot(
            ["region", "line_count", *_SKETCH_COLUMNS],
            period_starts,
            "grain",
            "period_start",
        )
        .groupBy("region", "grain", "period_start")
        .agg(*sum_columns("line_count"), *estimates)
    )


def amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate line sales and profit percentiles per subcategory. Each is an observed value."""
    group_keys = ["subcategory", "measure"]
    measures = ["sales", "profit"]
    fractions = [percentile / 100 for percentile in percentiles]

    def unpivot_measures(df: DataFrame) -> DataFrame:
        unpivoted = df.unpivot("subcategory", measures, "measure", "value").where(
            all_not_null("value")
        )
        return unpivoted.withColumn("near", F.col("value").cast("double"))

    quantiles = (
        unpivot_measures(lines)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("near", fractions, QUANTILE_ACCURACY).alias("found"),
        )
        .select(*group_keys, "value_count", F.posexplode("found").alias("at", "near"))
    )
    # Look up the rare amounts that lose precision as doubles. Parquet statistics prune the rest.
    sales_in_range, profit_in_range = (
        F.col(name).between(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)
        for name in measures
    )
    out_of_range = unpivot_measures(lines.where(~sales_in_range | ~profit_in_range))
    exact_values = out_of_range.groupBy(*group_keys, "near").agg(
        F.min("value").alias("value")
    )
    return lookup(
        quantiles, exact_values, [*group_keys, "near"], match_nulls=True
    ).select(
        *group_keys,
        F.get(F.lit(list(percentiles)), "at").alias("percentile"),
        "value_count",
        F.coalesce("value", F.col("near").try_cast(MONEY)).alias("estimate"),
    )


def frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products on at least ``min_share`` of all lines, without counting every product.

    The first pass keeps a few hundred counters (Misra-Gries) and has no false negatives,
    regardless of input order. The second counts only those candidates, so the counts are exact.
    """
    product_names = lines.where(all_not_null("product_name")).select("product_name")
    candidates = product_names.freqItems(["product_name"], min_share / 2).first()[0]
    candidate_name = F.when(
        F.col("product_name").isin(candidates), F.col("product_name")
    )
    counts = product_names.groupBy(candidate_name.alias("product_name")).count()
    total_lines = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "product_name",
        F.col("count").alias("estimated_lines"),
        total_lines.alias("total_lines"),
    ).where(
        all_not_null("product_name")
        & (F.col("estimated_lines") / F.col("total_lines") >= min_share)
    )
