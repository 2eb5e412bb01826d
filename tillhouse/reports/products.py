"""Product sales, profitability and returns reports. Identical order lines are deduplicated.

Products are keyed by name, because source ids collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_or_zero, sum_columns, to_percent
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import keep_top, select_from_distinct_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import with_running_total
from tillhouse.plans.sales import returned_orders
from tillhouse.schema import MONEY_TOTAL
from tillhouse.sources.staging import stage

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def regional_best_sellers(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` best sellers per year, region and category, with their sales share."""
    columns = ("order_date", "region", "category", "product_name", "sales")
    group_keys = ["order_year", "region", "category"]
    product_totals = stage(
        select_from_distinct_rows(lines.where(all_not_null(*columns)), *columns)
        .withColumn("order_year", F.year("order_date"))
        .groupBy(*group_keys, "product_name")
        .agg(F.count("*").alias("line_count"), *sum_columns("sales"))
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("sales").alias("group_sales")
    )
    top_products = keep_top(
        product_totals, group_keys, [F.desc("sales"), "product_name"], top_n
    )
    return top_products.join(group_totals, group_keys).select(
        *group_keys,
        "position",
        "product_name",
        "line_count",
        "sales",
        safe_divide("sales", "group_sales").alias("share"),
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales by revenue, adding cumulative share and ABC class."""
    product_totals = stage(
        select_from_distinct_rows(
            lines.where(all_not_null("product_name", "sales")), "product_name", "sales"
        )
        .groupBy("product_name")
        .agg(*sum_columns("sales"))
        .where(F.col("sales") > 0)
    )
    total_sales = F.lit(product_totals.agg(F.sum("sales")).first()[0]).cast(MONEY_TOTAL)
    order_by = [F.desc("sales"), "product_name"]
    ranked = with_running_total(
        product_totals, "sales", order_by, "position", "running"
    )

    cumulative_sales = F.col("running").cast(MONEY_TOTAL)
    preceding_sales_x100 = (cumulative_sales - F.col("sales")) * 100
    abc_class = (
        F.when(preceding_sales_x100 < total_sales * CLASS_A_PERCENT, "A")
        .when(preceding_sales_x100 < total_sales * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_name",
        "position",
        "sales",
        cumulative_sales.alias("cumulative_sales"),
        safe_divide(cumulative_sales, total_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def profit_by_discount(lines: DataFrame) -> DataFrame:
    """Compute line counts, loss counts and margin by subcategory and whole discount percentage."""
    return (
        select_from_distinct_rows(
            lines, "subcategory", "discount", "sales", "profit", "quantity"
        )
        .groupBy("subcategory", to_percent("discount").alias("discount_rate_pct"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            *sum_columns("sales", "profit", "quantity"),
        )
        .withColumn("margin", safe_divide("profit", "sales"))
    )


def returns_by_subcategory(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute returned line and order counts, return rate and net sales per subcategory."""
    order_totals = (
        select_from_distinct_rows(lines, "category", "subcategory", "order_id", "sales")
        .groupBy("category", "subcategory", "order_id")
        .agg(F.count("*").alias("lines"), *sum_columns("sales"))
    )
    is_returned = all_not_null("came_back")
    return (
        lookup(order_totals, stage(returned_orders(returns)), ["order_id"])
        .groupBy("category", "subcategory")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(is_returned, F.col("lines")).otherwise(0)).alias(
                "returned_lines"
            ),
            F.count("order_id").alias("order_count"),
            F.count_if(is_returned).alias("returned_orders"),
            safe_divide(F.count_if(is_returned), F.count("order_id")).alias(
                "return_rate"
            ),
            sum_or_zero(F.when(is_returned, F.col("sales"))).alias("returned_sales"),
            sum_or_zero(F.when(~is_returned, F.col("sales"))).alias("net_sales"),
        )
    )
