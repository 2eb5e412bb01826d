"""Regional reports: manager scorecards, geographic rollups and shipping lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_or_zero, sum_columns
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.operators.joins import lookup

LOCATION_LEVELS = ("region", "state", "city")


def scorecard(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Return regional metrics with one row per year, region and manager.

    A region with multiple managers is counted only once in shares and ranks.
    """
    columns = ("order_date", "region", "order_id", "customer_id", "sales", "profit")
    year_window = Window.partitionBy("order_year")
    region_totals = (
        select_from_distinct_rows(
            lines.where(all_not_null("order_date", "region")), *columns
        )
        .groupBy(F.year("order_date").alias("order_year"), "region")
        .agg(
            sum_or_zero("sales").alias("sales"),
            sum_or_zero("profit").alias("profit"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn(
            "sales_share", safe_divide("sales", F.sum("sales").over(year_window))
        )
        .withColumn("profit_rank", F.rank().over(year_window.orderBy(F.desc("profit"))))
    )
    managers = people.where(all_not_null("regional_manager")).distinct()
    year, region, *metrics = region_totals.columns
    return lookup(region_totals, managers, [region]).select(
        year, region, "regional_manager", *metrics
    )


def location_rollup(lines: DataFrame) -> DataFrame:
    """Roll up totals from city to company (``depth`` 0), with each row's share of parent sales."""
    depth = F.lit(len(LOCATION_LEVELS)) - F.bit_count(F.grouping_id())
    location_totals = (
        select_from_distinct_rows(lines, *LOCATION_LEVELS, "sales", "profit")
        .groupBy(*LOCATION_LEVELS)
        .agg(F.count("*").alias("line_count"), *sum_columns("sales", "profit"))
        .rollup(*LOCATION_LEVELS)
        .agg(
            depth.alias("depth"),
            *sum_columns("line_count"),
            sum_or_zero("sales").alias("sales"),
            sum_or_zero("profit").alias("profit"),
        )
    )
    # A parent's sales are the sum over its children, so a window avoids a self-join.
    parent_keys = [
        F.when(F.col("depth") > level, F.col(name))
        for level, name in enumerate(LOCATION_LEVELS, 1)
    ]
    parent_sales = F.sum("sales").over(Window.partitionBy("depth", *parent_keys))
    return location_totals.select(
        "depth",
        *LOCATION_LEVELS,
        "line_count",
        "sales",
        "profit",
        F.when(F.col("depth") > 0, safe_divide("sales", parent_sales)).alias(
            "parent_share"
        ),
    )


def shipping_lead_times(lines: DataFrame) -> DataFrame:
    """Summarize days from order to shipment by ship mode and region, with exact median and p90.

    Percentiles come from a histogram of whole days, to avoid sorting or collecting raw rows.
    """
    group_keys = ["ship_mode", "region"]
    days_to_ship = F.datediff("ship_date", "order_date")
    histogram = (
        lines.where(all_not_null("order_id"))
        .select("order_id", "order_date", "ship_date", *group_keys)
        .distinct()
        .groupBy(*group_keys, F.when(days_to_ship >= 0, days_to_ship).alias("wait"))
        .count()
        .withColumn("valid", F.when(all_not_null("wait"), F.col("count")).otherwise(0))
        .withColumn(
            "so_far",
            F.sum("valid").over(Window.partitionBy(*group_keys).orderBy("wait")),
        )
        .withColumn("all_valid", F.sum("valid").over(Window.partitionBy(*group_keys)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all_valid") * percent, F.col("wait"))
        )

    return histogram.groupBy(*group_keys).agg(
        F.sum("valid").alias("valid_count"),
        F.sum(F.col("count") - F.col("valid")).alias("invalid_count"),
        safe_divide(F.sum(F.col("wait") * F.col("valid")), F.sum("valid")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("wait").alias("max_days"),
    )
