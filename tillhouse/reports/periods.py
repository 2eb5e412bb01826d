"""Time series sales reports. Identical order lines are deduplicated.

All windows run over daily, monthly or quarterly totals, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_start, inclusive_range
from tillhouse.functions.money import (
    amount_or_zero,
    safe_divide,
    sum_or_zero,
    sum_columns,
)
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.sources.staging import stage

CUSTOMER_WINDOW_DAYS = 28


def quarterly_pivot(lines: DataFrame) -> DataFrame:
    """Pivot sales by quarter for each year and subcategory, with its share of category sales."""
    valid_lines = lines.where(all_not_null("order_date"))
    quarter_aggs = [
        sum_or_zero(F.when(F.quarter("order_date") == q, F.col("sales"))).alias(
            f"q{q}_sales"
        )
        for q in (1, 2, 3, 4)
    ]
    category_sales = F.sum("year_sales").over(
        Window.partitionBy("order_year", "category")
    )
    return (
        select_from_distinct_rows(
            valid_lines, "order_date", "category", "subcategory", "sales"
        )
        .groupBy(F.year("order_date").alias("order_year"), "category", "subcategory")
        .agg(*quarter_aggs, sum_or_zero("sales").alias("year_sales"))
        .withColumn("category_share", safe_divide("year_sales", category_sales))
    )


def monthly_sales(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Sum ``sales`` per group and ``month`` (see ``month_number``), omitting empty months."""
    valid_lines = lines.where(all_not_null("order_date", *group_keys))
    return (
        select_from_distinct_rows(valid_lines, "order_date", *group_keys, "sales")
        .groupBy(*group_keys, month_number("order_date").alias("month"))
        .agg(sum_or_zero("sales").alias("sales"))
    )


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth per category, zero-filling gaps."""
    monthly = stage(monthly_sales(lines, "category"))
    first_month, last_month = monthly.agg(F.min("month"), F.max("month")).first()
    all_months = F.explode(inclusive_range(first_month, last_month))
    month_spine = monthly.select("category").distinct().withColumn("month", all_months)
    gap_filled = month_spine.join(monthly, ["category", "month"], "left").withColumns(
        {"sales": amount_or_zero("sales"), "order_month": month_start("month")}
    )

    def growth_rate(lag_months: int) -> Column:
        prior_sales = F.lag("sales", lag_months).over(
            Window.partitionBy("category").orderBy("month")
        )
        return safe_divide(F.col("sales") - prior_sales, prior_sales)

    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy("month")
    return gap_filled.select(
        "category",
        "order_month",
        "sales",
        amount_or_zero(F.sum("sales").over(ytd_window)).alias("year_to_date"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def trailing_totals(lines: DataFrame) -> DataFrame:
    """Return daily sales per state, with rolling 7- and 28-day sums and 28-day customer counts."""
    valid_lines = lines.where(all_not_null("order_date", "state"))
    day = F.unix_date("order_date").alias("day")
    sales = select_from_distinct_rows(
        valid_lines, "state", "order_date", "sales"
    ).select("state", day, "sales", F.lit(True).alias("has_lines"))
    customer_deltas = _active_customer_deltas(
        valid_lines.select("state", "customer_id", day)
    )
    daily_totals = (
        sales.unionByName(customer_deltas, allowMissingColumns=True)
        .groupBy("state", "day")
        .agg(*sum_columns("sales", "movement"), F.max("has_lines").alias("has_lines"))
    )
    state_window = Window.partitionBy("state").orderBy("day")

    def rolling_sales(days: int) -> Column:
        return amount_or_zero(
            F.sum("sales").over(state_window.rangeBetween(1 - days, 0))
        )

    rolling_totals = daily_totals.select(
        "state",
        F.date_from_unix_date("day").alias("order_date"),
        amount_or_zero("sales").alias("sales"),
        rolling_sales(7).alias("sales_7d"),
        rolling_sales(28).alias("sales_28d"),
        F.coalesce(F.sum("movement").over(state_window), F.lit(0)).alias(
            "customers_28d"
        ),
        "has_lines",
    )
    return rolling_totals.where("has_lines").drop("has_lines")


def _active_customer_deltas(purchases: DataFrame) -> DataFrame:
    """Emit +1 on each customer purchase day, and -1 when that purchase expires or is superseded.

    The running sum of these deltas is the exact distinct customer count in the trailing window.
    This takes two rows per purchase day instead of one for each day of the window.
    """
    day = F.col("day")
    next_purchase_day = F.lead(day).over(
        Window.partitionBy("customer_id", "state").orderBy(day)
    )
    active_intervals = (
        purchases.where(all_not_null("customer_id"))
        .distinct()
        .withColumn("until", F.least(next_purchase_day, day + CUSTOMER_WINDOW_DAYS))
    )
    deltas = F.stack(F.lit(2), day, F.lit(1), F.col("until"), F.lit(-1))
    return active_intervals.select("state", deltas.alias("day", "movement"))


def cohorts(lines: DataFrame) -> DataFrame:
    """Compute quarterly retention and sales for customers grouped by first-order quarter."""
    valid_lines = lines.where(all_not_null("customer_id", "order_date"))
    first_quarter = F.min("quarter").over(Window.partitionBy("customer_id"))
    quarters_since = (month_number("quarter") - month_number("cohort_quarter")) / 3
    # Every customer is active in their first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_quarter"))
    return (
        select_from_distinct_rows(valid_lines, "customer_id", "order_date", "sales")
        .groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter"))
        .agg(*sum_columns("sales"))
        .withColumn("cohort_quarter", first_quarter)
        .groupBy("cohort_quarter", quarters_since.cast("int").alias("quarters_since"))
        .agg(
            F.count("*").alias("active_customers"), sum_or_zero("sales").alias("sales")
        )
        .select(
            "cohort_quarter",
            "quarters_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "sales",
        )
    )
