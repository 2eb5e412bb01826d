"""Entry points for the report jobs.

Jobs with a ``warehouse_dir`` read the warehouse published there. If there is none, they first
migrate the extracts in ``data_dir``. The other jobs read the extracts directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.migration.standard import ensure_published
from tillhouse.operators.joins import union_all
from tillhouse.plans.star import register_views
from tillhouse.reports import (
    baskets,
    cube,
    dashboard,
    estimates,
    periods,
    products,
    regions,
)
from tillhouse.sources.extracts import read_lines, read_people, read_returns
from tillhouse.sources.store import TableStore

SALES_CUBE = "sales_cube"
CUSTOMER_SKETCHES = "customer_sketches"

# The dashboard's default filter.
RECENT_BUSINESS_SALES = MappingProxyType(
    {
        "segment": ("Trade", "Institution"),
        "order_date": dashboard.Between(date(2023, 1, 1), date(2024, 12, 31)),
    }
)


def sales_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the six warehouse tables and their join, sales_star, as SQL views."""
    return register_views(ensure_published(spark, data_dir, warehouse_dir))


def sales_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the dashboard's summary metrics."""
    return dashboard.summary(ensure_published(spark, data_dir, warehouse_dir))


def sales_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the warehouse's sales, profit and quantity by month, quarter and year."""
    return dashboard.trend(ensure_published(spark, data_dir, warehouse_dir))


def product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the top ten products by sales, profit and quantity, and the bottom ten by profit."""
    return dashboard.product_rankings(ensure_published(spark, data_dir, warehouse_dir))


def sales_slice(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    by: Sequence[str] = ("region", "category"),
    where: dashboard.Selection = RECENT_BUSINESS_SALES,
) -> DataFrame:
    """Return the summary metrics for the given filter and grouping."""
    return dashboard.select(ensure_published(spark, data_dir, warehouse_dir), by, where)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild all dashboard panel tables from a single warehouse snapshot."""
    panel_store = TableStore(spark, out_dir)
    dashboard.publish_panels(
        ensure_published(spark, data_dir, warehouse_dir), panel_store
    )
    return union_all(
        panel_store.read(dashboard.panel_table(name)).select(
            F.lit(name).alias("panel"), "*"
        )
        for name in dashboard.PANELS
    )


def sales_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write totals for every combination of the year, region, segment and category dimensions."""
    totals = cube.build_sales_cube(read_lines(spark, data_dir))
    return TableStore(spark, out_dir).replace(SALES_CUBE, totals)


def sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales to one row per subcategory and year, with one column per quarter."""
    return periods.quarterly_pivot(read_lines(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth of each category's monthly sales."""
    return periods.monthly_growth(read_lines(spark, data_dir))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day totals of each state's daily sales."""
    return periods.trailing_totals(read_lines(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customer retention by quarterly acquisition cohort."""
    return periods.cohorts(read_lines(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five products by sales for each category, region and year."""
    return products.regional_best_sellers(read_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes at 80 and 95 percent of cumulative revenue."""
    return products.abc_classes(read_lines(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profitability by subcategory and discount rate."""
    return products.profit_by_discount(read_lines(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate for each subcategory."""
    returns = read_returns(spark, data_dir)
    return products.returns_by_subcategory(read_lines(spark, data_dir), returns)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, with their lift."""
    return baskets.find_frequent_product_pairs(read_lines(spark, data_dir))


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly performance by region and regional manager."""
    return regions.scorecard(read_lines(spark, data_dir), read_people(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals at the city, state, region and company levels."""
    return regions.location_rollup(read_lines(spark, data_dir))


def shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping lead times in days, by ship mode and region."""
    return regions.shipping_lead_times(read_lines(spark, data_dir))


def approx_customer_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct customers and orders per period."""
    sketches = estimates.monthly_sketches(read_lines(spark, data_dir))
    stored_sketches = TableStore(spark, out_dir).replace(CUSTOMER_SKETCHES, sketches)
    return estimates.distinct_counts(stored_sketches)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of line sales and profit per subcategory."""
    return estimates.amount_quantiles(read_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5 percent of all order lines."""
    return estimates.frequent_products(read_lines(spark, data_dir))
