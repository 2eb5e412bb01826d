from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.samples import line, write_tables_with_defaults
from tests.support import (
    assert_job_matches_sql,
    assert_matches_sql,
    collect_multiset,
    collect_column,
    run_sql,
)
from tillhouse.migration.jobs import (
    migrate_lossless,
    migrate_strict,
    migrate_warehouse,
    rebuild_fact_table,
)
from tillhouse.reports import baskets, dashboard, estimates, jobs, sql
from tillhouse.sources.extracts import read_lines
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def warehouse_dir(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    migrate_warehouse(spark, data_dir, path)
    return path


@pytest.mark.parametrize(
    "job",
    [
        jobs.sales_summary,
        jobs.sales_trend,
        jobs.product_performance,
        jobs.sales_slice,
        jobs.dashboard_refresh,
    ],
)
def test_warehouse_report_matches_sql(spark, data_dir, warehouse_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir, warehouse_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.sales_cube,
        jobs.sales_pivot,
        jobs.sales_growth,
        jobs.rolling_daily_sales,
        jobs.customer_cohorts,
        jobs.top_products_by_region,
        jobs.product_abc_classes,
        jobs.discount_profitability,
        jobs.return_rates,
        jobs.products_bought_together,
        jobs.manager_scorecard,
        jobs.geography_rollup,
        jobs.shipping_times,
        jobs.approx_frequent_products,
    ],
)
def test_extract_report_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_sales_star_matches_sql_and_registers_views(spark, data_dir, warehouse_dir):
    star_df = jobs.sales_star(spark, data_dir, warehouse_dir)
    assert_matches_sql(star_df.drop("order_sales_id"), sql.UNNUMBERED_STAR, data_dir)
    star_view, fact_view = (
        spark.table(view) for view in ("sales_star", "fact_order_sales")
    )
    assert collect_column(star_view, "order_sales_id") == collect_column(
        fact_view, "order_sales_id"
    )


def test_sales_slice_applies_custom_filter_and_grouping(spark, tmp_path):
    lines = [
        line(order_date=date(2023, 3, day), sales=str(day)) for day in (1, 2, 3, 4)
    ]
    source_dir = write_tables_with_defaults(
        tmp_path, [*lines, line(order_date=date(2023, 3, 2), ship_mode="Courier")]
    )
    filters = {
        "order_date": dashboard.Between("2023-03-02", "2023-03-03"),
        "ship_mode": ["Ground"],
    }
    slice_df = jobs.sales_slice(spark, source_dir, by=["city"], where=filters)
    assert collect_multiset(slice_df, "city", "line_count", "sales") == {
        ("Nembton", 2, 5): 1
    }


@pytest.mark.parametrize(
    "publish", [migrate_strict, migrate_lossless, rebuild_fact_table]
)
def test_sales_slice_filters_by_date_on_every_warehouse_type(
    spark, tmp_path, out_dir, publish
):
    source_dir = write_tables_with_defaults(
        tmp_path, [line(order_date=date(year, 1, 1)) for year in (2022, 2023, 2024)]
    )
    publish(spark, source_dir, out_dir)
    assert collect_column(
        jobs.sales_slice(spark, source_dir, out_dir), "line_count"
    ) == [2]


def test_panels_are_replaced_in_one_commit(spark, tmp_path, out_dir):
    jobs.dashboard_refresh(
        spark, write_tables_with_defaults(tmp_path, [line()]), out_dir=out_dir
    )
    store = TableStore(spark, out_dir)
    assert (store.version, len(store.tables), store.notes) == (
        1,
        8,
        {"warehouse_version": 1},
    )


@pytest.mark.parametrize("outsized", [1, 2, 8])
def test_pair_counts_are_exact_for_large_baskets(spark, tmp_path, outsized):
    rng = Random(outsized)
    basket_sizes = [rng.randrange(1, 5) for _ in range(150)] + [60] * outsized
    lines = [
        line(order_id=f"SO-{order}", product_name=f"Item {product}")
        for order, size in enumerate(basket_sizes)
        for product in rng.sample(range(90), size)
    ]
    source_dir = write_tables_with_defaults(tmp_path, lines)
    pairs_df = baskets.find_frequent_product_pairs(
        read_lines(spark, source_dir), ordinary_basket=4
    )
    assert_matches_sql(pairs_df, sql.PRODUCTS_BOUGHT_TOGETHER, source_dir)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(sql.EXACT_CUSTOMER_COUNTS, data_dir).to_pylist()
    approx_counts = {
        row[:4]: row[4:]
        for row in jobs.approx_customer_counts(spark, data_dir).collect()
    }
    assert len(approx_counts) == len(exact_counts)
    for *group_key, customers, orders in map(dict.values, exact_counts):
        for estimate, exact in zip(
            approx_counts[tuple(group_key)], (customers, orders)
        ):
            assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in (
        read_lines(spark, data_dir).select("subcategory", "sales", "profit").collect()
    ):
        for measure in ("sales", "profit"):
            if row[measure] is not None:
                values_by_group[row.subcategory, measure].append(row[measure])

    quantiles = jobs.approx_sales_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(values_by_group)
    for row in quantiles:
        sorted_values = sorted(values_by_group[row.subcategory, row.measure])
        probability = row.percentile / 100
        assert row.value_count == len(sorted_values) and row.estimate in sorted_values
        assert (
            bisect_left(sorted_values, row.estimate)
            <= (probability + 0.005) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, row.estimate)
            >= (probability - 0.005) * len(sorted_values) - 1
        )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    max_amount = "999999999999999.9999"
    source_dir = write_tables_with_defaults(
        tmp_path, [line(sales=max_amount, profit=f"-{max_amount}")]
    )
    actual = set(
        collect_column(jobs.approx_sales_quantiles(spark, source_dir), "estimate")
    )
    assert actual == {Decimal(max_amount), -Decimal(max_amount)}


@pytest.mark.parametrize("rows_of_target", ["id % 200 = 0", "id < 500", "id >= 99500"])
def test_product_at_frequency_threshold_is_found_in_any_row_order(
    spark, rows_of_target
):
    product_name = F.when(F.expr(rows_of_target), "Target").otherwise(
        F.col("id").cast("string")
    )
    lines_df = spark.range(0, 100_000, numPartitions=7).select(
        product_name.alias("product_name")
    )
    assert collect_multiset(estimates.frequent_products(lines_df)) == {
        ("Target", 500, 100_000): 1
    }
