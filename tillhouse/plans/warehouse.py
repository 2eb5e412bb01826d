"""Compose the warehouse table plans, computing each shared step once."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.updates import conform
from tillhouse.plans.dimensions import (
    build_customer_details,
    build_customers,
    build_people,
    build_products,
)
from tillhouse.plans.sales import (
    distinct_sales,
    greatest_flag,
    assign_sales_keys,
    build_orders_from_sales,
    resolve_lines,
    return_flags,
    with_return_flag,
)
from tillhouse.schema import DIM_ORDERS, FACT_ORDER_SALES, WAREHOUSE
from tillhouse.sources.extracts import Extracts, read_lines, read_people, read_returns
from tillhouse.sources.staging import stage


class Resolution(NamedTuple):
    """The resolved order ``lines`` and the staged dimensions used to resolve them."""

    people: DataFrame
    products: DataFrame
    details: DataFrame
    lines: DataFrame


def resolve(lines: DataFrame, people: DataFrame) -> Resolution:
    def build_people_and_details() -> tuple[DataFrame, DataFrame]:
        dim_people = build_people(people)
        return dim_people, build_customer_details(lines, dim_people)

    steps = [build_people_and_details, lambda: stage(build_products(lines))]
    (dim_people, details), products = run_concurrently(lines.sparkSession, steps)
    return Resolution(
        dim_people, products, details, resolve_lines(lines, products, details)
    )


def resolve_folder(spark: SparkSession, data_dir: str) -> Resolution:
    return resolve(read_lines(spark, data_dir), read_people(spark, data_dir))


def resolve_with_returns(
    spark: SparkSession, data_dir: str
) -> tuple[Resolution, DataFrame]:
    """Run ``resolve_folder`` and stage the deduplicated returns extract concurrently."""
    returns = read_returns(spark, data_dir).distinct()
    steps = [partial(resolve_folder, spark, data_dir), partial(stage, returns)]
    return tuple(run_concurrently(spark, steps))


def build_warehouse(extracts: Extracts) -> dict[str, DataFrame]:
    """Build the six warehouse tables, keyed by name, without validating constraints."""
    resolved, customers, flags, flag_agg = run_concurrently(
        extracts.lines.sparkSession,
        [
            lambda: resolve(extracts.lines, extracts.people),
            lambda: stage(
                build_customers(extracts.lines, extracts.labels, extracts.corrections)
            ),
            lambda: stage(return_flags(extracts.returns)),
            lambda: greatest_flag(extracts.returns),
        ],
    )
    sales = assign_sales_keys(
        distinct_sales(with_return_flag(resolved.lines, flags), flag_agg)
    )
    orders = stage(conform(build_orders_from_sales(sales, flag_agg), DIM_ORDERS))
    facts = conform(sales, FACT_ORDER_SALES)
    table_dfs = (
        resolved.people,
        resolved.products,
        customers,
        resolved.details,
        orders,
        facts,
    )
    return {table.name: df for table, df in zip(WAREHOUSE, table_dfs)}
