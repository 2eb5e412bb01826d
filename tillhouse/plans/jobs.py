"""Jobs that each build one warehouse table from a directory of extracts, without quarantining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.constraints import require_primary_key
from tillhouse.operators.joins import lookup
from tillhouse.plans import dimensions, sales
from tillhouse.plans.warehouse import resolve_folder, resolve_with_returns
from tillhouse.schema import (
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    DIM_PEOPLE,
    DIM_PRODUCTS,
    FACT_ORDER_SALES,
)
from tillhouse.sources.extracts import (
    read_corrections,
    read_labels,
    read_lines,
    read_people,
)
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore

CONFORMED_VIEW = "conformed_lines"


def dim_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write regions and their managers, with deterministic surrogate keys starting at 101."""
    with staging_area(spark):
        people = dimensions.build_people(read_people(spark, data_dir))
        return TableStore(spark, out_dir).replace(DIM_PEOPLE.name, people)


def dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per product name, renumbering ids shared by multiple names."""
    products = dimensions.build_products(read_lines(spark, data_dir))
    return TableStore(spark, out_dir).replace(DIM_PRODUCTS.name, products)


def repair_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source product listing with its warehouse id and the action applied to it."""
    return dimensions.product_crosswalk(read_lines(spark, data_dir))


def dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customers with split names, the supplied gender label and manual corrections."""
    labels = read_labels(spark, data_dir)
    corrections = read_corrections(spark, data_dir)
    customers = dimensions.build_customers(
        read_lines(spark, data_dir), labels, corrections
    )
    return TableStore(spark, out_dir).replace(DIM_CUSTOMERS.name, customers)


def dim_customer_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customer addresses with region keys and sequential ids starting at 2000."""
    with staging_area(spark):
        people = dimensions.build_people(read_people(spark, data_dir))
        customer_details = dimensions.build_customer_details(
            read_lines(spark, data_dir), people
        )
        return TableStore(spark, out_dir).replace(
            DIM_CUSTOMER_DETAILS.name, customer_details
        )


def conformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``conformed_lines`` temp view.

    Each order line is enriched with its product, address, region and return flag.
    """
    resolved, returns = resolve_with_returns(spark, data_dir)
    conformed_df = sales.conform_lines(resolved.lines, returns, resolved.people)
    conformed_df.createOrReplaceTempView(CONFORMED_VIEW)
    return conformed_df


def dim_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one order per line key, with a GUID, region and return flag.

    Return the stored orders joined to their addresses.
    """
    resolved, returns = resolve_with_returns(spark, data_dir)
    store = TableStore(spark, out_dir)
    uncommitted_table = store.write(
        DIM_ORDERS.name, sales.build_orders(resolved.lines, returns)
    )
    require_primary_key(store.load(uncommitted_table), DIM_ORDERS)
    store.commit({DIM_ORDERS.name: uncommitted_table})
    addresses = resolved.details.drop("customer_id", "region_id")
    return lookup(store.read(DIM_ORDERS.name), addresses, ["customer_details_id"])


def order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map return flags from source orders to warehouse orders, with keys starting at 30001."""
    resolved, returns = resolve_with_returns(spark, data_dir)
    return sales.build_order_returns(resolved.lines, returns)


def orders_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single return flag per warehouse order across all of its lines."""
    resolved, returns = resolve_with_returns(spark, data_dir)
    return sales.build_orders(resolved.lines, returns).select("order_id", "is_returned")


def fact_order_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table, with measures in cents and whole percentages.

    Return the fact rows with their order date and customer id.
    """
    resolved = resolve_folder(spark, data_dir)
    facts = sales.assign_sales_keys(sales.distinct_sales(resolved.lines))
    output_df = facts.select(*FACT_ORDER_SALES.columns)
    TableStore(spark, out_dir).replace(FACT_ORDER_SALES.name, output_df)
    return facts.select(*FACT_ORDER_SALES.columns, "order_date", "customer_id")
