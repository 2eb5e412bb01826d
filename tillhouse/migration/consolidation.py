"""Merge duplicate customer records in the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.migration.audits import require_keys
from tillhouse.migration.standard import (
    ADDRESS_MERGES,
    CUSTOMER_MERGES,
    require_standard,
)
from tillhouse.operators.joins import enrich, lookup
from tillhouse.plans.sales import with_order_year
from tillhouse.plans.star import star
from tillhouse.schema import (
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    ORDER_YEAR,
    WAREHOUSE,
)
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import StoredTable, TableStore

CONSOLIDATED = "consolidated"

_CUSTOMER = DIM_CUSTOMERS.primary_key
_ADDRESS = DIM_CUSTOMER_DETAILS.primary_key


def merge_customers(store: TableStore, groups: DataFrame) -> None:
    """Merge each ``master_id`` group in ``groups`` into its lowest published ``customer_id``.

    Addresses and orders are reassigned to the surviving customer, then addresses are deduplicated.
    Order ids do not change, so fact and quarantine tables are not rewritten. This is a no-op if
    there are no duplicates. After a merge, the warehouse can no longer be reproduced from the
    extracts, so a refresh rejects it.
    """
    if store.notes.get("kind") != CONSOLIDATED:
        require_standard(store)
    customers = store.read(DIM_CUSTOMERS.name)
    addresses = store.read(DIM_CUSTOMER_DETAILS.name)
    with staging_area(store.spark):
        members = lookup(groups, customers.select(_CUSTOMER), [_CUSTOMER], "semi")
        customer_crosswalk = _build_survivor_crosswalk(
            members, _CUSTOMER, ["master_id"]
        )
        if customer_crosswalk.isEmpty():
            return
        remapped = _remap_keys(addresses, _CUSTOMER, customer_crosswalk)
        address_crosswalk = _build_survivor_crosswalk(
            remapped, _ADDRESS, DIM_CUSTOMER_DETAILS.attributes
        )
        written = store.write_all(
            {
                DIM_CUSTOMERS.name: lookup(
                    customers, customer_crosswalk, [_CUSTOMER], "anti"
                ),
                DIM_CUSTOMER_DETAILS.name: lookup(
                    remapped, address_crosswalk, [_ADDRESS], "anti"
                ),
                CUSTOMER_MERGES: _with_earlier_merges(
                    store, CUSTOMER_MERGES, customer_crosswalk
                ),
                ADDRESS_MERGES: _with_earlier_merges(
                    store, ADDRESS_MERGES, address_crosswalk
                ),
            }
        )
        written[DIM_ORDERS.name] = _remap_orders(
            store, customer_crosswalk, address_crosswalk
        )
    tables = {**store.tables, **written}
    require_keys({table.name: store.load(tables[table.name]) for table in WAREHOUSE})
    store.commit(written, kind=CONSOLIDATED)


def customer_totals(store: TableStore) -> DataFrame:
    """Return each published customer's sales and merged duplicate, address and order counts."""
    sales = star(store, [_CUSTOMER, "sales"]).groupBy(_CUSTOMER)
    orders = store.read(DIM_ORDERS.name).groupBy(_CUSTOMER)
    addresses = store.read(DIM_CUSTOMER_DETAILS.name).groupBy(_CUSTOMER)
    customers = store.read(DIM_CUSTOMERS.name).select(
        _CUSTOMER, "first_name", "last_name"
    )
    survivors = customers.limit(0)
    if CUSTOMER_MERGES in store:
        survivors = store.read(CUSTOMER_MERGES).select(
            F.col("surviving_id").alias(_CUSTOMER)
        )

    row_count = F.count("*")
    metrics = [
        survivors.groupBy(_CUSTOMER).agg(row_count.alias("merged_customers")),
        addresses.agg(row_count.alias("address_count")),
        orders.agg(row_count.alias("order_count")),
        sales.agg(*sum_columns("sales")),
    ]
    totals = enrich(customers, ((metric, [_CUSTOMER]) for metric in metrics))
    return totals.fillna(0, ["merged_customers", "address_count", "order_count"])


def _build_survivor_crosswalk(
    df: DataFrame, key: str, match_columns: list[str]
) -> DataFrame:
    """Map each non-surviving ``key`` to the lowest key among rows with equal ``match_columns``."""
    survivors = df.groupBy(*match_columns).agg(
        F.min(key).alias("surviving_id"), F.count("*").alias("size")
    )
    joined = lookup(
        df,
        stage(survivors.where(F.col("size") > 1)),
        match_columns,
        "inner",
        match_nulls=True,
    )
    return stage(
        joined.where(F.col(key) != F.col("surviving_id")).select(key, "surviving_id")
    )


def _remap_keys(df: DataFrame, column: str, crosswalk: DataFrame) -> DataFrame:
    joined = lookup(df, crosswalk.toDF(column, "_survivor"), [column])
    return joined.withColumn(column, F.coalesce("_survivor", column)).drop("_survivor")


def _with_earlier_merges(
    store: TableStore, name: str, crosswalk: DataFrame
) -> DataFrame:
    """Union ``crosswalk`` with earlier merges, remapping any whose survivor is now merged too."""
    if name not in store:
        return crosswalk
    return crosswalk.unionByName(
        _remap_keys(store.read(name), "surviving_id", crosswalk)
    )


def _remap_orders(
    store: TableStore, customer_crosswalk: DataFrame, address_crosswalk: DataFrame
) -> StoredTable:
    """Remap orders to the surviving keys, rewriting only the affected year partitions."""
    name = DIM_ORDERS.name
    affected_orders = lookup(store.read(name), customer_crosswalk, [_CUSTOMER], "semi")
    years = (
        affected_orders.select(F.year("order_date").cast("string")).distinct().collect()
    )
    unaffected = store.tables[name].outside(
        ORDER_YEAR.name, (year for (year,) in years)
    )
    orders = store.load(store.tables[name].without(unaffected.parts))
    remapped = with_order_year(
        _remap_keys(
            _remap_keys(orders, _CUSTOMER, customer_crosswalk),
            _ADDRESS,
            address_crosswalk,
        )
    )
    written = store.write_split(
        remapped, F.lit(name), {name: orders.columns}, [ORDER_YEAR.name]
    )
    return unaffected.plus(written[name])
