"""Recover a lost fact table by rebuilding it against the published dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.money import fact_measures
from tillhouse.functions.predicates import all_not_null
from tillhouse.maintenance.renames import source_products
from tillhouse.migration.standard import current_lines, require_standard
from tillhouse.operators.constraints import (
    ConstraintError,
    compact_key,
    flag_violations,
    with_parent_flag_from_orphans,
    require_primary_key,
    write_with_quarantine,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import with_sequence
from tillhouse.operators.updates import next_key
from tillhouse.plans.sales import LINE_KEY, resolve_lines, with_order_year
from tillhouse.schema import DIM_CUSTOMER_DETAILS, DIM_ORDERS, DIM_PRODUCTS
from tillhouse.schema import FACT_ORDER_SALES as FACTS
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore, quarantine_of


def rebuild_facts(lines: DataFrame, store: TableStore) -> None:
    """Create or replace the fact table from the extract's order lines.

    Order, product and region keys come from the stored dimensions, which are not modified. The old
    table is dropped in the commit that publishes the new one, so the swap is atomic for readers.
    """
    require_standard(store)
    lines = current_lines(lines, store)
    parents = {parent.name: store.read(parent.name) for parent in FACTS.parents}
    with staging_area(store.spark):
        facts = with_sequence(
            _sales(lines, store), FACTS.primary_key, _next_fact_key(store)
        )
        fk_checked = facts
        for parent in (DIM_ORDERS, DIM_PRODUCTS):
            fk_checked = with_parent_flag_from_orphans(
                fk_checked, parent, parents[parent.name], facts
            )
        flagged = flag_violations(fk_checked, FACTS, parents)
        written = write_with_quarantine(
            store, FACTS.name, flagged, FACTS.partition_columns
        )
    if written[quarantine_of(FACTS.name)].parts:
        raise ConstraintError(
            "rebuilt facts refer to rows that the stored dimensions lack"
        )
    rebuilt = store.load(written[FACTS.name])
    require_primary_key(rebuilt, FACTS)
    fact_order_keys = rebuilt.select(compact_key(DIM_ORDERS)).distinct()
    if unmatched_count := parents[DIM_ORDERS.name].count() - fact_order_keys.count():
        raise ConstraintError(
            f"{unmatched_count} stored orders have no line in this extract"
        )
    store.commit({FACTS.name: written[FACTS.name]}, drop=[FACTS.name])


def _sales(lines: DataFrame, store: TableStore) -> DataFrame:
    """Build fact rows for the stored orders. Measures are null if any line key column is null."""
    products = store.load(source_products(store))
    details = store.read(DIM_CUSTOMER_DETAILS.name)
    orders = store.read(DIM_ORDERS.name).drop("is_returned")
    has_complete_key = all_not_null(*LINE_KEY)
    resolved = resolve_lines(lines, products, details).where(has_complete_key)
    matched = lookup(
        resolved.select(*LINE_KEY, *fact_measures()).distinct(),
        orders,
        LINE_KEY,
        "inner",
    )
    facts = matched.unionByName(
        orders.where(~has_complete_key), allowMissingColumns=True
    )
    return with_order_year(facts).select(*FACTS.attributes, *FACTS.partition_columns)


def _next_fact_key(store: TableStore) -> int:
    """Return a starting key above all quarantined facts, which keep theirs if published later."""
    quarantine = quarantine_of(FACTS.name)
    return (
        next_key(store.read(quarantine), FACTS)
        if quarantine in store
        else FACTS.first_key
    )
