"""Incrementally merge order line changes and new branch exports into a published warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.maintenance import branches
from tillhouse.maintenance.changes import apply_changes, get_changed_line_versions
from tillhouse.maintenance.ranges import (
    log_changes,
    get_range_names,
    stage_unapplied_changes,
)
from tillhouse.maintenance.renames import reapply_renames, source_products
from tillhouse.migration.standard import (
    APPLIED_CHANGES,
    STANDARD,
    Migration,
    require_standard,
)
from tillhouse.operators.constraints import read_with_quarantine
from tillhouse.operators.joins import enrich, union_all
from tillhouse.operators.numbering import assign_stable_keys
from tillhouse.operators.sieve import sparse_lookup
from tillhouse.operators.updates import next_key
from tillhouse.schema import (
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    DIM_PEOPLE,
    DIM_PRODUCTS,
    FACT_ORDER_SALES,
    ORDER_CHANGES,
    ORDER_YEAR,
    Table,
)
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import StoredTable, TableStore, quarantine_of

_CUSTOMER_DAY = ["customer_id", "order_date"]
_LOOKUP_KEYS = {
    DIM_PRODUCTS: ["product_name"],
    DIM_CUSTOMERS: ["customer_id"],
    DIM_CUSTOMER_DETAILS: ["customer_id", "postal_code"],
}


class IncrementalRefresh(Migration):
    """A migration that starts from the published tables and recomputes only the affected data.

    The store tracks the latest change per line, so batches of ``changes`` may overlap, be replayed
    or arrive out of order. A ``delivery`` from ``branches.write_delivery`` is permanently added to
    the extracts, in the same commit as the resulting table updates.

    The four small dimensions are recomputed, because one new line can renumber a product or
    violate a customer's primary key. No order spans multiple customers or dates, so orders and
    facts are rebuilt only for customer-days where a line changed or resolves differently. Year
    partitions without such a day are not rewritten. A full rebuild happens only if
    ``input_signature`` shows that the extracts have been replaced. In both cases, retained rows
    keep their keys, keys are never reused, and product renames are preserved.
    """

    def __init__(
        self,
        extracts: Extracts,
        store: TableStore,
        input_signature: str | None = None,
        *,
        changes: DataFrame | None = None,
        delivery: branches.Tables | None = None,
    ):
        require_standard(store)
        if changes is None:
            changes = store.spark.createDataFrame([], ORDER_CHANGES.schema).limit(0)
        self._delivery = delivery or {}
        self._branches = branches.combine_deliveries(store.tables, self._delivery)
        extracts = branches.extend_extracts(extracts, store, self._branches)
        with staging_area(store.spark):
            pending = stage_unapplied_changes(store, APPLIED_CHANGES, changes)
            self._applied = log_changes(
                store, APPLIED_CHANGES, pending, get_range_names(pending)
            )
            self._has_news = not pending.isEmpty()
        latest_changes = store.load(self._applied)
        self._touched = _get_changed_lines(store, extracts.lines, latest_changes)
        self._next_keys: dict[str, int] = dict(store.notes.get("next_keys", {}))
        self._extracts_replaced = store.notes["input"] != input_signature
        merged = extracts._replace(lines=apply_changes(extracts.lines, latest_changes))
        super().__init__(merged, store, input_signature)

    def run(
        self,
        also_publish: Mapping[str, StoredTable] | None = None,
        kind: str = STANDARD,
    ) -> TableStore:
        if self._has_news or self._delivery or self._extracts_replaced or also_publish:
            super().run(also_publish, kind)
        return self.store

    def publish(self, also_publish: Mapping[str, StoredTable], **notes: Any) -> None:
        renamed = reapply_renames(self.store, self._progress.tables[DIM_PRODUCTS.name])
        tables = {
            APPLIED_CHANGES: self._applied,
            **self._branches,
            **renamed,
            **also_publish,
        }
        super().publish(tables, next_keys=self._next_keys, **notes)

    def _lines_to_build(self) -> DataFrame:
        return self._by_affected_days(self.extracts.lines, "semi")

    def _number_people(self, people: DataFrame) -> DataFrame:
        existing = self.store.read(DIM_PEOPLE.name)
        key = DIM_PEOPLE.primary_key
        if not (self._delivery or self._extracts_replaced):
            return existing
        # Duplicate source rows each have their own key, so disambiguate them with a row number.
        window = Window.partitionBy(*DIM_PEOPLE.attributes)
        incoming = people.withColumn(
            "nth", F.row_number().over(window.orderBy("region"))
        )
        existing = existing.withColumn("nth", F.row_number().over(window.orderBy(key)))
        return assign_stable_keys(
            incoming, existing, key, self._first_new_key(DIM_PEOPLE)
        )

    def _number_addresses(self, addresses: DataFrame) -> DataFrame:
        return self._keep_keys(
            addresses, self._before(DIM_CUSTOMER_DETAILS), DIM_CUSTOMER_DETAILS
        )

    def _number_sales(self, sales: DataFrame) -> DataFrame:
        facts = self._in_affected_years(FACT_ORDER_SALES)
        stale_facts = sparse_lookup(facts, self._stale_orders, ["order_id"], "semi")
        return self._keep_keys(sales, stale_facts, FACT_ORDER_SALES)

    def _write(self, flagged: DataFrame, table: Table) -> dict[str, StoredTable]:
        if table == DIM_ORDERS:
            unchanged = self._by_affected_days(self._in_affected_years(table), "anti")
        elif table == FACT_ORDER_SALES:
            facts = self._in_affected_years(table)
            unchanged = sparse_lookup(facts, self._stale_orders, ["order_id"], "anti")
        else:
            return super()._write(flagged, table)
        written = super()._write(flagged.unionByName(unchanged), table)
        return {
            name: self._other_years(name).plus(rebuilt)
            for name, rebuilt in written.items()
        }

    def _before(self, table: Table) -> DataFrame:
        """Return the pre-refresh published and quarantined rows, using source product names."""
        store = self.store
        published = (
            source_products(store)
            if table == DIM_PRODUCTS
            else store.tables[table.name]
        )
        dfs = [store.load(published), store.read(quarantine_of(table.name))]
        return union_all(dfs, fill_missing=True)

    def _other_years(self, name: str) -> StoredTable:
        """Return the unaffected year partitions, which are not rewritten."""
        return self.store.tables[name].outside(ORDER_YEAR.name, self._affected_years)

    def _in_affected_years(self, table: Table) -> DataFrame:
        def load(name: str) -> DataFrame:
            affected = self.store.tables[name].without(self._other_years(name).parts)
            return self.store.load(affected, table.partitioned_by)

        return union_all(
            map(load, (table.name, quarantine_of(table.name))), fill_missing=True
        )

    def _keep_keys(self, df: DataFrame, existing: DataFrame, table: Table) -> DataFrame:
        start_key = self._first_new_key(table)
        return assign_stable_keys(
            df, existing.select(*table.columns), table.primary_key, start_key
        )

    def _first_new_key(self, table: Table) -> int:
        high_water_mark = self._next_keys.get(table.name, 0)
        self._next_keys[table.name] = max(
            next_key(self._before(table), table), high_water_mark
        )
        return self._next_keys[table.name]

    def _changed_lookups(self, table: Table) -> DataFrame:
        """Return the join keys whose matching dimension keys or quarantine status changed."""
        join_keys = _LOOKUP_KEYS[table]
        versions = {
            -1: self._before(table),
            1: read_with_quarantine(self._progress, table.name),
        }
        combined = union_all(
            df.withColumn("sign", F.lit(sign)) for sign, df in versions.items()
        )
        group_columns = [
            *dict.fromkeys([*join_keys, table.primary_key]),
            F.isnull("reason"),
        ]
        net_counts = combined.groupBy(*group_columns).agg(
            F.sum("sign").alias("balance")
        )
        return stage(
            net_counts.where(F.col("balance") != 0).select(*join_keys).distinct()
        )

    def _lines_reached(self) -> DataFrame:
        """Return the lines affected by any changed dimension lookup, scanning the lines once."""
        changed_keys = self._together(
            *(partial(self._changed_lookups, t) for t in _LOOKUP_KEYS)
        )
        flags = [
            df.withColumn(t.name, F.lit(True))
            for t, df in zip(_LOOKUP_KEYS, changed_keys)
        ]
        flagged_lines = enrich(self.extracts.lines, zip(flags, _LOOKUP_KEYS.values()))
        return flagged_lines.where(F.coalesce(*(table.name for table in _LOOKUP_KEYS)))

    @cached_property
    def _affected_days(self) -> DataFrame:
        if self._extracts_replaced:
            affected = [self.extracts.lines, self._before(DIM_ORDERS)]
        else:
            delivered = branches.get_affected_lines(
                self.extracts.lines, self.store, self._delivery
            )
            affected = [self._touched, delivered, self._lines_reached()]
        return stage(union_all(df.select(*_CUSTOMER_DAY) for df in affected).distinct())

    @cached_property
    def _affected_years(self) -> list[str | None]:
        years = self._affected_days.select(
            F.year("order_date").cast("string")
        ).distinct()
        return [row[0] for row in years.collect()]

    def _by_affected_days(self, df: DataFrame, how: str) -> DataFrame:
        return sparse_lookup(
            df, self._affected_days, _CUSTOMER_DAY, how, match_nulls=True
        )

    @cached_property
    def _stale_orders(self) -> DataFrame:
        stale = self._by_affected_days(self._in_affected_years(DIM_ORDERS), "semi")
        return stage(stale.select("order_id"))


def _get_changed_lines(
    store: TableStore, lines: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the old and new versions of lines whose latest change has not been applied yet."""
    if APPLIED_CHANGES not in store:
        return get_changed_line_versions(lines, latest_changes)
    applied = store.read(APPLIED_CHANGES)
    return get_changed_line_versions(
        apply_changes(lines, applied), latest_changes.join(applied, "change_id", "anti")
    )
