"""Standard migration: build six tables, quarantine invalid rows and publish the valid ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.text import concat_matching_labels
from tillhouse.maintenance.branches import BRANCH_TABLES, append_branch_rows
from tillhouse.maintenance.changes import apply_changes
from tillhouse.maintenance.renames import RENAME_TABLES
from tillhouse.operators.constraints import (
    flag_violations,
    parent_flag_name,
    with_parent_flag_from_orphans,
    with_parent_flags,
    read_with_quarantine,
    require_primary_key,
    row_violations,
    write_with_quarantine,
)
from tillhouse.plans import dimensions, sales
from tillhouse.schema import (
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    DIM_PEOPLE,
    DIM_PRODUCTS,
    FACT_ORDER_SALES,
    WAREHOUSE,
    Table,
)
from tillhouse.sources.extracts import (
    Extracts,
    compute_extracts_signature,
    read_extracts,
)
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import PROGRESS_LOG, StoredTable, TableStore, quarantine_of

log = logging.getLogger(__name__)

# Changes applied on top of the extracts by refreshes. A new migration has none.
APPLIED_CHANGES = "applied_changes"

# Map each ID removed by customer deduplication to its ``surviving_id``.
CUSTOMER_MERGES = "customer_merges"
ADDRESS_MERGES = "address_merges"

# Maps each source line to its orders and fact rows, as of the last lineage trace.
LINE_CROSSWALK = "line_crosswalk"

# Kind of a warehouse built from the unmodified staged extracts using only the standard rules.
STANDARD = "standard"


class Migration:
    """A single run that builds a warehouse from ``extracts`` and publishes it to ``store``.

    Tables are validated in dependency order against their parents' accepted rows, so quarantining
    a customer cascades to their addresses, orders and sales. Each completed table is checkpointed
    in the store's progress log, which is not visible to readers. With ``resume``, a later run with
    the same ``input_signature`` reuses those tables and their keys and builds only the rest.
    Partial writes from the interrupted run are not referenced by any log, so they are never read.
    """

    def __init__(
        self,
        extracts: Extracts,
        store: TableStore,
        input_signature: str | None = None,
        *,
        resume: bool = False,
    ):
        self.extracts = extracts
        self.store = store
        self._progress = TableStore(store.spark, store.root.path, log=PROGRESS_LOG)
        self._recording = Lock()
        self._signature = input_signature
        self._task = f"{type(self).__name__} of {input_signature}"

        checkpoint = self._progress.notes
        is_resuming = resume and checkpoint.get("task") == self._task
        self.id: str = checkpoint["migration"] if is_resuming else uuid4().hex
        self.built_in_run: dict[str, int] = (
            dict(checkpoint["built_in_run"]) if is_resuming else {}
        )
        self._run = max(self.built_in_run.values(), default=0) + 1
        if is_resuming:
            log.info(
                "keeping %s; ignoring %s",
                list(self.built_in_run),
                store.unused_folders(),
            )

    @classmethod
    def of_folder(cls, data_dir: str, store: TableStore, **options: Any) -> Migration:
        """Create a migration from the extracts in ``data_dir``, using their file signature."""
        extracts = read_extracts(store.spark, data_dir)
        return cls(
            extracts,
            store,
            compute_extracts_signature(store.spark, data_dir),
            **options,
        )

    def run(
        self,
        extra_tables: Mapping[str, StoredTable] | None = None,
        kind: str = STANDARD,
    ) -> TableStore:
        """Build any remaining tables, publish the warehouse and return the store.

        Pass a different ``kind`` if the extracts are not the unmodified staged extracts.
        """
        self.build_dimensions()
        self.build_sales()
        self.publish(extra_tables or {}, kind=kind)
        return self.store

    def build_dimensions(self) -> None:
        """Build and checkpoint the people, product, customer and address dimensions."""
        if self._has(DIM_CUSTOMER_DETAILS):
            return
        lines, _, people, labels, corrections = self.extracts

        def build_people_and_addresses() -> DataFrame:
            self._finish(DIM_PEOPLE, lambda: self._number_people(people))
            addresses_with_managers = dimensions.customer_addresses(
                lines, self._progress.read(DIM_PEOPLE.name)
            )
            return self._number_addresses(addresses_with_managers)

        def stage_products() -> DataFrame:
            return stage(dimensions.build_products(lines))

        def stage_customers() -> DataFrame:
            return stage(dimensions.build_customers(lines, labels, corrections))

        with staging_area(self.store.spark):
            addresses, _, _ = self._together(
                build_people_and_addresses,
                partial(self._finish, DIM_PRODUCTS, stage_products),
                partial(self._finish, DIM_CUSTOMERS, stage_customers),
            )
            self._finish(DIM_CUSTOMER_DETAILS, lambda: addresses)

    def build_sales(self) -> None:
        """Build and checkpoint the orders and fact tables in one pass over the order lines.

        A fact row carries all of its order's foreign keys, so the order's validity can be derived
        from the fact row alone. This avoids a join between the two largest tables.
        """
        if self._has(DIM_ORDERS) and self._has(FACT_ORDER_SALES):
            return
        with staging_area(self.store.spark):
            products = self._built(DIM_PRODUCTS)
            addresses = self._built(DIM_CUSTOMER_DETAILS)
            return_flags, max_flag = self._together(
                partial(stage, sales.return_flags(self.extracts.returns)),
                partial(sales.greatest_flag, self.extracts.returns),
            )
            lines = sales.resolve_and_flag(
                self._lines_to_build(), products, addresses, return_flags
            )
            parents = self._accepted_parents(DIM_ORDERS)
            customers = parents[DIM_CUSTOMERS.name]
            lines = with_parent_flag_from_orphans(
                lines, DIM_CUSTOMERS, customers, self.extracts.lines
            )
            flagged_lines = with_parent_flags(lines, DIM_ORDERS, parents)
            parent_flag_cols = [
                parent_flag_name(parent) for parent in DIM_ORDERS.parents
            ]
            keyed_sales = self._number_sales(
                sales.distinct_sales(flagged_lines, max_flag, parent_flag_cols)
            )

            orders = sales.build_orders_from_sales(
                keyed_sales, max_flag, parent_flag_cols
            )
            is_valid_order = concat_matching_labels(row_violations(DIM_ORDERS)).isNull()
            facts = keyed_sales.withColumn(parent_flag_name(DIM_ORDERS), is_valid_order)
            self._together(
                partial(
                    self._finish, DIM_ORDERS, lambda: sales.with_order_year(orders)
                ),
                partial(
                    self._finish, FACT_ORDER_SALES, lambda: sales.with_order_year(facts)
                ),
            )

    def publish(self, extra_tables: Mapping[str, StoredTable], **notes: Any) -> None:
        """Validate the surrogate keys, then atomically publish all tables and their quarantines."""
        if missing := [table.name for table in WAREHOUSE if not self._has(table)]:
            raise RuntimeError(f"cannot publish before these are built: {missing}")
        if self.store.notes.get("migration") == self.id:
            return
        surrogate_key_tables = [
            (self._built(table), table) for table in WAREHOUSE if table.generated_key
        ]
        self._together(
            *(
                partial(require_primary_key, df, table)
                for df, table in surrogate_key_tables
            )
        )
        tables = {**self._progress.tables, **extra_tables}
        publish_warehouse(
            self.store, tables, migration=self.id, input=self._signature, **notes
        )

    def _has(self, table: Table) -> bool:
        return table.name in self.built_in_run

    def _together(self, *steps: Callable[[], Any]) -> list[Any]:
        return run_concurrently(self.store.spark, steps)

    def _finish(self, table: Table, build: Callable[[], DataFrame]) -> None:
        if not self._has(table):
            flagged_df = flag_violations(build(), table, self._accepted_parents(table))
            self._record(table, self._write(flagged_df, table))

    def _record(self, table: Table, stored_tables: Mapping[str, StoredTable]) -> None:
        with self._recording:
            stale_tables = [] if self.built_in_run else list(self._progress.tables)
            run_by_table = {**self.built_in_run, table.name: self._run}
            notes = {
                "migration": self.id,
                "task": self._task,
                "built_in_run": run_by_table,
            }
            self._progress.commit(stored_tables, drop=stale_tables, **notes)
            self.built_in_run = run_by_table
        log.info("finished %s", table.name)

    def _built(self, table: Table) -> DataFrame:
        """Read a completed table, including quarantined rows, which lines also resolve against.

        Quarantined rows get a null parent flag, the same as an unmatched lookup, so the flag is
        consistent across all lines of an order.
        """
        df = read_with_quarantine(self._progress, table.name)
        return df.withColumn(
            parent_flag_name(table), F.when(F.isnull("reason"), True)
        ).drop("reason")

    def _accepted_parents(self, table: Table) -> dict[str, DataFrame]:
        return {
            p.name: self._progress.read(p.name) for p in table.parents if self._has(p)
        }

    # A refresh overrides the five methods below.

    def _write(self, flagged_df: DataFrame, table: Table) -> dict[str, StoredTable]:
        return write_with_quarantine(
            self._progress, table.name, flagged_df, table.partition_columns
        )

    def _lines_to_build(self) -> DataFrame:
        return self.extracts.lines

    def _number_people(self, people: DataFrame) -> DataFrame:
        return dimensions.build_people(people)

    def _number_addresses(self, addresses: DataFrame) -> DataFrame:
        return dimensions.with_ordered_key(addresses, DIM_CUSTOMER_DETAILS)

    def _number_sales(self, df: DataFrame) -> DataFrame:
        return sales.assign_sales_keys(df)


def publish_warehouse(
    store: TableStore, tables: Mapping[str, StoredTable], **notes: Any
) -> None:
    """Commit a full warehouse, clearing the previous one's auxiliary tables and metadata."""
    stale_tables = [APPLIED_CHANGES, CUSTOMER_MERGES, ADDRESS_MERGES, LINE_CROSSWALK]
    stale_tables += [*RENAME_TABLES, *BRANCH_TABLES]
    stale_tables += (quarantine_of(table.name) for table in WAREHOUSE)
    notes = {"migration": None, "input": None, "kind": STANDARD, **notes}
    store.commit(tables, drop=stale_tables, **notes)
    log.info("published version %d in %s", store.version, store.root.path)


def require_standard(store: TableStore) -> None:
    """Raise ``ValueError`` for a non-standard warehouse, whose build the standard rules would undo."""
    if (kind := store.notes.get("kind", STANDARD)) != STANDARD:
        raise ValueError(
            f"{store.root.path} holds a {kind} warehouse, which the staged extracts don't give "
            "under the standard rules; run its own migration again"
        )


def current_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Return the extract's lines with the store's branch rows appended and its changes applied."""
    lines = append_branch_rows(lines, "orders", store, store.tables)
    return (
        apply_changes(lines, store.read(APPLIED_CHANGES))
        if APPLIED_CHANGES in store
        else lines
    )


def ensure_published(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> TableStore:
    """Return the store in ``warehouse_dir``, running the migration first if it has no warehouse."""
    store = TableStore(spark, warehouse_dir)
    if "migration" in store.notes:
        return store
    return Migration.of_folder(data_dir, store).run()
