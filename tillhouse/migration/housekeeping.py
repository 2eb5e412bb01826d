"""Manage the warehouse's working tables and reclaim storage that a run no longer needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.constraints import count_per_table
from tillhouse.operators.joins import union_all
from tillhouse.operators.updates import conform
from tillhouse.plans.sales import build_order_returns
from tillhouse.plans.warehouse import resolve
from tillhouse.schema import ORDER_RETURNS, STG_ORDERS, STG_PEOPLE, STG_RETURNS
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.filesystem import FolderTracker
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import TableStore

_STAGING_TABLE_NAMES = {
    "lines": STG_ORDERS.name,
    "returns": STG_RETURNS.name,
    "people": STG_PEOPLE.name,
}
WORKING_TABLES = [*_STAGING_TABLE_NAMES.values(), ORDER_RETURNS.name]

# Audit log of every file marked for deletion by a cleanup, with its size.
RECLAIMED_FILES = "reclaimed_files"


def store_working_tables(extracts: Extracts, store: TableStore) -> Extracts:
    """Store the staging tables and order return flags; return extracts backed by those tables."""
    written = store.write_all(
        {name: getattr(extracts, field) for field, name in _STAGING_TABLE_NAMES.items()}
    )
    staged = extracts._replace(
        **{
            field: store.load(written[name])
            for field, name in _STAGING_TABLE_NAMES.items()
        }
    )
    with staging_area(store.spark):
        flags = build_order_returns(
            resolve(staged.lines, staged.people).lines, staged.returns.distinct()
        )
        written[ORDER_RETURNS.name] = store.write(
            ORDER_RETURNS.name, conform(flags, ORDER_RETURNS)
        )
    store.commit(written)
    return staged


def delete_unused_files(store: TableStore, tracker: FolderTracker) -> DataFrame:
    """Delete files written by this run that no current table references, and return the list.

    The list is committed first. None of its files are in use, so current tables remain readable
    even if deletion is interrupted. Earlier versions of the store do not remain readable.
    """
    used_folders = store.used_folders()
    unused_files = store.data_files(
        [folder.path for folder in tracker.apart_from(used_folders)]
    )
    deletion_log = store.write(RECLAIMED_FILES, unused_files)
    store.commit(
        {
            RECLAIMED_FILES: store.tables.get(RECLAIMED_FILES, deletion_log).plus(
                deletion_log
            )
        }
    )
    tracker.remove_all_but(store.used_folders())
    return store.load(deletion_log)


def drop_and_reclaim(
    store: TableStore,
    tracker: FolderTracker,
    tables_to_drop: Sequence[str],
    tables_to_keep: Sequence[str],
) -> DataFrame:
    """Drop tables and run ``delete_unused_files``.

    Return each table's row counts, bytes freed and number of remaining unused files.
    """

    def count_rows(names: Sequence[str], column: str) -> DataFrame:
        return count_per_table(
            {name: store.read(name) for name in names}, {column: F.lit(True)}
        )

    counts_before = stage(count_rows([*tables_to_drop, *tables_to_keep], "rows_before"))
    store.drop(*tables_to_drop)
    deleted_files = delete_unused_files(store, tracker).withColumnRenamed(
        "bytes", "bytes_freed"
    )
    unused_files = store.data_files(store.unused_folders()).withColumn(
        "unused_files", F.lit(1)
    )

    metrics = union_all(
        [
            counts_before,
            count_rows(tables_to_keep, "rows_after"),
            deleted_files,
            unused_files,
        ],
        fill_missing=True,
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after", "bytes_freed", "unused_files")
    ]
    table_name = F.col("table_name")
    report_metrics = metrics.where(table_name.isin(*tables_to_drop, *tables_to_keep))
    return report_metrics.groupBy(
        table_name, table_name.isin(*tables_to_drop).alias("is_dropped")
    ).agg(*totals)
