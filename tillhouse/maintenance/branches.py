"""Ingest CSV exports from branches onboarded after the migration.

Their valid rows are stored in the warehouse and included with the extracts in every later refresh
and rebuild.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.sieve import sparse_lookup
from tillhouse.schema import SHEETS
from tillhouse.sources import delimited
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import StoredTable, TableStore, quarantine_of

BRANCH_FILES = "branch_files"
BRANCH_SHEETS = {sheet: f"branch_{sheet}" for sheet in SHEETS}
BRANCH_TABLES = [
    BRANCH_FILES,
    *BRANCH_SHEETS.values(),
    *map(quarantine_of, BRANCH_SHEETS.values()),
]

# These sheets are insert-only: a branch can add regions and customers but not update existing ones.
_SHEET_KEYS = {"people": "region", "labels": "customer_id"}

Tables = Mapping[str, StoredTable]


def write_delivery(store: TableStore, folder: str, known_lines: DataFrame) -> Tables:
    """Write the exports in ``folder`` that have not been ingested yet, without committing them.

    Files are deduplicated by content rather than name, so a redelivered file is skipped and a
    different file with the same name is loaded. Order files may use spreadsheet quoting. Sheets
    with no new files are omitted from the result.
    """
    delivery_times = delimited.read_delivery_times(store.spark, folder)

    def load_sheet(sheet: str) -> Tables:
        lines = delimited.read_sheet(store.spark, folder, sheet)
        new_files = stage(
            _find_new_files(
                store, sheet, delimited.fingerprint_files(lines, delivery_times)
            )
        )
        if new_files.isEmpty():
            return {}
        lines = lookup(lines, new_files.select("file_name"), ["file_name"], "semi")
        if sheet == "orders":
            parsed = delimited.parse_lines(lines, SHEETS[sheet], delimited.SPREADSHEET)
            parsed = restore_commas(parsed, known_lines)
        else:
            parsed = delimited.parse_lines(lines, SHEETS[sheet])
        written_tables = delimited.write_parsed(store, BRANCH_SHEETS[sheet], parsed)
        return {**written_tables, BRANCH_FILES: store.write(BRANCH_FILES, new_files)}

    with staging_area(store.spark):
        return combine_deliveries(
            *run_concurrently(
                store.spark, [partial(load_sheet, sheet) for sheet in SHEETS]
            )
        )


def combine_deliveries(*deliveries: Tables) -> Tables:
    """Combine the parts of each branch table across all ``deliveries``."""
    parts_by_table = {
        name: [d[name] for d in deliveries if name in d] for name in BRANCH_TABLES
    }
    return {
        name: reduce(StoredTable.plus, parts)
        for name, parts in parts_by_table.items()
        if parts
    }


def restore_commas(lines: DataFrame, known_lines: DataFrame) -> DataFrame:
    """Restore commas exported as underscores if that maps an unknown product name to a known one.

    If several known names match, use the one that sorts first.
    """
    known_names = known_lines.select("product_name").distinct()
    exported_name = F.translate("product_name", ",", "_").alias("product_name")
    name_mapping = known_names.groupBy(exported_name).agg(
        F.min("product_name").alias("known_name")
    )
    joined = lookup(
        lines,
        lookup(name_mapping, known_names, ["product_name"], "anti"),
        ["product_name"],
    )
    restored = joined.withColumn(
        "product_name", F.coalesce("known_name", "product_name")
    )
    return restored.drop("known_name")


def append_branch_rows(
    original: DataFrame, sheet: str, store: TableStore, tables: Tables
) -> DataFrame:
    """Append any rows for ``sheet`` in the branch ``tables`` to ``original``."""
    if BRANCH_SHEETS[sheet] not in tables:
        return original
    branch_rows = store.load(tables[BRANCH_SHEETS[sheet]]).select(
        *SHEETS[sheet].columns
    )
    if key := _SHEET_KEYS.get(sheet):
        branch_rows = lookup(
            branch_rows.where(all_not_null(key)).distinct(),
            original.select(key),
            [key],
            "anti",
        )
    return original.unionByName(branch_rows)


def extend_extracts(extracts: Extracts, store: TableStore, tables: Tables) -> Extracts:
    sheets = (
        append_branch_rows(df, sheet, store, tables)
        for sheet, df in zip(SHEETS, extracts)
    )
    return Extracts(*sheets, extracts.corrections)


def get_affected_lines(
    lines: DataFrame, store: TableStore, delivery: Tables
) -> DataFrame:
    """Return the delivery's order lines, plus any ``lines`` whose orders appear in its returns."""
    affected_dfs = [append_branch_rows(lines.limit(0), "orders", store, delivery)]
    if returns := delivery.get(BRANCH_SHEETS["returns"]):
        returned_order_ids = store.load(returns).select("order_id").distinct()
        affected_dfs.append(
            sparse_lookup(lines, returned_order_ids, ["order_id"], "semi")
        )
    return union_all(affected_dfs)


def _find_new_files(
    store: TableStore, sheet: str, fingerprints: DataFrame
) -> DataFrame:
    deduplicated = fingerprints.where(F.col("file_name") == F.col("copy_of"))
    files = deduplicated.select(
        F.lit(sheet).alias("sheet"), "file_name", *delimited.FILE_FINGERPRINT_COLUMNS
    )
    if BRANCH_FILES not in store:
        return files
    return lookup(
        files,
        store.read(BRANCH_FILES),
        ["sheet", *delimited.FILE_FINGERPRINT_COLUMNS],
        "anti",
    )
