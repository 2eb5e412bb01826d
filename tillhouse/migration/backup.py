"""Back up tables with a manifest and verify backup integrity by restoring them."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.identifiers import fingerprint
from tillhouse.sources.store import StoredTable, TableStore


class BackupError(RuntimeError):
    """Raised when a backup is missing or a restored table does not match the manifest."""


def compute_table_metadata(df: DataFrame) -> dict[str, Any]:
    """Return a table's schema, row count and checksum.

    The checksum sums the row hashes, so it is independent of row order but sensitive to duplicates.
    """
    hash_sums = [
        F.sum(hash_col.cast("decimal(20,0)"))
        for hash_col in fingerprint(df.columns).values()
    ]
    row_count, *totals = df.agg(F.count("*"), *hash_sums).first()
    checksum = "".join(f"{int(total or 0) % 2**64:016x}" for total in totals)
    return {"schema": df.schema.simpleString(), "rows": row_count, "checksum": checksum}


def back_up(tables: Mapping[str, DataFrame], backup: TableStore) -> None:
    """Copy the tables into ``backup`` and record the source tables' metadata in its manifest."""

    def back_up_table(name: str) -> tuple[StoredTable, dict[str, Any]]:
        return backup.write(name, tables[name]), compute_table_metadata(tables[name])

    copies, metadata = zip(
        *run_concurrently(
            backup.spark, [partial(back_up_table, name) for name in tables]
        )
    )
    backup.commit(dict(zip(tables, copies)), contents=dict(zip(tables, metadata)))


def restore(backup: TableStore, target: TableStore) -> None:
    """Atomically restore all tables to ``target``, or raise ``BackupError`` and commit nothing."""
    if "contents" not in backup.notes:
        raise BackupError(f"{backup.root.path} holds no backup")
    expected = backup.notes["contents"]

    def restore_table(name: str) -> StoredTable:
        written = target.write(name, backup.read(name))
        actual = compute_table_metadata(target.load(written))
        if actual != expected[name]:
            raise BackupError(
                f"{name} restores as {actual}, but was saved as {expected[name]}"
            )
        return written

    copies = run_concurrently(
        target.spark, [partial(restore_table, name) for name in expected]
    )
    target.commit(dict(zip(expected, copies)))


def compare_tables(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Compare two tables exactly, in a single shuffle, and return one row of summary counts."""
    combined = source.withColumn("_restored", F.lit(False)).unionByName(
        restored.withColumn("_restored", F.lit(True))
    )
    row_counts = combined.groupBy(*source.columns).agg(
        F.count_if(~F.col("_restored")).alias("_before"),
        F.count_if("_restored").alias("_after"),
    )
    source_count = F.col("_before")
    restored_count = F.col("_after")
    null_count = reduce(
        operator.add, (F.isnull(name).cast("int") for name in source.columns)
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return row_counts.agg(
        sum_or_zero(source_count).alias("source_rows"),
        sum_or_zero(restored_count).alias("restored_rows"),
        F.count_if(restored_count > 0).alias("restored_distinct_rows"),
        sum_or_zero(restored_count * null_count).alias("restored_null_cells"),
        sum_or_zero(F.abs(restored_count - source_count)).alias("differing_rows"),
    )
