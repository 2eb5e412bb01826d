"""Partition tables by ``row_id`` range so that changes rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.maintenance.changes import get_latest_changes, filter_newer_changes
from tillhouse.operators.sieve import distinct_rows, split_candidate_duplicates
from tillhouse.sources.staging import stage
from tillhouse.sources.store import StoredTable, TableStore

# Assign ranges to partitions round-robin to cap the partition count for any id distribution.
RANGE_BITS, PARTS = 20, 4096
_PREFIX, _FEW_RANGES = "ids-", 8


def get_range_names(rows: DataFrame) -> set[str]:
    """Return the names of the range partitions that ``rows`` belong to."""
    return {row[0] for row in rows.select(_part()).distinct().collect()}


def repartition_by_id_range(rows: DataFrame) -> DataFrame:
    """Rebalance rows by id range, letting Spark choose the task count from the data size."""
    return rows.withColumn("_part", _part()).hint("rebalance", "_part").drop("_part")


def write_ranges(
    store: TableStore,
    name: str,
    rows: DataFrame,
    ranges: Collection[str] | None = None,
    settled: DataFrame | None = None,
) -> StoredTable:
    """Write ``rows`` partitioned by id range, without committing.

    Rows are repartitioned first unless ``ranges`` is given and small; otherwise every task would
    write a file to every partition. ``settled`` holds additional rows that are already clustered
    by range and are written without a shuffle.
    """
    if ranges is None or len(ranges) > _FEW_RANGES:
        rows = repartition_by_id_range(rows)
    return store.write_parts(
        name, rows if settled is None else rows.unionByName(settled), _part()
    )


def write_distinct(store: TableStore, name: str, rows: DataFrame) -> StoredTable:
    """Deduplicate an input table and write it with ``write_ranges``.

    If each input file spans few ranges, only candidate duplicates are shuffled.
    """
    task_ranges = rows.select(
        F.spark_partition_id().alias("task"), _part().alias("part")
    ).distinct()
    num_files, num_tasks, num_partitions = task_ranges.agg(
        F.count("*"), *map(F.count_distinct, task_ranges.columns)
    ).first()
    if num_files > num_tasks * _FEW_RANGES + num_partitions:
        return write_ranges(store, name, distinct_rows(rows))
    candidate_duplicates, unique_rows = split_candidate_duplicates(rows, rows.columns)
    return write_ranges(
        store, name, candidate_duplicates.distinct(), settled=unique_rows
    )


def rewrite_ranges(store: TableStore, name: str, rows: DataFrame) -> StoredTable:
    """Write a new table version, skipping the shuffle if it is already partitioned by id range.

    ``rows`` must still have the partitioning they were read with.
    """
    if all(partition.startswith(_PREFIX) for partition in store.tables[name].parts):
        return store.write_parts(name, rows, _part())
    return write_ranges(store, name, rows)


def read_ranges(store: TableStore, name: str, ranges: Collection[str]) -> DataFrame:
    """Read the partitions that may contain rows in ``ranges``, pruning the rest."""
    return store.load(
        store.tables[name].without(_get_parts_outside_ranges(store, name, ranges).parts)
    )


def replace_ranges(
    store: TableStore,
    name: str,
    ranges: Collection[str],
    rows: DataFrame,
    settled: DataFrame | None = None,
) -> StoredTable:
    """Replace the partitions that ``read_ranges`` selects with ``rows``, without committing."""
    return _get_parts_outside_ranges(store, name, ranges).plus(
        write_ranges(store, name, rows, ranges, settled)
    )


def stage_unapplied_changes(
    store: TableStore, log: str, changes: DataFrame
) -> DataFrame:
    """Stage the latest change per line, excluding those already applied or superseded.

    The ``log`` table holds the latest applied change for every line, including deletes, so
    batches can safely overlap, be replayed or arrive out of order.
    """
    latest = stage(get_latest_changes(changes))
    if log not in store:
        return latest
    return stage(
        filter_newer_changes(
            latest, read_ranges(store, log, get_range_names(latest)), "row_id"
        )
    )


def log_changes(
    store: TableStore, log: str, news: DataFrame, ranges: set[str]
) -> StoredTable:
    """Upsert changes into the given ``ranges`` of the ``log`` table, without committing.

    ``news`` is the output of ``stage_unapplied_changes``.
    """
    if log not in store:
        return write_ranges(store, log, news, ranges)
    merged = get_latest_changes(read_ranges(store, log, ranges).unionByName(news))
    return replace_ranges(store, log, ranges, merged)


def _part() -> Column:
    partition_id = F.pmod(F.shiftright("row_id", RANGE_BITS), F.lit(PARTS)).cast(
        "string"
    )
    return F.concat(F.lit(_PREFIX), F.coalesce(partition_id, F.lit("none")))


def _get_parts_outside_ranges(
    store: TableStore, name: str, ranges: Collection[str]
) -> StoredTable:
    """Return the range partitions outside ``ranges``.

    Non-range partitions written by other jobs may contain any id, so they are never included.
    """
    table = store.tables[name]
    return table.without(
        p for p in table.parts if p in ranges or not p.startswith(_PREFIX)
    )
