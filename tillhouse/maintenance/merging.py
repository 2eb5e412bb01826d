"""Merge change batches into the stored order lines using the table's current schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.maintenance import evolution
from tillhouse.maintenance.changes import get_upserted_lines, get_unchanged_lines
from tillhouse.maintenance.ranges import (
    log_changes,
    get_range_names,
    read_ranges,
    replace_ranges,
    stage_unapplied_changes,
)
from tillhouse.operators.sieve import split_candidate_matches
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore, quarantine_of


def merge_changes(
    store: TableStore,
    name: str,
    changes: DataFrame,
    fills: Mapping[str, evolution.Fill],
) -> None:
    """Merge unapplied ``changes`` into a table and update its change log in the same commit.

    Incoming lines are first converted to the table's current schema. ``fills`` maps each optional
    column to its fill function, which is called only if the table has that column.
    """
    change_log = f"{name}_changes"
    quarantine = quarantine_of(name)
    with staging_area(store.spark):
        unapplied = stage_unapplied_changes(store, change_log, changes)
        if not (ranges := get_range_names(unapplied)):
            return

        def merge_lines(target: DataFrame, source: DataFrame) -> DataFrame:
            return get_unchanged_lines(target, unapplied).unionByName(
                source.select(*target.columns)
            )

        existing, upserts = read_ranges(store, name, ranges), get_upserted_lines(
            unapplied
        )
        writes = {
            change_log: partial(log_changes, store, change_log, unapplied, ranges)
        }
        for column, fill in fills.items():
            if column in existing.columns:
                upserts = fill(upserts)
        if evolution.is_migrated(existing):
            upserts, rejected = evolution.convert_to_new_schema(upserts)
            rejected = merge_lines(store.read(quarantine), rejected)
            writes[quarantine] = partial(store.write, quarantine, rejected)
        candidates, unmatched = split_candidate_matches(existing, unapplied, ["row_id"])
        writes[name] = partial(
            replace_ranges,
            store,
            name,
            ranges,
            merge_lines(candidates, upserts),
            unmatched,
        )
        store.commit(dict(zip(writes, run_concurrently(store.spark, writes.values()))))
