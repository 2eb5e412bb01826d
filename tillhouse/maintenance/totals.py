"""Monthly totals per region, partitioned by month so late changes rewrite only affected months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.maintenance.changes import (
    get_upserted_lines,
    apply_changes,
    get_latest_changes,
    get_changed_line_versions,
)
from tillhouse.maintenance.ranges import (
    log_changes,
    get_range_names,
    stage_unapplied_changes,
)
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import StoredTable, TableStore

MONTHLY_TOTALS = "monthly_totals"
MONTHLY_TOTALS_CHANGES = "monthly_totals_changes"

_UNDATED_PARTITION = "undated"


def month_partition_name(date_col: Column | str) -> Column:
    """Return the month partition name for a date."""
    return F.coalesce(
        F.trunc(date_col, "month").cast("string"), F.lit(_UNDATED_PARTITION)
    )


def store_monthly_totals(store: TableStore, lines: DataFrame) -> None:
    store.commit({MONTHLY_TOTALS: _write_totals(store, lines)})


def refresh_affected_months(
    store: TableStore, lines: DataFrame, changes: DataFrame
) -> list[str]:
    """Recompute the months where ``changes`` add or remove lines and return their partition names.

    The new totals include changes from all earlier batches, which are logged alongside the totals.
    Other partitions are not rewritten. A month with no remaining lines is dropped.
    """
    line_versions = lines
    if MONTHLY_TOTALS_CHANGES in store:
        line_versions = lines.unionByName(
            get_upserted_lines(store.read(MONTHLY_TOTALS_CHANGES))
        )
    months = get_changed_line_versions(
        line_versions, get_latest_changes(changes)
    ).select(month_partition_name("order_date"))
    affected_months = sorted(row[0] for row in months.distinct().collect())

    with staging_area(store.spark):
        unapplied = stage_unapplied_changes(store, MONTHLY_TOTALS_CHANGES, changes)
        change_log = log_changes(
            store, MONTHLY_TOTALS_CHANGES, unapplied, get_range_names(unapplied)
        )
    current_lines = apply_changes(lines, store.load(change_log)).where(
        in_months("order_date", affected_months)
    )
    totals = (
        store.tables[MONTHLY_TOTALS]
        .without(affected_months)
        .plus(_write_totals(store, current_lines))
    )
    store.commit({MONTHLY_TOTALS: totals, MONTHLY_TOTALS_CHANGES: change_log})
    return affected_months


def in_months(column: str, months: Sequence[str]) -> Column:
    """Build a filter for dates in ``months``, using ranges to allow Parquet predicate pushdown."""
    if not months:
        return F.lit(False)
    if midpoint := len(months) // 2:
        return in_months(column, months[:midpoint]) | in_months(
            column, months[midpoint:]
        )
    if months[0] == _UNDATED_PARTITION:
        return F.isnull(column)
    first_day = F.lit(months[0]).cast("date")
    return F.col(column).between(first_day, F.last_day(first_day))


def _write_totals(store: TableStore, lines: DataFrame) -> StoredTable:
    totals = (
        select_from_distinct_rows(lines, "order_date", "region", "sales", "profit")
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "region")
        .agg(F.count("*").alias("line_count"), *sum_columns("sales", "profit"))
    )
    return store.write_parts(
        MONTHLY_TOTALS, totals, month_partition_name("order_month")
    )
