"""Entry points for the streaming jobs.

Each source table is a folder in ``data_dir`` that receives Parquet files. Each call resumes from
the checkpoint in ``out_dir``, processes new files and returns the current output table. Set
``every`` to a trigger interval, e.g. "1 minute", to keep the job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.access.audit import granted_rights
from tillhouse.access.permissions import read_policy
from tillhouse.schema import ACCESS_LOG, ORDER_CHANGES, STG_ORDERS, STG_RETURNS
from tillhouse.sources.extracts import read_lines, read_people
from tillhouse.sources.store import TableStore
from tillhouse.streaming import denials, live, loading
from tillhouse.streaming.runtime import KeyedTable, read_stream, run


def stream_load_exports(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest each CSV file under ``orders/`` exactly once and return per-file load statistics."""
    store = TableStore(spark, out_dir)
    run(spark, [loading.load_exports(f"{data_dir}/orders", store)], every)
    return store.read(loading.LOADED_FILES.name)


def stream_conform_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    lookups_dir: str | None = None,
) -> DataFrame:
    """Convert inserted order lines to fact rows, quarantining those that fail a dimension lookup.

    The first call builds the dimensions from the extracts in ``lookups_dir`` or ``data_dir``.
    """
    store = TableStore(spark, out_dir)
    extracts_dir = lookups_dir or data_dir
    people_df = read_people(spark, extracts_dir)
    loading.store_dimensions(store, read_lines(spark, extracts_dir), people_df)
    run(
        spark,
        [loading.conform_inserts(read_stream(spark, data_dir, ORDER_CHANGES), store)],
        every,
    )
    return store.read(loading.LIVE_SALES).unionByName(store.read(loading.HELD_SALES))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain daily sales totals by region and category."""
    totals_df = live.daily_sales(read_stream(spark, data_dir, STG_ORDERS))
    return _run_upsert_stream(live.DAILY_SALES, totals_df, out_dir, every)


def stream_merge_changes(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest state of each changed order line, handling out-of-order changes."""
    states_df = live.line_states(read_stream(spark, data_dir, ORDER_CHANGES))
    return _run_upsert_stream(live.LINE_STATES, states_df, out_dir, every)


def stream_return_flags(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain each order's return flag from separate streams of order lines and returns."""
    lines_df, returns_df = (
        read_stream(spark, data_dir, table) for table in (STG_ORDERS, STG_RETURNS)
    )
    return _run_upsert_stream(
        live.ORDER_FLAGS, live.order_flags(lines_df, returns_df), out_dir, every
    )


def stream_product_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Alert when a product ID maps to multiple names, or a name maps to multiple IDs."""
    conflicts_df = live.product_conflicts(read_stream(spark, data_dir, STG_ORDERS))
    return _run_upsert_stream(live.PRODUCT_CONFLICTS, conflicts_df, out_dir, every)


def stream_denied_access(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    lookups_dir: str | None = None,
) -> DataFrame:
    """Alert when a user attempts three unauthorized statements in a ten-minute window.

    Each call reloads the grants from ``lookups_dir`` or ``data_dir``.
    """
    store = TableStore(spark, out_dir)
    access_log_df = read_stream(spark, data_dir, ACCESS_LOG)
    policy = read_policy(spark, lookups_dir or data_dir)
    store.replace(denials.GRANTED_RIGHTS, granted_rights(policy))
    alerts_writer = denials.DENIAL_ALERTS.writer(
        denials.detect_denial_bursts(access_log_df, store), store
    )
    run(spark, [alerts_writer, denials.write_late_events(access_log_df, store)], every)
    return denials.DENIAL_ALERTS.read(store)


def _run_upsert_stream(
    table: KeyedTable, stream_df: DataFrame, out_dir: str, every: str | None
) -> DataFrame:
    store = TableStore(stream_df.sparkSession, out_dir)
    run(store.spark, [table.writer(stream_df, store)], every)
    return table.read(store)
