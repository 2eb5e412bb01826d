"""Load a folder of CSV exports into staging tables and report rejected lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import load_report
from tillhouse.operators.joins import union_all
from tillhouse.schema import SHEETS, STG_ORDERS
from tillhouse.sources.delimited import (
    ORIGIN_COLUMNS,
    PLAIN,
    SPREADSHEET,
    Dialect,
    load_sheets,
    read_delivery_times,
    read_sheet,
    find_duplicate_files,
)
from tillhouse.sources.store import TableStore, quarantine_of

LOOKUP_SHEETS = ("returns", "people", "labels")


def csv_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dialect: Dialect = PLAIN,
) -> DataFrame:
    """Load all four CSV export types and count the accepted and rejected lines of each."""
    store = _load_sheets(spark, data_dir, out_dir, list(SHEETS), dialect)
    return load_report(store, [table.name for table in SHEETS.values()])


def load_orders_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order files into the typed staging table, treating every comma as a separator."""
    return _load_sheets(spark, data_dir, out_dir, ["orders"]).read(STG_ORDERS.name)


def load_quoted_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order files with spreadsheet quoting, preserving embedded commas and quotes."""
    return _load_sheets(spark, data_dir, out_dir, ["orders"], SPREADSHEET).read(
        STG_ORDERS.name
    )


def load_lookup_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the returns, manager and label files into their three staging tables."""
    store = _load_sheets(spark, data_dir, out_dir, LOOKUP_SHEETS)
    dfs = (
        _add_sheet_column(store.read(SHEETS[sheet].name), sheet)
        for sheet in LOOKUP_SHEETS
    )
    return union_all(dfs, fill_missing=True)


def load_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dialect: Dialect = PLAIN,
) -> DataFrame:
    """List every rejected line with its file, line number and rejection reason."""
    store = _load_sheets(spark, data_dir, out_dir, list(SHEETS), dialect)
    return union_all(
        _add_sheet_column(store.read(quarantine_of(table.name)), sheet)
        for sheet, table in SHEETS.items()
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, which would load duplicate rows."""
    deliveries_df = read_delivery_times(spark, data_dir)
    duplicates = {
        name: find_duplicate_files(read_sheet(spark, data_dir, name), deliveries_df)
        for name in SHEETS
    }
    return union_all(
        df.withColumn("sheet", F.lit(name)) for name, df in duplicates.items()
    )


def _load_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    sheets: Sequence[str],
    dialect: Dialect = PLAIN,
) -> TableStore:
    store = TableStore(spark, out_dir)
    load_sheets(store, data_dir, sheets, dialect)
    return store


def _add_sheet_column(df: DataFrame, sheet: str) -> DataFrame:
    return df.select(
        *ORIGIN_COLUMNS, F.lit(sheet).alias("sheet"), *df.drop(*ORIGIN_COLUMNS).columns
    )
