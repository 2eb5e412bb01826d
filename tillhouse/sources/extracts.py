"""Read the input tables using their declared schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import (
    NAME_CORRECTIONS,
    ORDER_CHANGES,
    STG_CUSTOMER_LABELS,
    STG_ORDERS,
    STG_PEOPLE,
    STG_RETURNS,
    Table,
)
from tillhouse.sources.filesystem import StoragePath
from tillhouse.sources.store import TableStore


class Extracts(NamedTuple):
    """The five input DataFrames used to build the warehouse."""

    lines: DataFrame
    returns: DataFrame
    people: DataFrame
    labels: DataFrame
    corrections: DataFrame


EXTRACT_TABLES = (
    STG_ORDERS,
    STG_RETURNS,
    STG_PEOPLE,
    STG_CUSTOMER_LABELS,
    NAME_CORRECTIONS,
)


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table from Parquet, or from a job's output ``TableStore`` in ``data_dir``."""
    path = get_table_path(data_dir, table)
    if StoragePath(spark, path).exists():
        return spark.read.schema(table.schema).parquet(path)
    return TableStore(spark, data_dir).read(table.name).select(*table.columns)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged order lines, the main input of most jobs."""
    return read_table(spark, data_dir, STG_ORDERS)


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STG_RETURNS)


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STG_PEOPLE)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STG_CUSTOMER_LABELS)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NAME_CORRECTIONS)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC feed of order line inserts, updates and deletes."""
    return read_table(spark, data_dir, ORDER_CHANGES)


def read_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(*(read_table(spark, data_dir, table) for table in EXTRACT_TABLES))


def compute_extracts_signature(spark: SparkSession, data_dir: str) -> str:
    """Return a signature that changes when an extract file is added, removed or replaced.

    The signature uses only metadata; no data files are opened.
    """
    paths = {table.name: get_table_path(data_dir, table) for table in EXTRACT_TABLES}
    existing_paths = [
        path for path in paths.values() if StoragePath(spark, path).exists()
    ]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    checksum = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    tables = TableStore(spark, data_dir).tables
    parts = [
        part for name in paths if name in tables for part in tables[name].parts.values()
    ]
    return " ".join([str(checksum), *parts])
