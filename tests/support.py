"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list, with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()), key=lambda v: (v is None, v)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB, with a tolerance only for floats."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null() == expected[name].is_null()
        actual_values, expected_values = (
            table[name].drop_null().to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9)


def assert_job_matches_sql(spark, job, sql_module, data_dir: str, *job_args) -> None:
    """Assert that a job's output matches the query in ``sql_module`` with its uppercased name."""
    sql = getattr(sql_module, job.__name__.upper())
    assert_matches_sql(job(spark, data_dir, *job_args), sql, data_dir)


def assert_consecutive_from(df: DataFrame, column: str, start: int) -> None:
    values = collect_column(df, column)
    assert values == list(range(start, start + len(values)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
