"""Inserts, updates and schema changes, as transformations that return the updated table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.predicates import ascending
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import with_sequence
from tillhouse.schema import Field, Table
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the schema of ``table``. Missing columns are null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: Field) -> Column | str:
        if source_types.get(field.name) == field.type and not field.required:
            return field.name
        value = F.col(field.name) if field.name in source_types else F.lit(None)
        return _as_field(value, field).alias(field.name)

    return df.select(*map(conform_column, table.fields))


def add_column(df: DataFrame, field: Field) -> DataFrame:
    """Add ``field`` as a typed null column if it doesn't already exist."""
    if field.name in df.columns:
        return df
    return df.withColumn(field.name, F.lit(None).cast(field.type))


def alter_column(df: DataFrame, field: Field) -> DataFrame:
    """Cast a column to the type of ``field``. A null in a required field fails the job."""
    return df.withColumn(field.name, _as_field(F.col(field.name), field))


def update_where(
    df: DataFrame, where: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching ``where``, evaluating all assignments against the original row."""
    return df.withColumns(
        {
            name: F.when(where, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    join_keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Update matching target rows with the non-key columns of ``source_df``, including nulls.

    Rows that are unmatched or don't satisfy ``where`` are unchanged. ``source_df`` must have one
    row per key (see ``keep_first``) to prevent join fan-out.
    """
    source_aliases = {
        name: f"_new_{name}" for name in source_df.columns if name not in join_keys
    }
    joined_df = lookup(
        target_df,
        source_df.withColumnsRenamed(source_aliases).withColumn("_hit", F.lit(True)),
        join_keys,
    )
    should_update = F.col("_hit") if where is None else F.col("_hit") & where
    assignments = {name: F.col(alias) for name, alias in source_aliases.items()}
    return update_where(joined_df, should_update, assignments).select(
        *target_df.columns
    )


def next_key(df: DataFrame, table: Table) -> int:
    """Return the maximum sequence key in ``df`` plus 1, or ``table.first_key`` if it has none."""
    max_key = df.agg(F.max(table.primary_key)).first()[0]
    return table.first_key if max_key is None else max_key + 1


def insert_into(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Append ``df`` to a stored table, creating it if needed, and return the updated table.

    If ``df`` lacks the table's sequence key, new keys continue from the maximum stored key. Other
    missing columns are set to null.
    """
    with staging_area(store.spark):
        if table.first_key is not None and table.primary_key not in df.columns:
            table_exists = table.name in store
            start_key = (
                next_key(store.read(table.name), table)
                if table_exists
                else table.first_key
            )
            df = with_sequence(df, table.primary_key, start_key, ascending(df.columns))
        return store.append(table.name, conform(df, table))


def _as_field(value: Column, field: Field) -> Column:
    cast_value = value.cast(field.type)
    if not field.required:
        return cast_value
    return F.coalesce(
        cast_value, F.raise_error(f"{field.name} is mandatory but has a null")
    )
