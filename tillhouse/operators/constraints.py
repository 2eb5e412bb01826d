"""Primary key, foreign key and length constraint checks, since Parquet doesn't enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identifiers import guid_to_binary
from tillhouse.functions.text import concat_matching_labels
from tillhouse.operators.joins import lookup, union_all
from tillhouse.schema import Field, Table
from tillhouse.sources.staging import stage
from tillhouse.sources.store import StoredTable, TableStore, quarantine_of

# Violations are formatted as "kind:column" and comma-separated when a row has several.
NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
TOO_LONG = "too_long"
ORPHAN = "orphan"


class ConstraintError(ValueError):
    """Raised when a table violates a required constraint and cannot be published."""


def key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate primary key values with their ``row_count``."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("row_count"))
    return key_counts.where(F.isnull(key) | (F.col("row_count") > 1)).select(
        F.col(key).cast("string").alias("key_value"),
        F.when(F.isnull(key), "null").otherwise("repeated").alias("problem"),
        "row_count",
    )


def primary_key_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return ``key_violations`` for ``table``, with a fast path for valid generated keys."""
    violations = key_violations(rows, table.primary_key)
    is_valid_key = (
        _has_distinct_hashes if table.first_key is None else _is_valid_sequence_key
    )
    if table.generated_key and is_valid_key(rows, table.primary_key):
        return violations.where(F.lit(False))
    return violations


def require_primary_key(rows: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` if the primary key has null or duplicate values."""
    if violation_count := primary_key_violations(rows, table).count():
        raise ConstraintError(
            f"{table.name} has {violation_count} null or repeated primary keys"
        )


def _is_valid_sequence_key(rows: DataFrame, key: str) -> bool:
    """Check that sequence keys are unique and non-null using a bitmap of 64-bit words.

    The check is exact and shuffles one bit per row.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key, F.lit(64))
    )
    distinct_count = F.coalesce(F.bit_count(F.bit_or(bit_mask)), F.lit(0))
    bitmap = rows.groupBy(F.shiftright(key, 6)).agg(
        (F.count("*") > distinct_count).alias("broken")
    )
    return bitmap.where("broken").count() == 0


def _has_distinct_hashes(rows: DataFrame, key: str) -> bool:
    """Return True if all keys are non-null and have distinct hashes.

    Nulls are counted twice so that a single null fails the check.
    """
    weight = F.when(F.isnull(key), 2).otherwise(1)
    hashes = rows.groupBy(F.xxhash64(key)).agg((F.sum(weight) > 1).alias("broken"))
    return hashes.where("broken").count() == 0


def compact_key(table: Table) -> Column:
    """Return the primary key column, encoding GUIDs as binary to reduce shuffle size."""
    is_guid = table.generated_key and table.first_key is None
    return guid_to_binary(table.primary_key) if is_guid else F.col(table.primary_key)


def key_usage(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each foreign key value with its ``row_count`` and an ``is_orphan`` flag.

    Null keys are not orphans. Rows are aggregated before the join to avoid skew from hot keys.
    """
    key_counts = child_df.groupBy(key).agg(F.count("*").alias("row_count"))
    parent_keys = parent_df.select(key).distinct().withColumn("known", F.lit(True))
    return key_counts.join(parent_keys, key, "left").select(
        key, "row_count", (F.isnotnull(key) & F.isnull("known")).alias("is_orphan")
    )


def foreign_key_summary(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row counting null-key, checked and orphan rows, and distinct orphan keys."""

    def sum_row_counts(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))

    return key_usage(child_df, parent_df, key).agg(
        sum_row_counts(F.isnull(key)).alias("null_rows"),
        sum_row_counts(F.isnotnull(key)).alias("checked_rows"),
        sum_row_counts(F.col("is_orphan")).alias("orphan_rows"),
        F.count_if("is_orphan").alias("orphan_keys"),
    )


def domain_report(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count over-length and null values for each text field in a single pass."""

    def build_field_metrics(field: Field) -> Column:
        too_long_count = F.count_if(F.length(field.name) > field.max_length)
        null_count = F.count_if(F.isnull(field.name))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.max_length).alias("max_length"),
            too_long_count.alias("too_long_rows"),
            null_count.alias("null_rows"),
            F.max(F.length(field.name)).alias("longest"),
            (
                (too_long_count + null_count if field.required else too_long_count) == 0
            ).alias("passed"),
        )

    return rows.agg(F.array(*map(build_field_metrics, fields)).alias("report")).select(
        F.inline("report")
    )


def parent_flag_name(parent: Table) -> str:
    """Return the name of the column that flags rows whose foreign key exists in ``parent``."""
    return f"found_in_{parent.name}"


def with_parent_flags(
    rows: DataFrame, table: Table, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``parent_flag_name`` column for each foreign key.

    Each DataFrame in ``parent_dfs`` must have one row per key. Existing flag columns, such as
    those added by the lookup that resolved the foreign key, are reused to avoid another join.
    """
    for parent in table.parents:
        if parent_flag_name(parent) not in rows.columns:
            parent_keys = parent_dfs[parent.name].select(parent.primary_key)
            rows = lookup(
                rows,
                parent_keys.withColumn(parent_flag_name(parent), F.lit(True)),
                parent_keys.columns,
            )
    return rows


def with_parent_flag_from_orphans(
    rows: DataFrame, parent: Table, parent_df: DataFrame, child_keys: DataFrame
) -> DataFrame:
    """Add one ``parent_flag_name`` column by joining to the typically small set of orphan keys.

    ``parent_df`` holds the parent's rows, and ``child_keys`` must include every foreign key value
    in ``rows``. Only keys are shuffled, unless there are too many orphans to broadcast.
    """
    key = parent.primary_key
    join_key = compact_key(parent)
    all_keys = union_all(
        df.where(F.isnotnull(key)).select(
            join_key.alias("_key"), F.lit(is_child).alias("_orphan")
        )
        for df, is_child in ((child_keys, True), (parent_df, False))
    )
    orphan_keys = (
        all_keys.groupBy("_key")
        .agg(F.bool_and("_orphan").alias("_orphan"))
        .where("_orphan")
    )
    joined_df = lookup(rows.withColumn("_key", join_key), stage(orphan_keys), ["_key"])
    has_parent = F.when(F.isnotnull(key) & F.isnull("_orphan"), True)
    return joined_df.withColumn(parent_flag_name(parent), has_parent).drop(
        "_key", "_orphan"
    )


def row_violations(table: Table) -> dict[str, Column]:
    """Map row-level violation labels to conditions on the output of ``with_parent_flags``."""
    violations = {f"{NULL_KEY}:{table.primary_key}": F.isnull(table.primary_key)}
    for field in table.fields:
        if field.max_length:
            violations[f"{TOO_LONG}:{field.name}"] = (
                F.length(field.name) > field.max_length
            )
    for parent in table.parents:
        key = parent.primary_key
        has_parent = F.col(parent_flag_name(parent)).eqNullSafe(True)
        violations[f"{ORPHAN}:{key}"] = F.isnotnull(key) & ~has_parent
    return violations


def flag_violations(
    rows: DataFrame, table: Table, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the table's columns plus a ``reason`` listing each row's violations (null if valid).

    Duplicate generated keys indicate a bug in the job rather than bad data, so they are checked
    by ``require_primary_key`` instead.
    """
    key = table.primary_key
    violations = row_violations(table)
    flagged_df = with_parent_flags(rows, table, parent_dfs)
    if not table.generated_key:
        duplicate_keys = (
            rows.groupBy(key)
            .agg(F.count("*").alias("_copies"))
            .where(F.col("_copies") > 1)
        )
        flagged_df = lookup(flagged_df, duplicate_keys, [key])
        violations = {f"{REPEATED_KEY}:{key}": F.isnotnull("_copies"), **violations}
    partition_cols = [name for name in table.partition_columns if name in rows.columns]
    return flagged_df.select(
        *table.columns,
        *partition_cols,
        concat_matching_labels(violations).alias("reason"),
    )


def write_with_quarantine(
    store: TableStore,
    table_name: str,
    flagged_df: DataFrame,
    partition_by: Sequence[str] = (),
    reason: str = "reason",
) -> dict[str, StoredTable]:
    """Write rows with a null ``reason`` to ``table_name`` and the rest to its quarantine table."""
    quarantine_name = quarantine_of(table_name)
    columns = [
        column for column in flagged_df.columns if column not in (reason, *partition_by)
    ]
    return store.write_split(
        flagged_df,
        F.when(F.isnull(reason), table_name).otherwise(quarantine_name),
        {table_name: columns, quarantine_name: [*columns, reason]},
        partition_by,
    )


def read_with_quarantine(
    store: TableStore, table_name: str, partition_fields: Sequence[Field] = ()
) -> DataFrame:
    """Read the union of a table and its quarantine. Only quarantined rows have a ``reason``."""
    dfs = [
        store.read(table_name, partition_fields),
        store.read(quarantine_of(table_name), partition_fields),
    ]
    return union_all(dfs, fill_missing=True)


def load_report(store: TableStore, table_names: Sequence[str]) -> DataFrame:
    """Count the built, quarantined and published rows of each table from its stored files."""
    return count_per_table(
        {name: read_with_quarantine(store, name) for name in table_names},
        {
            "built_rows": F.lit(True),
            "quarantined_rows": F.isnotnull("reason"),
            "published_rows": F.isnull("reason"),
        },
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_column: str,
    right_column: str,
) -> DataFrame:
    """Inner-join two tables and compare ``left_column`` with ``right_column``.

    ``checking`` is YES if the values are equal, and NO if they differ or either is null.
    """
    values_match = F.col(left_column) == F.col(right_column)
    joined_df = lookup(left, right, join_keys, "inner")
    return joined_df.withColumn("checking", F.when(values_match, "YES").otherwise("NO"))


def count_per_table(
    tables: Mapping[str, DataFrame], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition per ``table_name``, including empty tables."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return union_all(
        df.agg(F.lit(name).alias("table_name"), *counts) for name, df in tables.items()
    )
