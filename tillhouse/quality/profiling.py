"""Profile the extracts and report violations of the warehouse schema's assumptions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.predicates import all_not_null
from tillhouse.functions.text import split_name
from tillhouse.operators.constraints import domain_report
from tillhouse.operators.joins import union_all
from tillhouse.schema import (
    DIM_CUSTOMERS,
    PRODUCT_ID,
    STG_CUSTOMER_LABELS,
    STG_ORDERS,
    STG_PEOPLE,
    STG_RETURNS,
)

# Functional dependencies assumed by the normalised schema, as (determinant, dependent) pairs.
DEPENDENCIES = (
    ("customer_id", "customer_name"),
    ("customer_id", "segment"),
    ("product_id", "product_name"),
    ("product_name", "product_id"),
    ("subcategory", "category"),
    ("postal_code", "city"),
    ("state", "region"),
    ("order_id", "customer_id"),
)

# String columns loaded from order lines, with their warehouse constraints.
WAREHOUSE_DOMAINS = (
    replace(PRODUCT_ID, required=True),
    replace(STG_ORDERS.field("customer_id"), required=True),
    *map(DIM_CUSTOMERS.field, ("first_name", "last_name")),
    *map(
        STG_ORDERS.field,
        ("product_name", "category", "subcategory", "ship_mode", "segment"),
    ),
    *map(STG_ORDERS.field, ("country", "city", "state", "region")),
)


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency, min and max.

    Columns of the same type are profiled together, so each is scanned once and keeps its native
    sort order.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    return union_all(
        _profile_same_type_columns(df, columns) for columns in columns_by_type.values()
    )


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name"), F.lit(0).alias("count")
    )
    non_null_count = F.when(all_not_null("value"), F.col("count")).otherwise(0)
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - non_null_count).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.max(non_null_count).alias("top_rows"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        )
    )


def find_dependency_violations(
    df: DataFrame, dependencies: Sequence[tuple[str, str]] = DEPENDENCIES
) -> DataFrame:
    """Find determinant values that map to more than one dependent value."""
    observations = [
        F.struct(
            F.lit(rule_index).alias("rule"),
            F.col(determinant).cast("string").alias("determinant_value"),
            F.col(dependent).cast("string").alias("dependent_value"),
        )
        for rule_index, (determinant, dependent) in enumerate(dependencies)
    ]
    determinants, dependents = (F.lit(list(columns)) for columns in zip(*dependencies))
    return (
        df.select(F.inline(F.array(*observations)))
        .where(all_not_null("determinant_value"))
        .groupBy("rule", "determinant_value", "dependent_value")
        .count()
        .groupBy("rule", "determinant_value")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("minority_rows"),
        )
        .where(F.col("value_count") > 1)
        .select(
            F.get(determinants, "rule").alias("determinant"),
            F.get(dependents, "rule").alias("dependent"),
            "determinant_value",
            "value_count",
            "row_count",
            "minority_rows",
        )
    )


def column_domains(lines: DataFrame) -> DataFrame:
    """Count values per string column that are missing or exceed the warehouse length limit."""
    return domain_report(
        lines.withColumns(split_name("customer_name")), WAREHOUSE_DOMAINS
    )


def lookup_key_problems(
    lines: DataFrame, returns: DataFrame, people: DataFrame, labels: DataFrame
) -> DataFrame:
    """Find keys in the three lookup tables that are unused, duplicated, or required but missing."""
    lookup_tables = {
        STG_RETURNS.name: (returns, "order_id"),
        STG_PEOPLE.name: (people, "region"),
        STG_CUSTOMER_LABELS.name: (labels, "customer_id"),
    }
    join_keys = [F.col(key).alias(name) for name, (_, key) in lookup_tables.items()]
    referenced_keys = lines.unpivot([], join_keys, "lookup_table", "key_value")
    lookup_keys = union_all(
        df.select(F.lit(name).alias("lookup_table"), F.col(key).alias("key_value"))
        for name, (df, key) in lookup_tables.items()
    )
    counts = (
        referenced_keys.withColumn("offered", F.lit(False))
        .unionByName(lookup_keys.withColumn("offered", F.lit(True)))
        .where(all_not_null("key_value"))
        .groupBy("lookup_table", "key_value")
        .agg(
            F.count_if(~F.col("offered")).alias("order_rows"),
            F.count_if("offered").alias("lookup_rows"),
        )
    )
    # Most orders are never returned, so a missing key in the returns table is expected.
    requires_match = F.col("lookup_table") != STG_RETURNS.name
    problem = (
        F.when(F.col("order_rows") == 0, "unused")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when((F.col("lookup_rows") == 0) & requires_match, "missing")
    )
    return counts.select(
        "lookup_table",
        "key_value",
        problem.alias("problem"),
        "order_rows",
        "lookup_rows",
    ).where(all_not_null("problem"))
