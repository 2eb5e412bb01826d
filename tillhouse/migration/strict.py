"""All-or-nothing migration: nothing is published if any row violates a constraint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.migration.standard import publish_warehouse
from tillhouse.operators import constraints
from tillhouse.operators.joins import union_all
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.schema import WAREHOUSE, Table
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import StoredTable, TableStore, quarantine_of

VIOLATIONS_FOLDER = "violations"


class MigrationRefused(constraints.ConstraintError):
    """Validation failed and nothing was published. ``report`` holds violation counts per table."""

    def __init__(self, report: DataFrame, violations_dir: str):
        super().__init__(
            f"the extracts break the warehouse's constraints; see {violations_dir}"
        )
        self.report = report


def migrate_all_or_nothing(extracts: Extracts, store: TableStore) -> DataFrame:
    """Publish all six tables and return the report, or raise ``MigrationRefused``.

    In both cases, the report is written to a store in the ``violations`` subfolder, along with
    each table's invalid rows and their violation reasons, saved under that table's name.
    """
    spark = store.spark
    findings = TableStore(spark, (store.root / VIOLATIONS_FOLDER).path)
    with staging_area(spark):
        built = build_warehouse(extracts)
        checks = [
            partial(_write_violations, findings, built, table) for table in WAREHOUSE
        ]
        stored_violations = dict(zip(built, run_concurrently(spark, checks)))
        violations = {
            name: findings.load(table) for name, table in stored_violations.items()
        }
        is_valid = union_all(
            df.select("reason") for df in violations.values()
        ).isEmpty()

        if is_valid:
            tables = store.write_all(built)
            empty_quarantines = {
                quarantine_of(name): StoredTable(stored_violations[name].schema, {})
                for name in built
            }
            publish_warehouse(store, {**tables, **empty_quarantines})
        counts = _count_violations(built, violations).withColumn(
            "published", F.lit(is_valid)
        )
        findings.commit(
            {**stored_violations, "report": findings.write("report", counts)}
        )

    if not is_valid:
        raise MigrationRefused(findings.read("report"), findings.root.path)
    return findings.read("report")


def _write_violations(
    findings: TableStore, built: dict[str, DataFrame], table: Table
) -> StoredTable:
    def get_parent_keys(parent: Table) -> DataFrame:
        keys = built[parent.name].select(parent.primary_key)
        return keys if parent.generated_key else keys.distinct()

    df = built[table.name]
    if table.generated_key:
        constraints.require_primary_key(df, table)
    flagged_df = constraints.flag_violations(
        df, table, {p.name: get_parent_keys(p) for p in table.parents}
    )
    return findings.write(table.name, flagged_df.where(F.isnotnull("reason")))


def _count_violations(
    built: dict[str, DataFrame], violations: dict[str, DataFrame]
) -> DataFrame:
    """Count built rows (null ``reason``) and violations (non-null) per table from their union."""
    reason = F.col("reason")
    has_invalid_key = reason.contains(constraints.NULL_KEY) | reason.contains(
        constraints.REPEATED_KEY
    )
    return constraints.count_per_table(
        {
            name: union_all([built[name], violations[name]], fill_missing=True)
            for name in built
        },
        {
            "built_rows": reason.isNull(),
            "bad_key_rows": has_invalid_key,
            "too_long_rows": reason.contains(constraints.TOO_LONG),
            "orphan_rows": reason.contains(constraints.ORPHAN),
        },
    )
