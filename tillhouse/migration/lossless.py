"""Publish the lossless warehouse after validating keys and reconciling totals with the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import fact_measures, sum_columns
from tillhouse.migration.audits import foreign_key_report, primary_key_report
from tillhouse.migration.standard import publish_warehouse
from tillhouse.operators.constraints import ConstraintError
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.plans.lossless import build_lossless_warehouse
from tillhouse.plans.sales import SOURCE_MEASURES
from tillhouse.schema import FACT_ORDER_SALES
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore


def migrate_without_loss(extracts: Extracts, store: TableStore) -> TableStore:
    """Write the six warehouse tables, validate the written data, and publish them atomically.

    No rows are quarantined. A failed check raises ``ConstraintError`` and nothing is published.
    """
    spark = store.spark
    with staging_area(spark):
        written = store.write_all(build_lossless_warehouse(extracts))

    tables = {name: store.load(table) for name, table in written.items()}
    source = select_from_distinct_rows(extracts.lines, *SOURCE_MEASURES).select(
        *fact_measures()
    )
    pk_violations, fk_violations, expected, actual = run_concurrently(
        spark,
        [
            lambda: primary_key_report(tables).count(),
            lambda: foreign_key_report(tables).where(F.col("orphan_rows") > 0).count(),
            _totals(source).first,
            _totals(tables[FACT_ORDER_SALES.name]).first,
        ],
    )
    if pk_violations or fk_violations:
        raise ConstraintError(
            f"{pk_violations} bad primary keys, {fk_violations} broken foreign keys"
        )
    if actual != expected:
        raise ConstraintError(
            f"the fact table has {actual}, but the extract has {expected}"
        )
    publish_warehouse(store, written, kind="lossless")
    return store


def _totals(facts: DataFrame) -> DataFrame:
    measures = sum_columns("sales", "quantity", "discount_rate_pct", "profit")
    return facts.agg(F.count("*").alias("rows"), *measures)
