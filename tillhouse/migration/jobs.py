"""Entry points that take a folder of extracts to a published warehouse, and audit the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.access.jobs import apply_product_edits
from tillhouse.functions.money import sum_columns
from tillhouse.maintenance.branches import write_delivery
from tillhouse.maintenance.renames import sales_by_source_and_stored_name
from tillhouse.migration import audits, consolidation, housekeeping, lineage
from tillhouse.migration.backup import back_up, compare_tables, restore
from tillhouse.migration.lossless import migrate_without_loss
from tillhouse.migration.recovery import rebuild_facts
from tillhouse.migration.refresh import IncrementalRefresh
from tillhouse.migration.standard import (
    LINE_CROSSWALK,
    Migration,
    current_lines,
    ensure_published,
    require_standard,
)
from tillhouse.migration.strict import MigrationRefused, migrate_all_or_nothing
from tillhouse.operators.constraints import count_per_table, load_report, reconcile
from tillhouse.operators.joins import union_all
from tillhouse.plans import sales
from tillhouse.plans.star import star
from tillhouse.plans.warehouse import (
    build_warehouse,
    resolve_folder,
    resolve_with_returns,
)
from tillhouse.quality.cleaning import clean_extracts
from tillhouse.quality.identity import duplicate_customers
from tillhouse.schema import SHEETS, WAREHOUSE
from tillhouse.sources.delimited import ORIGIN_COLUMNS, PLAIN, Dialect, load_sheets
from tillhouse.sources.extracts import (
    EXTRACT_TABLES,
    Extracts,
    compute_extracts_signature,
    read_changes,
    read_corrections,
    read_extracts,
    read_lines,
)
from tillhouse.sources.filesystem import StoragePath, FolderTracker
from tillhouse.sources.staging import stage_result, staging_area
from tillhouse.sources.store import TableStore, quarantine_of

LOADED_SHEETS = "loaded_sheets"

_TABLE_NAMES = [table.name for table in WAREHOUSE]


def migrate_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, check and publish the warehouse; count each table's published and quarantined rows."""
    store = Migration.of_folder(data_dir, TableStore(spark, out_dir)).run()
    return load_report(store, _TABLE_NAMES)


def migrate_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raise_on_refusal: bool = False,
) -> DataFrame:
    """Publish the warehouse only if no row breaks a constraint; count each table's violations.

    A refusal shows as ``published`` being false, or as ``MigrationRefused`` if asked for.
    """
    try:
        return migrate_all_or_nothing(
            read_extracts(spark, data_dir), TableStore(spark, out_dir)
        )
    except MigrationRefused as refusal:
        if raise_on_refusal:
            raise
        return refusal.report


def migrate_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookups_dir: str | None = None,
    dialect: Dialect = PLAIN,
) -> DataFrame:
    """Go from a folder of raw CSV exports to the published warehouse in one command.

    The rejected lines are published with the warehouse, and the staging tables are dropped. The
    table ``name_corrections`` is read from ``lookups_dir``, or else from beside the exports.
    """
    store = TableStore(spark, out_dir)
    names = [table.name for table in SHEETS.values()]
    corrections = read_corrections(spark, lookups_dir or data_dir)
    with staging_area(spark) as folder:
        staging = TableStore(spark, folder)
        load_sheets(staging, data_dir, list(SHEETS), dialect)
        rejects = store.write_all(
            {name: staging.read(name) for name in map(quarantine_of, names)}
        )
        extracts = Extracts(
            *(staging.read(name).drop(*ORIGIN_COLUMNS) for name in names), corrections
        )
        loaded = store.write(LOADED_SHEETS, load_report(staging, names))
        Migration(extracts, store).run(
            {**rejects, LOADED_SHEETS: loaded}, kind="CSV-loaded"
        )
    return store.read(LOADED_SHEETS).unionByName(load_report(store, _TABLE_NAMES))


def migrate_cleaned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise spellings, fill postal codes and labels, and then migrate."""
    store = TableStore(spark, out_dir)
    with staging_area(spark):
        Migration(clean_extracts(read_extracts(spark, data_dir)), store).run(
            kind="cleaned"
        )
    return load_report(store, _TABLE_NAMES)


def migrate_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate so that a stopped run can be started again and keeps the tables it finished.

    The result says in which run each table was built, and rechecks the published foreign keys.
    """
    migration = Migration.of_folder(data_dir, TableStore(spark, out_dir), resume=True)
    store = migration.run()
    runs = F.create_map(
        *(F.lit(x) for entry in migration.built_in_run.items() for x in entry)
    )
    return audits.orphan_report(
        {name: store.read(name) for name in _TABLE_NAMES}
    ).select(
        "table_name",
        runs[F.col("table_name")].alias("built_in_run"),
        "published_rows",
        "orphan_rows",
    )


def rehearse_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop a migration after its first four tables and resume it, to prove that restarts work."""
    store = TableStore(spark, out_dir)
    Migration.of_folder(data_dir, store, resume=True).build_dimensions()
    return migrate_resume(spark, data_dir, store.root.path)


def migrate_lossless(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate so that each distinct source line is exactly one fact row, and read them back."""
    store = migrate_without_loss(
        read_extracts(spark, data_dir), TableStore(spark, out_dir)
    )
    columns = (
        "order_sales_id",
        "row_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "city",
        "state",
        "postal_code",
        "product_id",
        "product_name",
        "sales",
        "quantity",
        "discount_rate_pct",
        "profit",
        "is_returned",
    )
    return star(store, columns)


def rebuild_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop the fact table, rebuild it against the stored dimensions, and total it by year."""
    store = ensure_published(spark, data_dir, out_dir)
    rebuild_facts(read_lines(spark, data_dir), store)
    facts = star(store, ["order_date", "sales", "profit"])
    return facts.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("*").alias("fact_rows"), *sum_columns("sales", "profit")
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the published warehouse, keeping the keys of surviving rows."""
    store = ensure_published(spark, data_dir, out_dir)
    before = {name: store.read(name) for name in _TABLE_NAMES}
    IncrementalRefresh.of_folder(
        data_dir, store, changes=read_changes(spark, data_dir)
    ).run()
    return audits.version_report(
        before, {name: store.read(name) for name in _TABLE_NAMES}
    )


def onboard_branches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Add further branches' CSV files to the published warehouse, keeping its generated keys.

    The files are read from ``exports_dir``, or else from beside the extracts. Those that were
    added before, under whatever name, are skipped.
    """
    store = ensure_published(spark, data_dir, out_dir)
    require_standard(store)
    before = {name: store.read(name) for name in _TABLE_NAMES}
    delivery = write_delivery(
        store, exports_dir or data_dir, read_lines(spark, data_dir)
    )
    IncrementalRefresh.of_folder(data_dir, store, delivery=delivery).run()
    sizes = audits.version_report(
        before, {name: store.read(name) for name in _TABLE_NAMES}
    )
    return sizes.join(load_report(store, _TABLE_NAMES), "table_name").select(
        "table_name",
        "rows_before",
        "rows_after",
        F.col("quarantined_rows").alias("quarantined_after"),
        "sales_after",
    )


def keep_product_renames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rename published products, refresh and rebuild the facts; show each one's names and sales."""
    folder = ensure_published(spark, data_dir, out_dir).root.path
    require_standard(TableStore(spark, folder))
    apply_product_edits(spark, data_dir, folder)
    store = TableStore(spark, folder)
    IncrementalRefresh.of_folder(
        data_dir, store, changes=read_changes(spark, data_dir)
    ).run()
    rebuild_facts(read_lines(spark, data_dir), store)
    audits.require_keys({name: store.read(name) for name in _TABLE_NAMES})
    return sales_by_source_and_stored_name(store)


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge published customers who were registered several times, without losing a sale.

    A refresh would undo this, so it refuses the warehouse until that has been migrated anew.
    """
    store = ensure_published(spark, data_dir, out_dir)
    with staging_area(spark):
        groups = duplicate_customers(current_lines(read_lines(spark, data_dir), store))
        consolidation.merge_customers(store, groups)
    return consolidation.customer_totals(store)


def reclaim_storage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate and refresh from working tables, then drop those and free what is no longer needed.

    Only files that this run wrote are deleted. Those of earlier runs count as ``unused_files``.
    """
    store = TableStore(spark, out_dir)
    signature = compute_extracts_signature(spark, data_dir)
    require_standard(store)
    if taken := [name for name in housekeeping.WORKING_TABLES if name in store]:
        raise ValueError(
            f"{store.root.path} already has tables that this job would drop: {taken}"
        )
    with FolderTracker(store.root) as own:
        extracts = housekeeping.store_working_tables(
            read_extracts(spark, data_dir), store
        )
        if "migration" not in store.notes:
            Migration(extracts, store, signature).run()
        IncrementalRefresh(
            extracts, store, signature, changes=read_changes(spark, data_dir)
        ).run()
    return housekeeping.drop_and_reclaim(
        store, own, housekeeping.WORKING_TABLES, _TABLE_NAMES
    )


def verify_backup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up the five extracts, restore them elsewhere, and compare them with the originals."""
    names = [table.name for table in EXTRACT_TABLES]
    sources = dict(zip(names, read_extracts(spark, data_dir)))
    written = TableStore(spark, out_dir)
    back_up(sources, written)

    backup = TableStore(spark, written.root.path)
    restored = TableStore(spark)
    restore(backup, restored)
    return union_all(
        compare_tables(sources[name], restored.read(name)).select(
            F.lit(name).alias("table_name"),
            "*",
            F.lit(content["checksum"]).alias("checksum"),
        )
        for name, content in backup.notes["contents"].items()
    )


def restore_backup(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Restore the backup in ``data_dir`` to a folder that other jobs can take as their input."""
    backup = TableStore(spark, data_dir)
    restored = TableStore(spark, out_dir)
    restore(backup, restored)
    tables = {name: restored.read(name) for name in backup.notes["contents"]}
    return count_per_table(tables, {"restored_rows": F.lit(True)})


def list_unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data in an output folder that no current table uses, and that may be deleted.

    It comes from replaced versions, dropped tables and killed runs. Ask while no job is writing.
    """
    unused = TableStore(spark, data_dir).unused_folders()
    sizes = [(folder, StoragePath(spark, folder).size()) for folder in unused]
    return spark.createDataFrame(sizes, "folder string, bytes bigint")


def quarantine_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the quarantined rows of each table by violation, to show what to repair first."""
    return audits.violation_report(ensure_published(spark, data_dir, warehouse_dir))


def region_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and fact rows per region, largest first, to see how many have none."""
    resolved = resolve_folder(spark, data_dir)
    return audits.rows_per_region(sales.distinct_sales(resolved.lines))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and repeated primary keys that a migration would quarantine."""
    extracts = read_extracts(spark, data_dir)
    return stage_result(
        spark, lambda: audits.primary_key_report(build_warehouse(extracts))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphans of each foreign key in the tables as built."""
    extracts = read_extracts(spark, data_dir)
    return stage_result(
        spark, lambda: audits.foreign_key_report(build_warehouse(extracts))
    )


def reconcile_return_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flag folded into each order with every flag that its lines carry."""
    resolved, returns = resolve_with_returns(spark, data_dir)
    orders = sales.build_orders(resolved.lines, returns)
    flags = sales.order_flags(resolved.lines, returns)
    folded = orders.select("order_id", "is_returned")
    return reconcile(flags, folded, ["order_id"], "returned", "is_returned").select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "is_returned",
        "returned",
        "checking",
    )


def reconcile_sales_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show by month how far the published facts' rows and sales are from the extract's."""
    facts = star(
        ensure_published(spark, data_dir, warehouse_dir), ["order_date", "sales"]
    )
    return audits.monthly_differences(read_lines(spark, data_dir), facts)


def trace_source_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Show which source lines the migration kept, merged, multiplied, emptied or quarantined.

    The table ``line_crosswalk``, stored with the warehouse, leads to their orders and fact rows.
    """
    store = ensure_published(spark, data_dir, out_dir)
    require_standard(store)
    crosswalk = lineage.line_crosswalk(
        current_lines(read_lines(spark, data_dir), store), store
    )
    return lineage.line_outcomes(store.replace(LINE_CROSSWALK, crosswalk))
