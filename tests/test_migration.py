import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.samples import (
    P2,
    make_change,
    create_dataframe,
    line,
    write_tables_with_defaults,
)
from tests.support import (
    assert_consecutive_from,
    assert_job_matches_sql,
    assert_matches_sql,
    collect_multiset,
    collect_column,
)
from tillhouse.access.jobs import apply_product_edits
from tillhouse.migration import backup, jobs, sql
from tillhouse.migration.refresh import IncrementalRefresh
from tillhouse.migration.standard import Migration
from tillhouse.migration.strict import MigrationRefused
from tillhouse.operators.constraints import ConstraintError
from tillhouse.schema import ORDER_CHANGES, WAREHOUSE
from tillhouse.sources.extracts import (
    EXTRACT_TABLES,
    compute_extracts_signature,
    read_changes,
    read_extracts,
)
from tillhouse.sources.staging import get_checkpoint_root
from tillhouse.sources.store import TableStore

TABLES = [table.name for table in WAREHOUSE]


def contents(store):
    return {name: collect_multiset(store.read(name)) for name in TABLES}


@pytest.mark.parametrize(
    "job",
    [
        jobs.migrate_warehouse,
        jobs.migrate_strict,
        jobs.migrate_cleaned,
        jobs.quarantine_summary,
        jobs.rehearse_restart,
        jobs.rebuild_fact_table,
        jobs.refresh_warehouse,
        jobs.region_row_counts,
        jobs.check_primary_keys,
        jobs.check_foreign_keys,
        jobs.reconcile_return_flags,
        jobs.reconcile_sales_totals,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_quarantine_cascades_with_reasons_and_checkpoints_are_removed(
    spark, tmp_path, out_dir
):
    conflicting_lines = [
        line(customer_id="BO-2", segment=segment) for segment in ("Trade", "Household")
    ]
    input_dir = write_tables_with_defaults(tmp_path, [line(), *conflicting_lines])
    checkpoints_before = set(Path(get_checkpoint_root(spark)).iterdir())
    first_report = collect_multiset(jobs.migrate_warehouse(spark, input_dir, out_dir))

    assert (
        collect_multiset(jobs.migrate_warehouse(spark, input_dir, out_dir))
        == first_report
    )
    assert set(Path(get_checkpoint_root(spark)).iterdir()) == checkpoints_before
    store = TableStore(spark, out_dir)
    assert store.version == 2
    assert {
        name: collect_column(store.read(f"{name}_quarantine"), "reason")
        for name in TABLES
    } == {
        "dim_people": [],
        "dim_products": [],
        "dim_customers": ["repeated_key:customer_id"] * 2,
        "dim_customer_details": ["orphan:customer_id"],
        "dim_orders": ["orphan:customer_id,orphan:customer_details_id"],
        "fact_order_sales": ["orphan:order_id"],
    }
    for table in WAREHOUSE:
        assert store.read(table.name).schema == table.schema.toNullable()


def test_unknown_product_and_null_product_id_share_one_order(spark, tmp_path):
    lines = [line(product_id="X", product_name=name) for name in ("Desk", "Lamp", None)]
    report = collect_multiset(
        jobs.migrate_warehouse(spark, write_tables_with_defaults(tmp_path, lines))
    )
    assert ("dim_orders", 2, 0, 2) in report


def test_failed_validation_preserves_existing_warehouse(spark, tmp_path, out_dir):
    report = jobs.migrate_strict(
        spark, write_tables_with_defaults(tmp_path / "sound", [line()]), out_dir
    )
    assert collect_multiset(report, "built_rows", "published") == {(1, True): 6}
    published = TableStore(spark, out_dir).tables

    unlabelled_dir = write_tables_with_defaults(
        tmp_path / "broken", [line()], stg_customer_labels=[]
    )
    with pytest.raises(MigrationRefused) as exc_info:
        jobs.migrate_strict(spark, unlabelled_dir, out_dir, raise_on_refusal=True)
    assert collect_multiset(exc_info.value.report, "orphan_rows", "published") == {
        (0, False): 4,
        (1, False): 2,
    }
    assert TableStore(spark, out_dir).tables == published
    violations = TableStore(spark, f"{out_dir}/violations").read("dim_orders")
    assert collect_column(violations, "reason") == ["orphan:customer_id"]


def test_migration_resumes_after_crash_and_rerun_is_noop(spark, tmp_path, out_dir):
    input_dir = write_tables_with_defaults(tmp_path, [line(), line(sales="20")])
    extracts = read_extracts(spark, input_dir)
    failing_lines = extracts.lines.withColumn(
        "quantity", F.raise_error("crash").cast("smallint")
    )
    signature = compute_extracts_signature(spark, input_dir)
    with pytest.raises(PySparkException, match="crash"):
        Migration(
            extracts._replace(lines=failing_lines),
            TableStore(spark, out_dir),
            signature,
        ).run()
    assert not TableStore(spark, out_dir).tables
    dimension_files = set(Path(out_dir).rglob("*.parquet"))
    # Simulate partial output from an interrupted write.
    partial_dir = Path(out_dir, "data", "dim_orders-cut")
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_bytes(b"PAR1")

    resumed = collect_multiset(jobs.migrate_resume(spark, input_dir, out_dir))
    assert resumed == Counter(
        zip(TABLES, [1, 1, 1, 1, 2, 2], [1, 1, 1, 1, 1, 2], [0] * 6)
    )
    assert TableStore(spark, out_dir).unused_folders() == [str(partial_dir)]
    files = set(Path(out_dir).rglob("*"))
    assert dimension_files < files

    assert collect_multiset(jobs.migrate_resume(spark, input_dir, out_dir)) == resumed
    assert set(Path(out_dir).rglob("*")) == files


def test_migration_restarts_when_input_changes(spark, tmp_path, out_dir):
    input_dir = write_tables_with_defaults(tmp_path, [line()])
    Migration.of_folder(input_dir, TableStore(spark, out_dir)).build_dimensions()
    write_tables_with_defaults(
        tmp_path, [line(), line(product_id=P2, product_name="Lamp")]
    )
    assert ("dim_products", 1, 2, 0) in collect_multiset(
        jobs.migrate_resume(spark, input_dir, out_dir)
    )


def test_interrupted_refresh_is_not_resumed_as_migration(spark, tmp_path, out_dir):
    input_dir = write_tables_with_defaults(
        tmp_path, [line()], order_changes=[make_change(1, "delete")]
    )
    expected = collect_multiset(jobs.migrate_resume(spark, input_dir, out_dir))
    changes = read_changes(spark, input_dir)
    IncrementalRefresh.of_folder(
        input_dir, TableStore(spark, out_dir), changes=changes
    ).build_dimensions()
    assert collect_multiset(jobs.migrate_resume(spark, input_dir, out_dir)) == expected


def test_lossless_migration_keeps_every_line(spark, data_dir):
    facts = jobs.migrate_lossless(spark, data_dir)
    assert_matches_sql(
        facts.drop("order_sales_id", "product_id"), sql.LOSSLESS_LINES, data_dir
    )
    assert_consecutive_from(facts, "order_sales_id", 4_000_001)
    pairs = collect_multiset(facts, "product_id", "product_name")
    assert (
        len(pairs) == len({key for key, _ in pairs}) == len({name for _, name in pairs})
    )
    assert all((key is None) == (name is None) for key, name in pairs)


def test_dropped_fact_table_is_rebuilt_without_modifying_dimensions(
    spark, awkward_dir, out_dir
):
    store = Migration(
        read_extracts(spark, awkward_dir), TableStore(spark, out_dir)
    ).run()
    original_facts = collect_multiset(
        store.read("fact_order_sales").drop("order_sales_id")
    )
    store.drop("fact_order_sales")

    jobs.rebuild_fact_table(spark, awkward_dir, out_dir)
    rebuilt = TableStore(spark, out_dir)
    assert (
        collect_multiset(rebuilt.read("fact_order_sales").drop("order_sales_id"))
        == original_facts
    )
    assert all(rebuilt.tables[name] == table for name, table in store.tables.items())


def test_fact_rebuild_rejects_mismatched_extract(spark, tmp_path, out_dir):
    lines = [line(), line(ship_mode="Courier")]
    jobs.migrate_warehouse(
        spark, write_tables_with_defaults(tmp_path / "whole", lines), out_dir
    )
    with pytest.raises(ConstraintError, match="1 stored orders have no line"):
        jobs.rebuild_fact_table(
            spark, write_tables_with_defaults(tmp_path / "part", lines[:1]), out_dir
        )
    assert TableStore(spark, out_dir).read("fact_order_sales").count() == 2


def test_refresh_preserves_surrogate_keys_and_never_reuses_deleted_keys(
    spark, tmp_path
):
    extracts = read_extracts(
        spark, write_tables_with_defaults(tmp_path, [line(customer_id="MM-1")])
    )
    labels = [(key, None, None, "F") for key in ("AA-2", "BB-3", "MM-1")]
    extracts = extracts._replace(
        labels=spark.createDataFrame(labels, extracts.labels.schema)
    )
    store = Migration(extracts, TableStore(spark)).run()
    original = contents(store)

    def refresh(*changes):
        IncrementalRefresh(
            extracts,
            store,
            changes=create_dataframe(spark, ORDER_CHANGES, list(changes)),
        ).run()

    refresh(
        make_change(1, "insert", row_id=2, customer_id="AA-2"),
        make_change(2, "update", customer_id="MM-1"),
    )
    refresh(make_change(3, "delete", row_id=2))
    assert contents(store) == original
    refresh(make_change(4, "insert", row_id=3, customer_id="BB-3"))
    assert collect_column(
        store.read("dim_customer_details"), "customer_details_id"
    ) == [2000, 2002]
    assert collect_column(store.read("fact_order_sales"), "order_sales_id") == [
        4_000_001,
        4_000_003,
    ]


@pytest.mark.parametrize("kind", ["cleaned", "lossless"])
def test_refresh_and_rebuild_reject_nonstandard_warehouse(
    spark, tmp_path, out_dir, kind
):
    input_dir = write_tables_with_defaults(tmp_path, [line()])
    getattr(jobs, f"migrate_{kind}")(spark, input_dir, out_dir)
    files = set(Path(out_dir).rglob("*"))
    for job in (jobs.refresh_warehouse, jobs.rebuild_fact_table):
        with pytest.raises(ValueError, match=f"a {kind} warehouse"):
            job(spark, input_dir, out_dir)
    assert set(Path(out_dir).rglob("*")) == files


def test_dropped_table_folder_is_listed_as_unused_with_size(spark, out_dir):
    store = TableStore(spark, out_dir)
    for name in ("kept", "dropped"):
        store.replace(name, spark.range(3))
    store.drop("dropped")
    [(folder, size)] = jobs.list_unused_folders(spark, out_dir).collect()
    assert Path(folder).name.startswith("dropped-") and size > 0


def test_restored_backup_matches_source(spark, data_dir):
    report = {
        row.table_name: row[1:6]
        for row in jobs.verify_backup(spark, data_dir).collect()
    }
    for table, source in zip(EXTRACT_TABLES, read_extracts(spark, data_dir)):
        rows = source.collect()
        null_count = sum(value is None for row in rows for value in row)
        assert report[table.name] == (
            len(rows),
            len(rows),
            len(set(rows)),
            null_count,
            0,
        )


def test_warehouse_can_be_recreated_from_backup_alone(spark, tmp_path, out_dir):
    input_dir = write_tables_with_defaults(tmp_path / "shop", [line(), line(sales="5")])
    backup_dir = str(tmp_path / "backup")
    jobs.verify_backup(spark, input_dir, backup_dir)
    write_tables_with_defaults(tmp_path / "shop", [])
    assert ("stg_orders", 2) in collect_multiset(
        jobs.restore_backup(spark, backup_dir, out_dir)
    )
    assert ("fact_order_sales", 2, 0, 2) in collect_multiset(
        jobs.migrate_warehouse(spark, out_dir)
    )


def test_checksum_ignores_row_order_and_detects_content_changes(spark):
    def compute_checksum(*rows):
        return backup.compute_table_metadata(
            spark.createDataFrame(rows, "a string, b string")
        )["checksum"]

    x = ("x", None)
    y = ("y", "z")
    swapped = (None, "x")
    assert compute_checksum(x, x, y) == compute_checksum(y, x, x)
    assert (
        len(
            {
                compute_checksum(x, x, y),
                compute_checksum(x, y),
                compute_checksum(y),
                compute_checksum(x, swapped, y),
            }
        )
        == 4
    )


def test_restore_rejects_corrupted_backup(spark):
    backup_store = TableStore(spark)
    target_store = TableStore(spark)
    backup.back_up({"t": spark.range(3)}, backup_store)
    corrupted = backup_store.replace("t", spark.range(1, 4))
    with pytest.raises(backup.BackupError):
        backup.restore(backup_store, target_store)
    assert not target_store.tables
    assert backup.compare_tables(spark.range(3), corrupted).first().differing_rows == 2
