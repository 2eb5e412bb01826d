"""Tests for maintenance jobs that run on a published warehouse."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.samples import NOON, P1, make_change, line, write_tables_with_defaults
from tests.support import (
    assert_job_matches_sql,
    assert_matches_sql,
    collect_multiset,
    collect_column,
)
from tillhouse.migration import housekeeping, jobs, sql
from tillhouse.operators.constraints import ConstraintError
from tillhouse.schema import WAREHOUSE
from tillhouse.sources.filesystem import FolderTracker
from tillhouse.sources.store import TableStore


def write_exports(export_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / name).write_text("\n".join(["Header", *lines]))
    return str(export_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.onboard_branches,
        jobs.keep_product_renames,
        jobs.merge_duplicate_customers,
        jobs.trace_source_lines,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_reclaim_storage_preserves_warehouse_and_deletes_unused_files(
    spark, data_dir, out_dir
):
    report_df = jobs.reclaim_storage(spark, data_dir, out_dir)
    assert_matches_sql(report_df.drop("bytes_freed"), sql.RECLAIMED_TABLES, data_dir)
    assert report_df.where(
        "is_dropped AND rows_before > 0 AND bytes_freed <= 0"
    ).isEmpty()
    assert TableStore(spark, out_dir).unused_folders() == []


def test_only_unused_files_from_current_run_are_deleted(spark, out_dir):
    store = TableStore(spark, out_dir)
    store.replace("older", spark.range(3))
    with FolderTracker(store.root) as tracker:
        partitioned_table = store.write_parts(
            "halves", spark.range(4), (F.col("id") % 2).cast("string")
        )
        store.commit({"halves": partitioned_table.without(["1"])}, drop=["older"])

    deleted_files = housekeeping.delete_unused_files(store, tracker).collect()
    assert deleted_files and all(
        row.table_name == "halves" and "=1/" in row.path for row in deleted_files
    )
    assert collect_column(store.read("halves"), "id") == [0, 2]
    assert [Path(path).name.split("-")[0] for path in store.unused_folders()] == [
        "older"
    ]
    assert housekeeping.delete_unused_files(store, tracker).isEmpty()


def test_reclaim_storage_refuses_to_drop_tables_from_other_jobs(
    spark, empty_dir, out_dir
):
    TableStore(spark, out_dir).replace("stg_people", spark.range(1))
    with pytest.raises(ValueError, match="stg_people"):
        jobs.reclaim_storage(spark, empty_dir, out_dir)


def test_replayed_edit_does_not_rename_product_with_reassigned_id(
    spark, tmp_path, out_dir
):
    source_dir = write_tables_with_defaults(
        tmp_path,
        [line()],
        order_changes=[
            make_change(1, "insert", row_id=2, product_name="Chair", sales="3")
        ],
        access_grants=[("kim", "*", "update")],
        product_edits=[(7, NOON, "kim", P1, "Oak Desk")],
    )
    renumbered_id = "AAA-BB-11000001"
    expected = [
        (P1, "Chair", "Chair", None, 1, 3),
        (renumbered_id, "Desk", "Oak Desk", 7, 1, 10),
    ]
    for _ in range(2):
        assert collect_multiset(
            jobs.keep_product_renames(spark, source_dir, out_dir)
        ) == Counter(expected)


def test_trace_source_lines_reports_each_outcome(spark, tmp_path, out_dir):
    cases = [
        ("intact", {}),
        ("merged", {"sales": "1.001"}),
        ("merged", {"sales": "1.002"}),
        ("measures_lost", {"ship_mode": None}),
        ("multiplied", {"postal_code": 7, "sales": "3"}),
        ("multiplied", {"postal_code": 7, "sales": "4", "city": "Port Yul"}),
        ("quarantined", {"customer_id": "XX-1"}),
    ]
    lines = [
        line(row_id=row_id, **overrides) for row_id, (_, overrides) in enumerate(cases)
    ]
    source_dir = write_tables_with_defaults(
        tmp_path, lines * 2, stg_customer_labels=[("AL-1", None, None, "F")]
    )
    lineage_df = jobs.trace_source_lines(spark, source_dir, out_dir)
    assert collect_multiset(lineage_df, "row_id", "outcome") == Counter(
        enumerate(outcome for outcome, _ in cases)
    )

    store = TableStore(spark, out_dir)
    keys = ("order_id", "order_sales_id")
    mapped_lines_df = store.read("line_crosswalk").dropna(subset="order_sales_id")
    facts_with_sales_df = store.read("fact_order_sales").dropna(subset="sales")
    assert (
        collect_multiset(mapped_lines_df, *keys).keys()
        == collect_multiset(facts_with_sales_df, *keys).keys()
    )
