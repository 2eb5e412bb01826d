"""Tests for shuffle and write volume per order line when dimensions are too large to broadcast."""

import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import make_change, line, write_tables_with_defaults
from tillhouse.functions.identifiers import guid
from tillhouse.maintenance import jobs as maintenance
from tillhouse.maintenance.changes import apply_changes, get_changed_line_versions
from tillhouse.maintenance.ranges import RANGE_BITS, write_distinct, write_ranges
from tillhouse.migration.consolidation import customer_totals
from tillhouse.migration.jobs import onboard_branches, trace_source_lines
from tillhouse.migration.recovery import rebuild_facts
from tillhouse.migration.standard import ensure_published
from tillhouse.plans.lossless import build_lossless_warehouse
from tillhouse.quality.cleaning import clean_extracts
from tillhouse.reports.dashboard import publish_panels
from tillhouse.schema import WAREHOUSE
from tillhouse.sources.extracts import read_changes, read_extracts, read_lines
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore

LINES, ID_STEP = 20_000, 600


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write synthetic sales across 12 ID ranges, with a few duplicates, returns and updates."""
    rng = Random(1)

    def make_sale(index):
        customer = rng.randrange(500)
        product = rng.randrange(500)
        order_date = date(2021, 1, 1) + timedelta(rng.randrange(1000))
        return line(
            row_id=index * ID_STEP,
            order_id=f"SO-{index}",
            order_date=order_date,
            ship_date=order_date + timedelta(3),
            customer_id=f"AL-{customer}",
            postal_code=customer,
            product_id=f"AAA-BB-{10_000_000 + product}",
            product_name=f"Desk {product}",
            sales=f"{rng.uniform(1, 900):.2f}",
            profit=f"{rng.uniform(1, 90):.2f}",
        )

    lines = [make_sale(i) for i in range(LINES)]
    return write_tables_with_defaults(
        tmp_path_factory.mktemp("shop"),
        lines + lines[::200],
        stg_returns=[("Yes", f"SO-{i}") for i in range(0, LINES, 20)],
        order_changes=[
            make_change(i, "update", **make_sale(i)) for i in range(0, LINES, 20)
        ],
    )


@pytest.fixture(scope="module")
def published(spark, shop):
    return ensure_published(spark, shop)


@pytest.fixture
def warehouse(spark, published, out_dir):
    """Return a copy of the published warehouse that a test can safely modify."""
    return TableStore(spark, shutil.copytree(published.root.absolute_path(), out_dir))


@pytest.fixture
def shuffled_per_line(spark, configure):
    """Return a function that runs an action and measures its shuffle bytes per order line.

    Shuffle files are polled while the action runs, before Spark cleans them up.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "700"})
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def measure(action):
        existing_files = list_shuffle_files()
        file_sizes = {}
        finished = False
        with ThreadPoolExecutor() as pool:
            future = pool.submit(action)
            while not finished:
                finished = wait([future], timeout=0.1).done
                for file in list_shuffle_files() - existing_files:
                    with suppress(FileNotFoundError):
                        file_sizes[file] = file.stat().st_size
        future.result()
        return sum(file_sizes.values()) / LINES

    return measure


def test_migration_stays_within_shuffle_budget(spark, shop, shuffled_per_line):
    assert shuffled_per_line(lambda: ensure_published(spark, shop)) < 220


def test_merge_after_schema_change_avoids_shuffling_most_lines(
    spark, shop, out_dir, shuffled_per_line
):
    store = TableStore(spark, out_dir)
    table_name = maintenance.ORDER_LINES
    store.commit(
        {
            table_name: write_ranges(
                store, table_name, read_lines(spark, shop).distinct()
            )
        }
    )
    bytes_per_line = shuffled_per_line(
        lambda: maintenance.merge_after_schema_change(spark, shop, out_dir)
    )
    assert bytes_per_line < 170
    flag_counts_df = (
        TableStore(spark, out_dir).read(table_name).groupBy("is_returned").count()
    )
    assert dict(flag_counts_df.collect()) == {"Yes": 1_000, "No": 19_000}


def test_lineage_tracing_stays_within_shuffle_budget(
    spark, shop, warehouse, shuffled_per_line
):
    warehouse_dir = warehouse.root.path
    assert (
        shuffled_per_line(
            lambda: trace_source_lines(spark, shop, warehouse_dir).toArrow()
        )
        < 480
    )


def test_stored_guids_use_under_24_bytes_each(spark):
    store = TableStore(spark)
    ids_df = spark.range(LINES).select(guid(["id"]).alias("order_id"))
    unpartitioned = store.write("whole", ids_df)
    partitioned = store.write_parts("parts", ids_df, F.lit("all"))
    store.commit({"whole": unpartitioned, "parts": partitioned})
    assert max(map(store.size, store.tables)) / LINES < 24


def test_branch_onboarding_shuffles_only_affected_sales(
    spark, shop, warehouse, tmp_path, shuffled_per_line
):
    export_dir = tmp_path / "exports"
    warehouse_dir = warehouse.root.path
    (export_dir / "returns").mkdir(parents=True)
    return_lines = [f"Yes,SO-{i}" for i in range(1, LINES, 20)]
    (export_dir / "returns" / "branch.csv").write_text(
        "\n".join(["Header", *return_lines])
    )
    assert (
        shuffled_per_line(
            lambda: onboard_branches(spark, shop, warehouse_dir, str(export_dir))
        )
        < 150
    )


def test_lossless_build_deduplicates_without_full_shuffle(
    spark, shop, shuffled_per_line
):
    store = TableStore(spark)
    extracts = read_extracts(spark, shop)
    assert (
        shuffled_per_line(lambda: store.write_all(build_lossless_warehouse(extracts)))
        < 260
    )


def test_changes_are_applied_without_shuffling_unchanged_lines(
    spark, shop, shuffled_per_line
):
    lines_df = read_lines(spark, shop)
    changes_df = read_changes(spark, shop)
    assert shuffled_per_line(apply_changes(lines_df, changes_df).toArrow) < 20
    assert (
        shuffled_per_line(get_changed_line_versions(lines_df, changes_df).toArrow) < 20
    )


def test_extract_is_written_without_shuffling_unique_lines(
    spark, shop, shuffled_per_line
):
    assert shuffled_per_line(lambda: maintenance.merge_order_changes(spark, shop)) < 80


def test_unsorted_extract_is_written_as_one_file_per_range(spark):
    row_id = (F.col("id") % 20 * (1 << RANGE_BITS)).alias("row_id")
    store = TableStore(spark)
    df = spark.range(0, 500, numPartitions=5).select(row_id, "id")
    stored_df = store.load(write_distinct(store, "lines", df.union(df.where("id < 9"))))
    assert stored_df.count() == 500 and len(stored_df.inputFiles()) == 20


def test_rebuilt_facts_are_not_shuffled_for_key_validation(
    spark, shop, warehouse, shuffled_per_line
):
    assert (
        shuffled_per_line(lambda: rebuild_facts(read_lines(spark, shop), warehouse))
        < 350
    )


def test_customer_totals_shuffle_facts_once(published, shuffled_per_line):
    assert shuffled_per_line(customer_totals(published).toArrow) < 85


def test_panels_do_not_shuffle_per_customer_sums(spark, published, shuffled_per_line):
    assert shuffled_per_line(lambda: publish_panels(published, TableStore(spark))) < 165


def test_clean_extracts_writes_lines_once(spark, shop):
    with staging_area(spark) as staging_dir:
        line_count = clean_extracts(read_extracts(spark, shop)).lines.count()
        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in Path(staging_dir).rglob("*.parquet")
        )
    assert rows_written == line_count == read_lines(spark, shop).count()
