"""Tests for streams restarted between file arrivals, using synthetic logs and malformed rows."""

import os
import shutil
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    NOON,
    P1,
    P2,
    as_arrow,
    make_change,
    make_csv_line,
    line,
    write_tables_with_defaults,
    write_tables,
)
from tests.support import collect_multiset, collect_column
from tillhouse.schema import ACCESS_LOG, ORDER_CHANGES, STG_ORDERS, STG_RETURNS
from tillhouse.sources.store import TableStore
from tillhouse.streaming import jobs, runtime


class LandingZone:
    """Test helper that writes files to a landing directory and runs streaming jobs on them."""

    def __init__(self, spark, folder: Path, out_dir: str):
        self.spark = spark
        self.folder = folder
        self.out_dir = out_dir

    def deliver(self, table, *rows):
        table_dir = self.folder / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                as_arrow(table, list(rows)), table_dir / f"{uuid4().hex}.parquet"
            )

    def deliver_csv(self, file_name, *lines):
        (self.folder / "orders").mkdir(parents=True, exist_ok=True)
        (self.folder / "orders" / file_name).write_text(
            "\n".join(["Header", *lines, ""])
        )

    def catch_up(self, job, **options):
        return job(self.spark, str(self.folder), self.out_dir, **options)


@pytest.fixture
def inbox(spark, tmp_path, out_dir):
    return LandingZone(spark, tmp_path / "inbox", out_dir)


def test_each_csv_file_is_loaded_once(spark, inbox, out_dir):
    (inbox.folder / "orders").mkdir(parents=True)
    assert inbox.catch_up(jobs.stream_load_exports).isEmpty()
    inbox.deliver_csv("a.csv", make_csv_line(), "cut,off", make_csv_line(sales="5"))
    inbox.catch_up(jobs.stream_load_exports)
    inbox.deliver_csv(
        "a_copy.csv", make_csv_line(), "cut,off", make_csv_line(sales="5")
    )
    inbox.deliver_csv("bare.csv")

    summary = (2, 1, 15, date(2023, 3, 1))
    assert collect_multiset(inbox.catch_up(jobs.stream_load_exports)) == Counter(
        [("a.csv", *summary), ("a_copy.csv", *summary), ("bare.csv", 0, 0, None, None)]
    )
    store = TableStore(spark, out_dir)
    assert collect_column(store.read("stg_orders"), "line_no") == [2, 2, 4, 4]
    assert collect_column(store.read("stg_orders_quarantine"), "line_no") == [3, 3]


def test_hidden_file_fails_stream_until_renamed(inbox):
    inbox.deliver_csv("_south.csv", make_csv_line())
    with pytest.raises(ValueError, match="_south.csv"):
        inbox.catch_up(jobs.stream_load_exports)
    (inbox.folder / "orders" / "_south.csv").rename(
        inbox.folder / "orders" / "south.csv"
    )
    assert collect_column(inbox.catch_up(jobs.stream_load_exports), "file_name") == [
        "south.csv"
    ]


def test_reading_sink_table_returns_only_latest_rows(spark, inbox, out_dir):
    for row_id in (1, 2):
        inbox.deliver(STG_ORDERS, line(row_id=row_id))
        inbox.catch_up(jobs.stream_daily_sales)
    assert collect_column(TableStore(spark, out_dir).read("daily_sales"), "sales") == [
        20
    ]


def test_file_with_old_modification_time_is_loaded(inbox):
    inbox.deliver_csv("new.csv", make_csv_line())
    inbox.catch_up(jobs.stream_load_exports)
    inbox.deliver_csv("old.csv", make_csv_line())
    os.utime(inbox.folder / "orders" / "old.csv", (1e9, 1e9))
    assert collect_column(inbox.catch_up(jobs.stream_load_exports), "file_name") == [
        "new.csv",
        "old.csv",
    ]


def test_stream_cannot_resume_without_checkpoint(spark, inbox, tmp_path):
    inbox.deliver_csv("a.csv", make_csv_line())
    inbox.catch_up(jobs.stream_load_exports)
    copy_dir = tmp_path / "copy"
    shutil.copytree(
        inbox.out_dir, copy_dir, ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        jobs.stream_load_exports(spark, str(inbox.folder), str(copy_dir))


@pytest.mark.parametrize(
    "broadcast_bytes", [runtime.BROADCAST_BYTES, 0], ids=["small", "salted"]
)
def test_inserts_are_loaded_as_facts_or_flagged_unmatched(
    inbox, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    lookups_dir = write_tables_with_defaults(tmp_path / "shop", [line()])
    inbox.deliver(ORDER_CHANGES)
    assert inbox.catch_up(jobs.stream_conform_lines, lookups_dir=lookups_dir).isEmpty()
    inbox.deliver(ORDER_CHANGES, make_change(1, "insert"), make_change(2, "update"))
    inbox.catch_up(jobs.stream_conform_lines, lookups_dir=lookups_dir)
    unmatched_inserts = make_change(3, "insert", product_name="Lamp"), make_change(
        4, "insert", region=None
    )
    inbox.deliver(ORDER_CHANGES, make_change(1, "insert"), *unmatched_inserts)

    facts_df = inbox.catch_up(jobs.stream_conform_lines, lookups_dir=lookups_dir)
    assert collect_multiset(
        facts_df, "change_id", "product_id", "region_id", "status"
    ) == Counter(
        [
            (1, P1, 101, "loaded"),
            (3, None, 101, "unknown_product"),
            (4, P1, None, "unknown_region"),
        ]
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before commit", "after commit"]
)
def test_totals_are_correct_after_mid_batch_failure(inbox, monkeypatch, published):
    inbox.deliver(STG_ORDERS, line(row_id=1))
    inbox.catch_up(jobs.stream_daily_sales)
    inbox.deliver(STG_ORDERS, line(row_id=1), line(row_id=2))
    original_commit = TableStore.commit

    def failing_commit(*args, **kwargs):
        if published:
            original_commit(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        inbox.catch_up(jobs.stream_daily_sales)

    inbox.deliver(
        STG_ORDERS, line(row_id=2), line(row_id=3), line(region=None, sales=None)
    )
    totals = collect_multiset(
        inbox.catch_up(jobs.stream_daily_sales), "region", "line_count", "sales"
    )
    assert totals == Counter([("Coastal", 3, 30), (None, 1, None)])


def test_late_change_does_not_overwrite_or_restore_deleted_row(inbox):
    inbox.deliver(
        ORDER_CHANGES,
        make_change(1, "delete", minute=5),
        make_change(2, "delete", row_id=2),
    )
    inbox.catch_up(jobs.stream_merge_changes)
    inbox.deliver(
        ORDER_CHANGES,
        make_change(3, "update", minute=1),
        make_change(4, "insert", row_id=2),
    )
    merged_df = inbox.catch_up(jobs.stream_merge_changes)
    assert collect_multiset(
        merged_df, "row_id", "change_id", "is_deleted", "sales"
    ) == Counter([(1, 1, True, None), (2, 4, False, 10)])


def test_upserted_parts_are_compacted_without_losing_rows(
    spark, inbox, out_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "PARTS_PER_MERGE", 2)
    table = runtime.KeyedTable("t", ("row_id",))
    store = TableStore(spark, out_dir)
    for batch in range(1, 6):
        inbox.deliver(STG_ORDERS, line(row_id=0, quantity=batch), line(row_id=batch))
        lines_df = runtime.read_stream(spark, str(inbox.folder), STG_ORDERS)
        runtime.run(spark, [table.writer(lines_df, store)])
        assert len(store.tables["t"].parts) == batch.bit_count()
    expected = [(0, 5), *((batch, 1) for batch in range(1, 6))]
    assert collect_multiset(table.read(store), "row_id", "quantity") == Counter(
        expected
    )


def test_returns_can_arrive_before_or_after_their_orders(inbox):
    inbox.deliver(STG_RETURNS, ("Yes", "SO-2"), ("Yes", "SO-9"), ("YES", "SO-1"))
    inbox.deliver(STG_ORDERS, line(), line(order_id=None))
    columns = ("order_id", "line_count", "is_returned")
    assert collect_multiset(inbox.catch_up(jobs.stream_return_flags), *columns) == {
        ("SO-1", 1, "No"): 1
    }

    inbox.deliver(STG_RETURNS, ("Yes", "SO-1"), ("Yes", "SO-1"))
    inbox.deliver(STG_ORDERS, line(), line(row_id=2), line(order_id="SO-2"))
    flags = collect_multiset(inbox.catch_up(jobs.stream_return_flags), *columns)
    assert flags == Counter([("SO-1", 2, "Yes"), ("SO-2", 1, "Yes")])


def test_product_conflict_is_reported_in_batch_that_introduces_it(inbox):
    inbox.deliver(STG_ORDERS, line(), line(), line(product_name=None))
    assert inbox.catch_up(jobs.stream_product_conflicts).isEmpty()
    inbox.deliver(STG_ORDERS, line(), line(product_name="Lamp"), line(product_id=P2))
    assert collect_multiset(inbox.catch_up(jobs.stream_product_conflicts)) == Counter(
        [("id", P1, 2, "Desk", "Lamp"), ("name", "Desk", 2, P1, P2)]
    )


def test_denials_are_counted_across_batches_despite_clock_skew(
    spark, inbox, tmp_path, out_dir
):
    policy_dir = write_tables(
        tmp_path / "policy",
        catalog_tables=[("t",)],
        access_grants=[("kim", "t", "select")],
    )

    def make_event(event_id, arrival_offset, event_time=NOON, privilege="delete"):
        return event_id, event_time, NOON + arrival_offset, "kim", "t", privilege

    def process_events(*events):
        inbox.deliver(ACCESS_LOG, *events)
        return collect_multiset(
            inbox.catch_up(jobs.stream_denied_access, lookups_dir=policy_dir)
        )

    no_delay, day = timedelta(0), timedelta(hours=24)
    future_event = make_event(9, no_delay, event_time=NOON + 400 * day)
    assert not process_events(
        make_event(1, no_delay),
        make_event(2, no_delay, privilege="select"),
        future_event,
    )
    assert not process_events(
        make_event(1, no_delay),
        make_event(3, day),
        make_event(4, day, event_time=NOON + day),
    )
    alerts = process_events(
        make_event(5, day), make_event(6, day + timedelta(microseconds=1))
    )
    assert alerts == {("kim", NOON, 4, 3): 1}
    assert collect_column(spark.read.parquet(f"{out_dir}/late_events"), "event_id") == [
        6
    ]


def test_out_of_order_access_log_is_reported(inbox, empty_dir, caplog):
    for event_id, timestamp in enumerate(
        [NOON, NOON + timedelta(days=1), NOON - timedelta(days=9)]
    ):
        inbox.deliver(
            ACCESS_LOG, (event_id, timestamp, timestamp, "kim", "t", "select")
        )
        assert "out of order" not in caplog.text
        inbox.catch_up(jobs.stream_denied_access, lookups_dir=empty_dir)
    assert "out of order" in caplog.text
