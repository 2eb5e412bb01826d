from collections import Counter
from datetime import date

import pytest

from tests.samples import make_change, line, write_tables_with_defaults
from tests.support import (
    assert_job_matches_sql,
    collect_multiset,
    collect_column,
    get_executed_plan,
)
from tillhouse.maintenance import jobs, sql, totals
from tillhouse.maintenance.ranges import RANGE_BITS
from tillhouse.schema import STG_ORDERS
from tillhouse.sources.extracts import read_lines
from tillhouse.sources.store import TableStore

REPEATABLE_JOBS = [
    jobs.merge_order_changes,
    jobs.merge_after_schema_change,
    jobs.append_new_addresses,
    jobs.upsert_customers,
    jobs.backfill_region_column,
    jobs.alter_column_types,
    jobs.refresh_monthly_totals,
]
REPORTS = [
    jobs.diff_extract_versions,
    jobs.customer_history,
    jobs.sales_by_customer_version,
]


@pytest.mark.parametrize("job", [*REPEATABLE_JOBS, *REPORTS])
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


@pytest.mark.parametrize("job", REPEATABLE_JOBS)
def test_job_is_idempotent(spark, awkward_dir, out_dir, job):
    first, second = (
        job(spark, awkward_dir, out_dir).drop("is_new", "action") for _ in range(2)
    )
    assert collect_multiset(first) == collect_multiset(second)


def test_merge_applies_latest_change_per_row(spark, tmp_path):
    changes = [
        make_change(1, "update", minute=9, sales="11"),
        make_change(2, "delete", minute=1),
        make_change(3, "update", row_id=2, sales="21"),
        make_change(4, "delete", row_id=2),
        make_change(5, "update", row_id=3, sales="31"),
    ]
    lines = [
        line(),
        line(sales="12"),
        line(row_id=2),
        line(row_id=None),
        line(row_id=None),
    ]
    merged = jobs.merge_order_changes(
        spark, write_tables_with_defaults(tmp_path, lines, order_changes=changes)
    )
    assert collect_multiset(merged, "row_id", "sales") == Counter(
        [(1, 11), (3, 31), (None, 10)]
    )


def test_reverting_to_previous_segment_creates_new_version(spark, tmp_path):
    days = [date(2023, 1, day) for day in range(1, 6)]
    segments = ["Trade", "Trade", None, None, "Trade"]
    lines = [
        line(order_date=day, segment=segment) for day, segment in zip(days, segments)
    ]
    history = jobs.customer_history(spark, write_tables_with_defaults(tmp_path, lines))
    assert collect_multiset(history, "version", "valid_from", "valid_to") == Counter(
        [(1, days[0], days[2]), (2, days[2], days[4]), (3, days[4], None)]
    )


def test_schema_changes_preserve_other_columns_and_rows(spark, tmp_path, out_dir):
    input_dir = write_tables_with_defaults(tmp_path, [line(), line(order_id=None)])
    jobs.backfill_region_column(spark, input_dir, out_dir)
    jobs.alter_column_types(spark, input_dir, out_dir)
    store = TableStore(spark, out_dir)
    columns = [
        name.replace("discount", "discount_rate_pct") for name in STG_ORDERS.columns
    ]
    assert store.read("order_lines").columns == [*columns, "region_id"]
    assert collect_multiset(store.read("order_lines"), "postal_code", "region_id") == {
        ("05401", 101): 1
    }
    assert collect_multiset(store.read("order_lines_quarantine"), "postal_code") == {
        (5401,): 1
    }


def test_refresh_rewrites_only_affected_months_and_drops_empty_partitions(
    spark, tmp_path, out_dir
):
    lines = [line(row_id=month, order_date=date(2023, month, 5)) for month in (1, 2, 3)]
    changes = [
        make_change(1, "update", row_id=2, order_date=None),
        make_change(2, "insert", row_id=4),
    ]
    input_dir = write_tables_with_defaults(tmp_path, lines, order_changes=changes)
    store = TableStore(spark, out_dir)
    totals.store_monthly_totals(store, read_lines(spark, input_dir))
    before = store.tables[totals.MONTHLY_TOTALS].parts

    jobs.refresh_monthly_totals(spark, input_dir, out_dir)
    after = TableStore(spark, out_dir).tables[totals.MONTHLY_TOTALS].parts
    assert after.keys() == {"2023-01-01", "2023-03-01", "undated"}
    assert dict(before.items() & after.items()).keys() == {"2023-01-01"}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0, 1)])
@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (jobs.merge_order_changes, ["row_id", "sales"], [(1, 300), (3, 30), (4, 40)]),
        (
            jobs.upsert_customers,
            ["customer_id", "customer_name"],
            [("AL-1", "Ann Ott")],
        ),
        (
            jobs.refresh_monthly_totals,
            ["order_month", "line_count", "sales"],
            [(date(2023, 3, 1), 2, 70), (date(2023, 6, 1), 1, 300)],
        ),
    ],
)
def test_result_is_independent_of_batch_order(
    spark, tmp_path, out_dir, job, columns, expected, order
):
    # Row 1 changes order month twice, and row 2 is updated before it is deleted.
    june = date(2023, 6, 30)
    batches = [
        [
            make_change(1, "update", 1, order_date=date(2023, 5, 9), sales="100"),
            make_change(2, "delete", 8, row_id=2),
        ],
        [
            make_change(
                3, "update", 9, order_date=june, sales="300", customer_name="Ann Ott"
            ),
            make_change(4, "update", 2, row_id=3, sales="30"),
        ],
        [
            make_change(5, "update", 3, row_id=2, sales="55"),
            make_change(6, "insert", row_id=4, sales="40"),
        ],
    ]
    lines = [line(row_id=row_id) for row_id in (1, 2, 3)]
    for batch_index in order:
        result = job(
            spark,
            write_tables_with_defaults(
                tmp_path, lines, order_changes=batches[batch_index]
            ),
            out_dir,
        )
    assert collect_multiset(result, *columns) == Counter(expected)


def test_merge_rewrites_only_changed_id_ranges(spark, tmp_path, out_dir):
    def merge_and_get_partitions(*changes):
        lines = [
            line(row_id=row_id)
            for row_id in (None, 1, 1 << RANGE_BITS, 2 << RANGE_BITS)
        ]
        input_dir = write_tables_with_defaults(
            tmp_path, lines, order_changes=[*changes]
        )
        jobs.merge_order_changes(spark, input_dir, out_dir)
        return TableStore(spark, out_dir).tables[jobs.ORDER_LINES].parts

    changes = [
        make_change(1, "update", sales="5"),
        make_change(2, "delete", row_id=2 << RANGE_BITS),
    ]
    before = merge_and_get_partitions()
    after = merge_and_get_partitions(*changes)
    assert after.keys() == {"ids-none", "ids-0", "ids-1"}
    assert dict(before.items() & after.items()).keys() == {"ids-none", "ids-1"}
    assert merge_and_get_partitions(*changes) == after


def test_merged_lines_conform_to_current_table_schema(spark, tmp_path, out_dir):
    def merge(*changes):
        input_dir = write_tables_with_defaults(tmp_path, [], order_changes=[*changes])
        return jobs.merge_order_changes(spark, input_dir, out_dir)

    jobs.backfill_region_column(
        spark, write_tables_with_defaults(tmp_path, [line(order_id=None)]), out_dir
    )
    assert collect_column(merge(make_change(1, "insert", row_id=2)), "region_id") == [
        101,
        101,
    ]
    jobs.alter_column_types(spark, str(tmp_path), out_dir)
    null_order_id_update = make_change(3, "update", row_id=2, order_id=None)
    merged = merge(make_change(2, "update", discount="0.2"), null_order_id_update)
    columns = ("row_id", "postal_code", "discount_rate_pct", "region_id")
    assert collect_multiset(merged, *columns) == {(1, "05401", 20, 101): 1}
    assert collect_column(
        TableStore(spark, out_dir).read("order_lines_quarantine"), "row_id"
    ) == [2]


def test_month_filter_is_pushed_down_to_parquet_scan(spark, configure, retail_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    lines = read_lines(spark, retail_dir)
    plan = get_executed_plan(
        lines.where(totals.in_months("order_date", ["2024-02-01", "undated"]))
    )
    assert "LessThanOrEqual(order_date,2024-02-29)),IsNull(order_date))" in plan


def test_sales_use_customer_version_valid_on_order_date(spark, tmp_path):
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    lines = [
        *(line(sales="1"), line(sales="1")),
        line(row_id=2, order_date=may, sales="2"),
        line(row_id=3, order_date=may, sales="4", segment="Household"),
        line(
            row_id=4, order_date=june, sales="8", segment="Household", order_id="SO-2"
        ),
        line(row_id=5, order_date=None, sales="16", order_id=None),
        line(row_id=6, customer_id=None, sales=None),
    ]
    report = jobs.sales_by_customer_version(
        spark, write_tables_with_defaults(tmp_path, lines)
    )
    columns = (
        "customer_id",
        "version",
        "segment",
        "line_count",
        "order_count",
        "sales",
    )
    assert collect_multiset(report, *columns) == Counter(
        [
            ("AL-1", 1, "Trade", 1, 1, 1),
            ("AL-1", 2, "Household", 3, 2, 14),
            ("AL-1", None, None, 1, 0, 16),
            (None, None, None, 1, 1, None),
        ]
    )


def test_later_merges_populate_added_columns_without_restoring_deleted_rows(
    spark, tmp_path, out_dir
):
    def write_inputs(*changes):
        lines = [line(), line(row_id=2), line(row_id=3)]
        returns = [("Yes", "SO-9"), ("Yes", "SO-9"), ("YES", "SO-1")]
        return write_tables_with_defaults(
            tmp_path, lines, stg_returns=returns, order_changes=[*changes]
        )

    initial_changes = [
        make_change(-(2**63), "delete", minute=9),
        make_change(2**63 - 1, "update", minute=1),
    ]
    jobs.merge_after_schema_change(spark, write_inputs(*initial_changes), out_dir)
    later_update = make_change(3, "update", row_id=2, order_id="SO-9", region="Nowhere")
    merged = jobs.merge_order_changes(spark, write_inputs(later_update), out_dir)
    expected = [(2, None, "Yes"), (3, 101, "No")]
    assert collect_multiset(merged, "row_id", "region_id", "is_returned") == Counter(
        expected
    )
