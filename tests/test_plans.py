from collections import Counter
from decimal import Decimal

import pytest

from tests.samples import P1, P2, create_dataframe, line, write_tables_with_defaults
from tests.support import (
    assert_consecutive_from,
    assert_job_matches_sql,
    assert_matches_sql,
    collect_multiset,
)
from tillhouse.plans import dimensions, jobs, sql
from tillhouse.schema import STG_ORDERS


@pytest.mark.parametrize(
    "job",
    [
        jobs.dim_people,
        jobs.dim_products,
        jobs.repair_product_ids,
        jobs.dim_customers,
        jobs.dim_customer_details,
        jobs.conformed_lines,
        jobs.dim_orders,
        jobs.orders_return_flag,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_returns_match_sql_with_consecutive_ids_from_30001(spark, data_dir):
    returns = jobs.order_returns(spark, data_dir)
    assert_matches_sql(returns.drop("return_id"), sql.UNNUMBERED_RETURNS, data_dir)
    assert_consecutive_from(returns, "return_id", 30_001)


def test_facts_match_sql_with_consecutive_ids_from_4000001(spark, data_dir):
    facts = jobs.fact_order_sales(spark, data_dir)
    assert_matches_sql(facts.drop("order_sales_id"), sql.UNNUMBERED_FACTS, data_dir)
    assert_consecutive_from(facts, "order_sales_id", 4_000_001)


@pytest.mark.parametrize(
    "listings, expected",
    [
        ([(P1, "Desk"), (P1, "Lamp")], {"Desk": P1, "Lamp": "AAA-BB-11000001"}),
        ([(P1, "Desk"), (P2, "Desk")], {"Desk": P1}),
        (
            [(P1, "Desk"), (P2, "Desk"), (P2, "Lamp")],
            {"Desk": P1, "Lamp": "AAA-BB-11000002"},
        ),
        ([("X", "Desk"), ("X", "Lamp")], {"Desk": "X", "Lamp": None}),
        ([(P1, "Desk"), (P2, "desk")], {"Desk": P1, "desk": P2}),
        ([(P1, None), (None, "Desk"), (P1, "Lamp")], {"Lamp": P1}),
    ],
    ids=[
        "two names",
        "two ids",
        "rival merged away",
        "no number",
        "letter case",
        "nulls",
    ],
)
def test_product_id_repair(spark, listings, expected):
    lines = create_dataframe(
        spark, STG_ORDERS, [line(product_id=i, product_name=n) for i, n in listings]
    )
    products = dimensions.build_products(lines)
    assert collect_multiset(products, "product_name", "product_id") == Counter(
        expected.items()
    )


def test_null_postal_code_yields_null_measures_and_default_return_flag(spark, tmp_path):
    input_dir = write_tables_with_defaults(
        tmp_path, [line(postal_code=None)], stg_returns=[("Yes", "SO-1")]
    )
    assert collect_multiset(
        jobs.dim_orders(spark, input_dir), "is_returned", "region_id"
    ) == {("No", None): 1}
    assert collect_multiset(
        jobs.fact_order_sales(spark, input_dir), "sales", "quantity"
    ) == {(None, None): 1}


def test_postal_code_shared_by_two_cities_duplicates_fact_rows(spark, tmp_path):
    input_dir = write_tables_with_defaults(
        tmp_path, [line(), line(city="Wezstead", sales="20")]
    )
    assert collect_multiset(jobs.fact_order_sales(spark, input_dir), "sales") == {
        (10,): 2,
        (20,): 2,
    }


def test_source_orders_with_same_line_key_merge_and_keep_return_flag(spark, tmp_path):
    lines = [
        line(sales="1.001"),
        line(sales="1.002"),
        line(order_id="SO-2", sales="2.345"),
    ]
    input_dir = write_tables_with_defaults(
        tmp_path, lines, stg_returns=[("Yes", "SO-2")]
    )
    [(order_id, flag)] = collect_multiset(
        jobs.dim_orders(spark, input_dir), "order_id", "is_returned"
    )
    assert flag == "Yes"
    facts = collect_multiset(
        jobs.fact_order_sales(spark, input_dir), "order_id", "sales"
    )
    assert facts == Counter([(order_id, 1), (order_id, Decimal("2.35"))])


def test_conformed_lines_are_registered_as_view(spark, tmp_path):
    jobs.conformed_lines(
        spark, write_tables_with_defaults(tmp_path, [line(row_id=1), line(row_id=2)])
    )
    result = spark.sql("SELECT region_id, customer_details_id FROM conformed_lines")
    assert collect_multiset(result) == {(101, 2000): 1}


@pytest.mark.parametrize("other_flags", [0, 100])
def test_order_return_flag_is_max_of_line_flags(spark, tmp_path, other_flags):
    ship_modes = {
        "A": "Ground",
        "B": "Ground",
        "C": "Courier",
        "D": "Express",
        "E": "Air",
        "F": None,
    }
    return_rows = [
        ("YES", "A"),
        ("Yes", "B"),
        ("Maybe", "C"),
        (None, "D"),
        ("Maybe", "D"),
        ("Yes", "F"),
    ]
    return_rows += [(f"Z{n}", "unknown") for n in range(other_flags)]
    lines = [
        line(order_id=order_id, ship_mode=mode) for order_id, mode in ship_modes.items()
    ]
    flags = jobs.orders_return_flag(
        spark, write_tables_with_defaults(tmp_path, lines, stg_returns=return_rows)
    )
    assert collect_multiset(flags, "is_returned") == {
        ("Yes",): 1,
        ("Maybe",): 1,
        ("No",): 3,
    }
