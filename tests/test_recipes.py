from collections import Counter

import pytest

from tests.samples import P1, P2, line, write_tables
from tests.support import assert_job_matches_sql, collect_multiset
from tillhouse.cli import jobs
from tillhouse.recipes import changes, selections, sql, tables

RECIPES = [job for job in jobs().values() if ".recipes." in job.__module__]


@pytest.mark.parametrize("recipe", RECIPES)
def test_matches_sql(spark, data_dir, recipe):
    assert_job_matches_sql(spark, recipe, sql, data_dir)


def test_customers_are_sorted_by_line_count_descending(spark, awkward_dir):
    counts = [
        row.line_count
        for row in selections.customers_by_line_count(spark, awkward_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_rebuild_overwrites_existing_listings(spark, awkward_dir, empty_dir, out_dir):
    assert not tables.rebuild_product_listings(spark, awkward_dir, out_dir).isEmpty()
    assert tables.rebuild_product_listings(spark, empty_dir, out_dir).isEmpty()


def test_shared_product_ids_ignores_null_ids_and_names(spark, tmp_path):
    listings = [(P1, "Desk"), (P1, "Lamp"), (P1, None), (P2, "Sofa"), (P2, None)]
    lines = [
        line(product_id=i, product_name=n)
        for i, n in [*listings, (None, "A"), (None, "B")]
    ]
    input_dir = write_tables(tmp_path, stg_orders=lines)
    assert collect_multiset(selections.shared_product_ids(spark, input_dir)) == {
        (P1, 2): 1
    }


def test_null_return_flag_is_filled_only_from_same_order(spark, tmp_path):
    return_rows = [
        (None, "A"),
        ("Yes", "A"),
        ("No", "A"),
        (None, "B"),
        (None, None),
        ("Yes", None),
    ]
    filled = changes.returns_completed_by_order(
        spark, write_tables(tmp_path, stg_returns=return_rows)
    )
    assert collect_multiset(filled) == Counter([("Yes", "A"), *return_rows[1:]])
