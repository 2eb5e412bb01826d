import re
from collections import Counter
from itertools import count, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.samples import line, write_tables_with_defaults
from tests.support import assert_job_matches_sql, collect_multiset, collect_column
from tillhouse.quality import cleaning, jobs, sql
from tillhouse.quality.free_ids import assign_free_ids
from tillhouse.quality.identity import duplicate_customers
from tillhouse.schema import STG_ORDERS
from tillhouse.sources.extracts import read_lines
from tillhouse.sources.store import TableStore


@pytest.mark.parametrize(
    "job",
    [
        jobs.profile_extract,
        jobs.check_column_domains,
        jobs.check_dependencies,
        jobs.unmatched_lookup_keys,
        jobs.customer_name_review,
        jobs.validate_order_lines,
        jobs.duplicate_lines,
        jobs.ambiguous_addresses,
        jobs.merged_source_orders,
        jobs.standardize_spellings,
        jobs.fill_postal_codes,
        jobs.fill_missing_labels,
        jobs.product_identity_groups,
        jobs.duplicate_customer_groups,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_union_of_valid_and_quarantined_lines_equals_input(spark, awkward_dir, out_dir):
    jobs.validate_order_lines(spark, awkward_dir, out_dir)
    store = TableStore(spark, out_dir)
    quarantined = store.read("stg_orders_quarantine").drop("reasons")
    assert collect_multiset(store.read("stg_orders")) + collect_multiset(
        quarantined
    ) == collect_multiset(read_lines(spark, awkward_dir))


def test_deduplication_keeps_one_row_per_distinct_line(spark, awkward_dir, out_dir):
    jobs.duplicate_lines(spark, awkward_dir, out_dir)
    deduplicated = TableStore(spark, out_dir).read("stg_orders")
    lines = read_lines(spark, awkward_dir)
    assert collect_multiset(deduplicated.drop("row_id")) == collect_multiset(
        lines.drop("row_id").distinct()
    )
    assert collect_multiset(deduplicated) < collect_multiset(lines)


@pytest.mark.parametrize(
    "job, left_to_do",
    [
        (jobs.standardize_spellings, cleaning.spelling_variants),
        (
            jobs.fill_postal_codes,
            lambda df: cleaning.with_postal_codes(df).where("was_filled"),
        ),
    ],
    ids=["spellings", "postal codes"],
)
def test_cleaning_keeps_every_line_and_is_complete(
    spark, awkward_dir, out_dir, job, left_to_do
):
    job(spark, awkward_dir, out_dir)
    cleaned = TableStore(spark, out_dir).read("stg_orders")
    lines = read_lines(spark, awkward_dir)
    assert cleaned.schema == STG_ORDERS.schema
    assert collect_multiset(cleaned, "row_id", "order_id", "sales") == collect_multiset(
        lines, "row_id", "order_id", "sales"
    )
    assert left_to_do(cleaned).isEmpty() and not left_to_do(lines).isEmpty()


def test_customers_match_transitively_within_edit_distance_one(spark, tmp_path):
    names = {
        "A": "Ann Lee",
        "B": " ANN LÉE ",
        "C": "ann léex",
        "D": "nn léex",
        "E": "Nan Lee",
        "F": "  ",
        "G": "x",
    }
    lines = [line(customer_id=key, customer_name=name) for key, name in names.items()]
    input_dir = write_tables_with_defaults(
        tmp_path, [*lines, line(customer_id="H", postal_code=1)]
    )
    groups = jobs.duplicate_customer_groups(spark, input_dir)
    assert collect_multiset(groups) == Counter((key, "A", 4) for key in "ABCD")


def test_name_matching_agrees_with_levenshtein_for_all_short_name_pairs(spark):
    names = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("a𝒜", repeat=length)
    ]
    rows = [(code, *pair) for code, pair in enumerate(product(names, repeat=2))]
    pairs = spark.createDataFrame(rows, "postal_code int, x string, y string")
    lines = pairs.unpivot("postal_code", ["x", "y"], "side", "customer_name")
    lines = lines.withColumn("customer_id", F.concat("side", "postal_code"))

    matching_codes = collect_column(
        pairs.where(F.levenshtein("x", "y") <= 1), "postal_code"
    )
    expected = Counter(
        (f"{side}{code}", f"x{code}", 2) for code in matching_codes for side in "xy"
    )
    assert collect_multiset(duplicate_customers(lines)) == expected


def expected_renumbered_ids(listings):
    """Compute expected product IDs with a sequential reference implementation of renumbering."""
    used_ids = {key for key, _ in listings if key is not None}
    source_ids = {}
    for key, name in sorted(pair for pair in listings if None not in pair):
        source_ids.setdefault(name, key)
    min_name_by_id = {
        key: name for name, key in sorted(source_ids.items(), reverse=True)
    }
    assigned = {name: (key, 0) for key, name in min_name_by_id.items()}
    for attempt in count(1):
        unassigned = sorted(source_ids.keys() - assigned.keys())
        if not unassigned:
            return Counter(
                (name, source_ids[name], *assigned[name]) for name in source_ids
            )
        for name in unassigned:
            suffix = (
                int(re.sub("[^0-9]", "", source_ids[name][-8:]) or 0)
                + attempt * 1_000_000
            )
            if (candidate_id := f"{source_ids[name][:7]}{suffix}") not in used_ids:
                used_ids.add(candidate_id)
                assigned[name] = (candidate_id, attempt)


def test_free_ids_match_reference_implementation(spark, data_dir):
    listings = collect_multiset(
        read_lines(spark, data_dir), "product_id", "product_name"
    )
    assert collect_multiset(
        jobs.assign_free_product_ids(spark, data_dir)
    ) == expected_renumbered_ids(listings)


@pytest.mark.parametrize("seed", [1, 2])
def test_free_ids_match_reference_when_candidates_collide(spark, seed):
    rng = Random(seed)
    colliding_ids = [f"AAA-BB-{slot:02d}000001" for slot in (0, 10, 11, 12, 60, 98, 99)]
    colliding_ids += [
        "AAA-BB-LONG-10000001",
        "AAA-BB-1000001X",
        "ABCDEF1X00000000",
        "",
        "1",
    ]
    random_ids = [
        f"AAA-BB-{rng.randrange(1, 400)}00000{rng.randrange(3)}" for _ in range(200)
    ]
    ids = [*rng.choices(colliding_ids, k=300), *random_ids, *["ABCDEF"] * 130]
    names = rng.sample(range(10_000), len(ids))
    listings = [(key, f"Item {name}") for key, name in zip(ids, names)]
    listings += [("AAA-BB-13000001", None), (None, "No id")]

    lines = spark.createDataFrame(listings, "product_id string, product_name string")
    assert collect_multiset(assign_free_ids(lines)) == expected_renumbered_ids(listings)
