from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_consecutive_from, collect_multiset
from tillhouse.operators import constraints, numbering, updates
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.schema import BIGINT, INT, Field, Table
from tillhouse.sources.extracts import read_lines
from tillhouse.sources.store import TableStore

OWNERS = Table("owners", (Field("owner"),), primary_key="owner")
PETS = Table(
    "pets", (Field("pet", max_length=3), Field("owner")), "pet", parents=(OWNERS,)
)


@pytest.fixture
def keyed(spark):
    return spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "key string, n int")


@pytest.fixture
def notes(spark):
    return spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "z")], "key string, note string"
    )


def test_lookup_matches_null_keys_only_when_enabled(keyed, notes):
    non_null_key_rows = [("a", 1, "x"), ("a", 1, "y"), ("b", 2, None)]
    assert collect_multiset(lookup(keyed, notes, ["key"])) == Counter(
        [*non_null_key_rows, (None, 3, None)]
    )
    null_safe_result = lookup(keyed, notes, ["key"], match_nulls=True)
    assert collect_multiset(null_safe_result) == Counter(
        [*non_null_key_rows, (None, 3, "z")]
    )
    assert collect_multiset(lookup(keyed, notes, ["key"], "anti")) == Counter(
        [("b", 2), (None, 3)]
    )


def test_salted_lookup_matches_unsalted_lookup(keyed, notes):
    assert collect_multiset(
        salted_lookup(keyed, notes, ["key"], "n", 5)
    ) == collect_multiset(lookup(keyed, notes, ["key"]))


def test_fingerprint_deduplication_matches_distinct(spark, awkward_dir):
    lines = read_lines(spark, awkward_dir)
    assert collect_multiset(
        select_from_distinct_rows(lines, "region")
    ) == collect_multiset(lines.distinct(), "region")


def test_sequence_has_no_gaps_over_uneven_and_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=10).where(
        "id > 250 and id % 7 > 2 and id < 900"
    )
    assert_consecutive_from(numbering.with_sequence(df, "key", 2000), "key", 2000)


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_numbering_is_independent_of_partitioning(spark, configure, partitions):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = Random(3).sample(range(-500, 500), 200)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    sorted_values = sorted(values)

    numbered = numbering.with_sequence(df, "key", 10, ["v"], step=5)
    assert collect_multiset(numbered) == Counter(zip(range(10, 1010, 5), sorted_values))
    running_totals = numbering.with_running_total(df, "v", ["v"], "position", "total")
    assert collect_multiset(running_totals) == Counter(
        zip(sorted_values, range(1, 201), accumulate(sorted_values))
    )


def test_group_row_numbers_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(100).withColumn("key", F.when(F.col("id") >= 90, "rare"))
    expected = [(n, None, n + 1) for n in range(90)] + [
        (90 + n, "rare", n + 1) for n in range(10)
    ]
    assert collect_multiset(
        numbering.with_group_row_number(df, ["key"], ["id"], "nth")
    ) == Counter(expected)


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 2), (3, 1), (None, 4)], "a int, b int")
    swapped = updates.update_where(df, df.a < df.b, {"a": F.col("b"), "b": F.col("a")})
    assert collect_multiset(swapped) == Counter([(2, 1), (3, 1), (None, 4)])


def test_update_from_copies_nulls_and_keeps_unmatched_rows(spark, keyed):
    source = spark.createDataFrame([("a", None), (None, 9)], "key string, n int")
    updated = updates.update_from(keyed, source, ["key"])
    assert collect_multiset(updated) == Counter([("a", None), ("b", 2), (None, 3)])


def test_required_column_rejects_nulls(keyed):
    with pytest.raises(PySparkException, match="key is mandatory"):
        updates.alter_column(keyed, Field("key", required=True)).collect()


def test_inserts_continue_the_key_sequence(spark, keyed):
    fields = (Field("id", BIGINT), Field("n"), Field("extra", INT))
    table = Table("log", fields, "id", generated_key=True, first_key=50)
    store = TableStore(spark)
    updates.insert_into(store, table, keyed.select("n"))
    stored = updates.insert_into(store, table, keyed.select("n"))
    assert collect_multiset(stored) == Counter(
        (50 + i, n, None) for i, n in enumerate("123123")
    )


def test_all_constraint_violations_are_reported_per_row(spark):
    expected = [
        ("cat", "ann", None),
        ("eel", None, None),
        ("dog", "ann", "repeated_key:pet"),
        ("dog", "bob", "repeated_key:pet,orphan:owner"),
        ("horse", "ann", "too_long:pet"),
        (None, "ann", "null_key:pet"),
    ]
    pets = spark.createDataFrame([row[:2] for row in expected], PETS.schema)
    owners = spark.createDataFrame([("ann",)], OWNERS.schema)

    assert collect_multiset(
        constraints.flag_violations(pets, PETS, {"owners": owners})
    ) == Counter(expected)
    assert constraints.foreign_key_summary(pets, owners, "owner").first() == (
        1,
        5,
        1,
        1,
    )
    with pytest.raises(constraints.ConstraintError, match="2 null or repeated"):
        constraints.require_primary_key(pets, PETS)


@pytest.mark.parametrize("extra", [0, 63, 64, -1, None])
def test_duplicate_or_null_generated_key_is_rejected(spark, extra):
    table = Table("log", (Field("id", BIGINT),), "id", generated_key=True, first_key=0)
    valid_keys = spark.range(-70, 200)
    constraints.require_primary_key(valid_keys, table)
    with pytest.raises(constraints.ConstraintError):
        constraints.require_primary_key(
            valid_keys.union(spark.range(1).select(F.lit(extra))), table
        )


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = [f"n{i:03d}" for i in Random(5).sample(range(300), 300)]
    chain = nodes[:150]
    star = nodes[150:290]
    cycle = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *(("alone", "alone"), ("unknown", None)),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert collect_multiset(components) == Counter(
        (n, min(group)) for group in (chain, star, cycle) for n in group
    )
