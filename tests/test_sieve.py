"""Tests that pre-filtering rows before a shuffle does not change results."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset
from tillhouse.functions.identifiers import guid_to_binary
from tillhouse.operators import sieve
from tillhouse.operators.constraints import primary_key_violations
from tillhouse.operators.joins import lookup
from tillhouse.schema import DIM_ORDERS


@pytest.fixture(params=["roomy", "crowded"])
def rows(spark, request, monkeypatch):
    """Return rows with some null and duplicate keys, using a default or saturated filter."""
    if request.param == "crowded":
        monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    return spark.range(600).withColumn("key", F.nullif(F.col("id") % 550, F.lit(7)))


@pytest.mark.parametrize(
    "how, match_nulls", [("left", False), ("semi", True), ("anti", True)]
)
def test_sparse_lookup_matches_regular_lookup(rows, how, match_nulls):
    lookup_df = rows.where("id % 7 = 0").select("key", F.col("id").alias("value"))
    actual_df = sieve.sparse_lookup(
        rows, lookup_df, ["key"], how, match_nulls=match_nulls
    )
    assert collect_multiset(actual_df) == collect_multiset(
        lookup(rows, lookup_df, ["key"], how, match_nulls=match_nulls)
    )


def test_duplicate_keys_are_never_classified_as_unique(rows):
    candidate_keys, unique_keys = (
        collect_multiset(df, "key")
        for df in sieve.split_candidate_duplicates(rows, ["key"])
    )
    assert candidate_keys + unique_keys == collect_multiset(rows, "key")
    assert set(unique_keys.values()) == {1} and not candidate_keys & unique_keys


def test_mismatched_key_types_are_rejected(spark):
    with pytest.raises(ValueError, match="different types"):
        sieve.split_candidate_matches(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_guid_to_binary_avoids_collisions(spark):
    guid = "6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a6a"
    values = [
        guid,
        guid.upper(),
        guid.replace("-", ""),
        "j" * 16,
        "j" * 16 + "~",
        "j",
        "",
        None,
    ]
    keys_df = spark.createDataFrame(
        [(value,) for value in values], "key string"
    ).select(guid_to_binary("key"))
    assert keys_df.distinct().count() == len(values) and keys_df.first()[0] == b"j" * 16


@pytest.mark.parametrize(
    "key, found", [(None, (None, "null", 1)), ("a", ("a", "repeated", 2))]
)
def test_hash_prefilter_does_not_hide_primary_key_violations(spark, key, found):
    orders_df = spark.createDataFrame([("a",), ("b",), (key,)], "order_id string")
    assert collect_multiset(primary_key_violations(orders_df, DIM_ORDERS)) == {found: 1}


@pytest.mark.parametrize("told_by", [(), ["key"]])
def test_distinct_rows_matches_builtin_distinct(rows, told_by):
    rows = rows.withColumn("id", F.col("id") % 4 == 0)
    assert collect_multiset(sieve.distinct_rows(rows, told_by)) == collect_multiset(
        rows.distinct()
    )
