"""Lookup joins and multi-table unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.predicates import all_not_null


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys`` in a way that tolerates data skew.

    ``how`` is left, inner, semi or anti. Null keys match only if ``match_nulls`` is set.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``df``, unless the join shares its shuffle with an upstream or
    downstream aggregation on the same keys. A null-safe join always gets its own shuffle, so it
    is used regardless of ``match_nulls``. When nulls must not match, null keys are filtered out
    of ``lookup_df`` first.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if not match_nulls:
        lookup_df = lookup_df.where(all_not_null(*join_keys))
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def enrich(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join each (lookup table, join keys) pair in order.

    Unmatched rows get nulls, and rows with multiple matches fan out to one row per match.
    """
    for lookup_df, join_keys in lookups:
        df = lookup(df, lookup_df, join_keys)
    return df


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    num_salts: int,
) -> DataFrame:
    """Run a salted left join, hashing ``salt_by`` to split each key into ``num_salts`` buckets.

    Use this for skew that AQE won't handle: stateful streams, where AQE is disabled, and keys
    with few input rows but high fan-out.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_keys = [*join_keys, "_salt"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might
    # otherwise broadcast the replicated table.
    joined_df = salted_df.repartition(num_partitions, *salted_keys).join(
        replicated_df.hint("merge"), salted_keys, "left"
    )
    return joined_df.select(*df.columns, *lookup_df.drop(*join_keys).columns)


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across all cluster cores before a step with high fan-out.

    AQE sizes tasks by their input, so it would give such a step too few partitions.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are set to null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
