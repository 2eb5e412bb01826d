"""Resolve role, user and schema-wide grants into permissions per user and table.

A role is any principal that has members; every other member or grantee is a user. Grants are
additive.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.joins import lookup
from tillhouse.schema import ACCESS_GRANTS, CATALOG_TABLES, ROLE_MEMBERS
from tillhouse.sources.extracts import read_table
from tillhouse.sources.staging import stage

TABLE_WILDCARD = "*"
PRIVILEGE_COLUMNS = ["table_name", "privilege"]
PERMISSION_COLUMNS = ["user_name", *PRIVILEGE_COLUMNS]


class Policy(NamedTuple):
    members: DataFrame
    grants: DataFrame
    catalog: DataFrame


def read_policy(spark: SparkSession, data_dir: str) -> Policy:
    tables = (ROLE_MEMBERS, ACCESS_GRANTS, CATALOG_TABLES)
    return Policy(*(read_table(spark, data_dir, table) for table in tables))


def resolve_table_grants(policy: Policy) -> DataFrame:
    """Expand grants to (grantee, table, privilege) rows, ignoring grants on unknown tables."""
    object_names = F.explode(F.array("table_name", F.lit(TABLE_WILDCARD)))
    catalog_objects = policy.catalog.select(
        "table_name", object_names.alias("object_name")
    )
    return lookup(policy.grants, catalog_objects, ["object_name"], "inner").select(
        "grantee", *PRIVILEGE_COLUMNS
    )


def resolve_principal_permissions(policy: Policy) -> DataFrame:
    """Return each user's and role's own permissions (``via_user``) and those of its direct roles."""
    grants = resolve_table_grants(policy)
    direct = grants.select(
        F.col("grantee").alias("user_name"),
        *PRIVILEGE_COLUMNS,
        F.lit(True).alias("own"),
    )
    memberships = policy.members.withColumnRenamed("role_name", "grantee")
    inherited = lookup(memberships, grants, ["grantee"], "inner").select(
        F.col("member_name").alias("user_name"),
        *PRIVILEGE_COLUMNS,
        F.lit(False).alias("own"),
    )
    return (
        direct.unionByName(inherited)
        .groupBy(*PERMISSION_COLUMNS)
        .agg(
            F.bool_or("own").alias("via_user"),
            F.bool_or(~F.col("own")).alias("via_role"),
        )
    )


def resolve_direct_permissions(policy: Policy) -> DataFrame:
    """Return each user's permissions without resolving nested roles."""
    return _exclude_roles(resolve_principal_permissions(policy), policy)


def resolve_inherited_permissions(policy: Policy) -> DataFrame:
    """Return each user's permissions, including nested roles, with the nearest ``grantee``.

    Users far outnumber roles, so permissions are resolved among roles first and then propagated
    to users in a single join.
    """
    grants = resolve_table_grants(policy).withColumns(
        {"user_name": F.col("grantee"), "hops": F.lit(0)}
    )
    edges = policy.members.withColumn("step", F.lit(1))
    role_permissions = _resolve_role_permissions(
        lookup(grants, _get_roles(policy, "user_name"), ["user_name"], "semi"),
        lookup(edges, _get_roles(policy, "member_name"), ["member_name"], "semi"),
    )
    return _exclude_roles(
        _keep_nearest_grantee(
            _propagate_permissions(role_permissions, edges).unionByName(grants)
        ),
        policy,
    )


def _resolve_role_permissions(
    permissions: DataFrame, role_edges: DataFrame
) -> DataFrame:
    """Propagate permissions through the role graph until they converge.

    Only the nearest grantee is kept, so this terminates even with cycles. Paths are compressed on
    each iteration, so a chain of n roles takes about log n iterations.
    """
    max_path_length = role_edges.count()
    while True:
        current = permissions.withColumn("improved", F.lit(False))
        candidates = _propagate_permissions(permissions, role_edges).withColumn(
            "improved", F.lit(True)
        )
        nearest = _keep_nearest_grantee(current.unionByName(candidates), "improved")
        compressed_edges = _compress_role_paths(role_edges).where(
            F.col("step") <= max_path_length
        )
        actions = [partial(stage, nearest), partial(stage, compressed_edges)]
        permissions, role_edges = run_concurrently(permissions.sparkSession, actions)
        if permissions.where("improved").isEmpty():
            return permissions


def _compress_role_paths(role_edges: DataFrame) -> DataFrame:
    """Redirect edges from each single-parent role to its parent, preserving the edge count.

    This is safe because members have just inherited all of the role's current permissions, and
    any it gains later must come from that parent.
    """
    single_parent_roles = (
        role_edges.groupBy("member_name")
        .agg(F.min("role_name"), F.min("step"), F.count("*").alias("parents"))
        .where(F.col("parents") == 1)
        .toDF("role_name", "parent", "further", "parents")
    )
    return lookup(role_edges, single_parent_roles, ["role_name"]).select(
        F.coalesce("parent", "role_name").alias("role_name"),
        "member_name",
        (F.col("step") + F.coalesce("further", F.lit(0))).alias("step"),
    )


def _propagate_permissions(permissions: DataFrame, edges: DataFrame) -> DataFrame:
    inherited = lookup(
        edges,
        permissions.withColumnRenamed("user_name", "role_name"),
        ["role_name"],
        "inner",
    )
    hops = (F.col("hops") + F.col("step")).alias("hops")
    return inherited.select(
        F.col("member_name").alias("user_name"), *PRIVILEGE_COLUMNS, hops, "grantee"
    )


def _keep_nearest_grantee(permissions: DataFrame, *tie_breakers: str) -> DataFrame:
    source = F.min(F.struct("hops", "grantee", *tie_breakers)).alias("source")
    return (
        permissions.groupBy(*PERMISSION_COLUMNS)
        .agg(source)
        .select(*PERMISSION_COLUMNS, "source.*")
    )


def _get_roles(policy: Policy, column: str) -> DataFrame:
    return policy.members.select(F.col("role_name").alias(column)).distinct()


def _exclude_roles(permissions: DataFrame, policy: Policy) -> DataFrame:
    return lookup(permissions, _get_roles(policy, "user_name"), ["user_name"], "anti")
