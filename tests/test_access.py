"""Permission and audit tests. All users, grants and log entries are synthetic."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from tests.samples import NOON, P1, P2, line, write_tables_with_defaults, write_tables
from tests.support import assert_job_matches_sql, collect_multiset, collect_column
from tillhouse.access import jobs, sql
from tillhouse.schema import DIM_PRODUCTS, WAREHOUSE
from tillhouse.sources.store import TableStore

CATALOG = [("dim_orders",), ("dim_products",)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.effective_permissions,
        jobs.nested_role_permissions,
        jobs.access_audit,
        jobs.unused_permissions,
        jobs.apply_product_edits,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, sql, data_dir)


def test_select_grant_does_not_allow_updates_or_unknown_users(spark, tmp_path, out_dir):
    attempts = [
        ("kim", "select"),
        ("kim", "update"),
        ("KIM", "select"),
        (None, "select"),
    ]
    input_dir = write_tables(
        tmp_path,
        catalog_tables=CATALOG,
        role_members=[("finance", "kim")],
        access_grants=[("finance", "dim_products", "select")],
        access_log=[
            (n, NOON, NOON, user, "dim_products", p)
            for n, (user, p) in enumerate(attempts)
        ],
    )
    jobs.access_audit(spark, input_dir, out_dir)
    assert collect_column(
        TableStore(spark, out_dir).read(jobs.DENIED_STATEMENTS), "event_id"
    ) == [1, 2, 3]


def test_effective_permissions_combine_role_and_direct_grants(spark, tmp_path):
    people, products, customers, details, orders, facts = (
        table.name for table in WAREHOUSE
    )
    teams = {
        "sales": (
            [details, customers, orders, products, facts],
            "insert update delete, update",
        ),
        "support": (
            [details, customers, orders],
            "insert update, insert, insert, insert",
        ),
        "management": (["*"], "update, , update"),
        "inventory": ([products, people, facts], "insert update, insert"),
        "finance": ([customers, orders, products, facts], "insert update"),
    }
    grants = [
        (team, table, "select")
        for team, (tables, _) in teams.items()
        for table in tables
    ]
    grants += [
        (f"{team}_{member}", table, privilege)
        for team, (tables, member_privileges) in teams.items()
        for member, privileges in enumerate(member_privileges.split(","))
        for privilege in privileges.split()
        for table in tables
    ]
    input_dir = write_tables(
        tmp_path,
        catalog_tables=[(table.name,) for table in WAREHOUSE],
        role_members=[
            (team, f"{team}_{member}") for team in teams for member in range(4)
        ],
        access_grants=grants,
    )
    privilege_counts = Counter(
        collect_column(jobs.effective_permissions(spark, input_dir), "privilege")
    )
    assert privilege_counts == {"select": 84, "update": 32, "insert": 27, "delete": 5}


def test_permissions_are_inherited_through_long_role_cycle(spark, tmp_path):
    roles = [f"role_{n:02d}" for n in range(17)]
    input_dir = write_tables(
        tmp_path,
        catalog_tables=CATALOG,
        role_members=[*zip(roles, roles[1:] + roles[:1]), (roles[-1], "kim")],
        access_grants=[(roles[0], "*", "select"), (roles[10], "dim_orders", "select")],
    )
    assert collect_multiset(jobs.nested_role_permissions(spark, input_dir)) == Counter(
        [
            ("kim", "dim_products", "select", 17, roles[0]),
            ("kim", "dim_orders", "select", 7, roles[10]),
        ]
    )


@pytest.mark.parametrize("role_count, extra_links", [(1000, 0), (120, 15), (40, 80)])
def test_nested_role_permissions_match_breadth_first_search(
    spark, tmp_path, role_count, extra_links
):
    rng = Random(role_count)
    roles = [f"role_{n}" for n in rng.sample(range(role_count), role_count)]
    users = [f"user_{n}" for n in range(30)]
    memberships = {
        *zip(roles, [*roles[1:], users[0]]),
        *((rng.choice(roles), u) for u in users),
    }
    memberships |= {(rng.choice(roles), rng.choice(roles)) for _ in range(extra_links)}
    grants = {(rng.choice(roles + users), "dim_orders", f"p{n % 6}") for n in range(20)}
    grants.add((roles[0], "dim_products", "select"))

    expected = {}
    for user in users:
        frontier, visited, hops = {user}, set(), 0
        while frontier:
            for grantee, table, privilege in sorted(
                g for g in grants if g[0] in frontier
            ):
                expected.setdefault((user, table, privilege), (hops, grantee))
            visited, hops = visited | frontier, hops + 1
            frontier = {
                role for role, member in memberships if member in frontier
            } - visited

    input_dir = write_tables(
        tmp_path,
        catalog_tables=CATALOG,
        role_members=list(memberships),
        access_grants=list(grants),
    )
    actual = collect_multiset(jobs.nested_role_permissions(spark, input_dir))
    assert actual == Counter(
        (*permission, *source) for permission, source in expected.items()
    )


def test_permission_last_used_exactly_thirty_days_ago_is_unused(spark, tmp_path):
    latest = NOON + timedelta(days=30)
    input_dir = write_tables(
        tmp_path,
        catalog_tables=CATALOG,
        access_grants=[("kim", "*", "select")],
        access_log=[
            (1, NOON, NOON, "kim", "dim_orders", "select"),
            (2, latest, latest, "kim", "dim_products", "select"),
        ],
    )
    unused_df = jobs.unused_permissions(spark, input_dir)
    assert collect_multiset(unused_df, "table_name", "earlier_uses", "last_used") == {
        ("dim_orders", 1, NOON): 1
    }


def test_product_edits_are_applied_or_quarantined_with_reason(spark, tmp_path, out_dir):
    edits_by_reason = {
        None: ("kim", P1, "Oak Desk"),
        "not_permitted": ("lou", P1, "My Desk"),
        "missing_name": ("kim", P1, None),
        "too_long": ("kim", P1, "n" * 256),
        "unknown_product": ("kim", P2, "Lamp"),
    }
    input_dir = write_tables_with_defaults(
        tmp_path,
        [line()],
        access_grants=[("kim", "*", "update")],
        product_edits=[
            (n, NOON, *edit) for n, edit in enumerate(edits_by_reason.values())
        ],
    )
    jobs.apply_product_edits(spark, input_dir, out_dir)
    store = TableStore(spark, out_dir)
    assert store.read("dim_products").schema == DIM_PRODUCTS.schema
    assert collect_column(store.read("dim_products"), "product_name") == ["Oak Desk"]
    quarantined = collect_multiset(
        store.read("product_edits_quarantine"), "edit_id", "reason"
    )
    assert quarantined == Counter(
        (n, reason) for n, reason in enumerate(edits_by_reason) if reason
    )
