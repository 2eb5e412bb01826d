"""DuckDB reference queries that the tests use to verify the access report jobs."""

from tillhouse.functions.sql import count_where
from tillhouse.plans.sql import BUILT_TABLES

_IS_USER = "user_name NOT IN (SELECT role_name FROM role_members)"
_ON_TABLES = "JOIN catalog_tables ON object_name IN (table_name, '*')"

_REACHING_GRANTS = """(
    SELECT grantee AS user_name, object_name, privilege, true AS own FROM access_grants
    UNION ALL
    SELECT member_name, object_name, privilege, false
    FROM access_grants JOIN role_members ON grantee = role_name
)"""

EFFECTIVE_PERMISSIONS = f"""
SELECT user_name, table_name, privilege, bool_or(own) AS via_user, bool_or(NOT own) AS via_role
FROM {_REACHING_GRANTS} {_ON_TABLES} WHERE {_IS_USER} GROUP BY ALL
"""

JUDGED_EVENTS = f"""(
    SELECT DISTINCT *, EXISTS (
        FROM {_REACHING_GRANTS} g {_ON_TABLES}
        WHERE g.user_name = e.user_name AND g.privilege = e.privilege
            AND catalog_tables.table_name = e.table_name
    ) AS granted
    FROM access_log e
)"""

ACCESS_AUDIT = f"SELECT * EXCLUDE (received_at) FROM {JUDGED_EVENTS}"

UNUSED_PERMISSIONS = f"""
SELECT user_name, table_name, privilege, count(DISTINCT event_id) AS earlier_uses,
       max(event_time) AS last_used
FROM ({EFFECTIVE_PERMISSIONS}) LEFT JOIN access_log USING (user_name, table_name, privilege)
GROUP BY ALL
HAVING (last_used > (SELECT max(event_time) - INTERVAL 30 DAY FROM access_log)) IS NOT TRUE
"""

NESTED_ROLE_PERMISSIONS = f"""
WITH RECURSIVE reach AS (
    SELECT user_name, user_name AS grantee, [user_name] AS path
    FROM (SELECT member_name AS user_name FROM role_members UNION SELECT grantee FROM access_grants)
    WHERE {_IS_USER}
    UNION ALL
    SELECT user_name, role_name, path || [role_name]
    FROM reach JOIN role_members ON grantee = member_name WHERE NOT list_contains(path, role_name)
)
SELECT user_name, table_name, privilege, (len(path) - 1)::INTEGER AS hops, grantee
FROM reach JOIN access_grants USING (grantee) {_ON_TABLES}
QUALIFY row_number() OVER (PARTITION BY user_name, table_name, privilege ORDER BY hops, grantee) = 1
"""

APPLY_PRODUCT_EDITS = f"""{BUILT_TABLES}, edits AS (
    SELECT DISTINCT *, user_name IN (
        SELECT user_name FROM {_REACHING_GRANTS}
        WHERE privilege = 'update' AND object_name IN ('dim_products', '*')
    ) AS permitted
    FROM product_edits
), applied AS (
    SELECT * FROM edits WHERE permitted AND length(product_name) <= 255
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY edited_at DESC, edit_id DESC) = 1
), denials AS (
    SELECT product_id, {count_where("NOT permitted")} AS denied FROM edits GROUP BY product_id
)
SELECT product_id, p.product_name AS old_name,
       coalesce(a.product_name, p.product_name) AS product_name,
       edit_id AS applied_edit_id, coalesce(denied, 0) AS denied_edits
FROM dim_products p LEFT JOIN applied a USING (product_id) LEFT JOIN denials USING (product_id)
"""
