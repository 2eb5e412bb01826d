"""DuckDB reference queries that the tests use to verify the maintenance jobs' results."""

from tillhouse.functions.sql import (
    DISTINCT_LINES,
    RETURNED_ORDER_IDS,
    truncate_to_month,
    to_percent,
    total,
)
from tillhouse.plans.sql import BUILT_TABLES
from tillhouse.schema import STG_ORDERS

_LINE = ", ".join(STG_ORDERS.columns)
_ADDRESS = "customer_id, country, city, state, postal_code, region_id"

LATEST_CHANGES = """(
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGE_ORDER_CHANGES = f"""
SELECT * FROM {DISTINCT_LINES} ANTI JOIN order_changes USING (row_id)
UNION ALL
SELECT {_LINE} FROM {LATEST_CHANGES} WHERE change_type <> 'delete'
"""

MERGE_AFTER_SCHEMA_CHANGE = f"""{BUILT_TABLES}
SELECT *, (SELECT min(region_id) FROM dim_people p WHERE p.region = s.region) AS region_id,
       if(order_id IN {RETURNED_ORDER_IDS}, 'Yes', 'No') AS is_returned
FROM ({MERGE_ORDER_CHANGES}) s
"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM c.{name} THEN '{name}' END"
    for name in STG_ORDERS.columns
)
DIFF_EXTRACT_VERSIONS = f"""
WITH compared AS (
    SELECT c.row_id, count(s.row_id) AS olds, bool_or(change_type <> 'delete') AS has_new,
           max(concat_ws(',', {_DIFFERENCES})) AS differences,
           coalesce(max(c.sales) FILTER (WHERE change_type <> 'delete'), 0)
               - coalesce(sum(s.sales), 0) AS delta
    FROM {LATEST_CHANGES} c LEFT JOIN {DISTINCT_LINES} s ON c.row_id = s.row_id
    GROUP BY c.row_id
)
SELECT row_id,
       CASE WHEN olds > 1 THEN 'ambiguous'
            WHEN olds = 0 AND has_new THEN 'added'
            WHEN olds = 1 AND NOT has_new THEN 'removed'
            WHEN olds = 1 AND differences <> '' THEN 'changed' END AS status,
       CASE WHEN status = 'changed' THEN differences END AS changed_columns,
       delta::DECIMAL(29, 4) AS sales_delta
FROM compared WHERE status IS NOT NULL
"""

APPEND_NEW_ADDRESSES = f"""{BUILT_TABLES}
SELECT *, false AS is_new FROM dim_customer_details
UNION ALL
SELECT 1999 + (SELECT count(*) FROM dim_customer_details)
           + row_number() OVER (ORDER BY {_ADDRESS}),
       *, true
FROM (
    SELECT {_ADDRESS} FROM order_changes JOIN dim_people USING (region)
    WHERE change_type <> 'delete'
    EXCEPT
    SELECT {_ADDRESS} FROM dim_customer_details
)
"""

UPSERT_CUSTOMERS = """
WITH earlier AS (
    SELECT * FROM stg_orders WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC, customer_name, segment
    )
), incoming AS (
    SELECT * FROM order_changes WHERE customer_id IS NOT NULL AND change_type <> 'delete'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    )
)
SELECT customer_id,
       if(change_id IS NULL, e.customer_name, i.customer_name) AS customer_name,
       if(change_id IS NULL, e.segment, i.segment) AS segment,
       CASE WHEN e.customer_id IS NULL THEN 'inserted'
            WHEN change_id IS NULL THEN 'unchanged'
            WHEN e.customer_name IS DISTINCT FROM i.customer_name THEN 'updated'
            WHEN e.segment IS DISTINCT FROM i.segment THEN 'updated'
            ELSE 'unchanged' END AS action
FROM earlier e FULL JOIN incoming i USING (customer_id)
"""

CUSTOMER_HISTORY = """
WITH days AS (
    SELECT * FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY row_id DESC, customer_name, segment
    )
), starts AS (
    SELECT * FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY row_number() OVER w = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
        OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_name, segment,
       order_date AS valid_from, lead(order_date) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
"""

SALES_BY_CUSTOMER_VERSION = f"""
SELECT s.customer_id, version, v.customer_name, v.segment, valid_from, valid_to,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       {total("sales")} AS sales, {total("profit")} AS profit, sum(quantity)::BIGINT AS quantity
FROM {DISTINCT_LINES} s LEFT JOIN ({CUSTOMER_HISTORY}) v
    ON s.customer_id = v.customer_id AND valid_from <= order_date
    AND order_date < coalesce(valid_to, 'infinity'::DATE)
GROUP BY ALL
"""

BACKFILL_REGION_COLUMN = f"""{BUILT_TABLES}
SELECT row_id, order_id, customer_id, region, sales,
       (SELECT min(region_id) FROM dim_people p WHERE p.region = s.region) AS region_id
FROM stg_orders s
"""

ALTER_COLUMN_TYPES = f"""
SELECT row_id, order_id,
       printf(if(s.postal_code < 0, '%d', '%05d'), s.postal_code) AS postal_code,
       sales, {to_percent("discount")} AS discount_rate_pct
FROM stg_orders s WHERE order_id IS NOT NULL
"""

REFRESH_MONTHLY_TOTALS = f"""
WITH touched AS (
    SELECT {truncate_to_month("order_date")} AS month FROM stg_orders SEMI JOIN order_changes USING (row_id)
    UNION
    SELECT {truncate_to_month("order_date")} FROM {LATEST_CHANGES} WHERE change_type <> 'delete'
), totals AS (
    SELECT {truncate_to_month("order_date")} AS order_month, region, count(*) AS line_count,
           {total("sales")} AS sales, {total("profit")} AS profit
    FROM ({MERGE_ORDER_CHANGES}) GROUP BY ALL
)
SELECT *, EXISTS (FROM touched WHERE month IS NOT DISTINCT FROM order_month) AS rewritten
FROM totals
"""
