"""DuckDB reference queries that the tests use to verify the migration jobs' results."""

from __future__ import annotations

from tillhouse.access.sql import APPLY_PRODUCT_EDITS
from tillhouse.functions.sql import (
    DISTINCT_LINES,
    RETURNED_ORDER_IDS,
    round_to_cents,
    truncate_to_month,
    to_percent,
    count_where,
    union_all,
    total,
    total_or_zero,
)
from tillhouse.maintenance.sql import MERGE_ORDER_CHANGES
from tillhouse.plans.sql import BUILT_TABLES
from tillhouse.quality.sql import (
    DUPLICATE_CUSTOMER_GROUPS,
    FILL_MISSING_LABELS,
    LINES_WITH_POSTAL_CODES,
    RESPELLED_LINES,
)
from tillhouse.sources.sql import LOAD_LOOKUP_CSV, LOAD_QUOTED_CSV, REDELIVERED_FILES

# Per table: primary key, columns limited to 25 characters, and foreign keys. These are declared
# independently of the library's schema so that the tests catch mistakes in it.
_RULES = {
    "dim_people": ("region_id", [], []),
    "dim_products": ("product_id", ["product_id"], []),
    "dim_customers": ("customer_id", ["first_name", "last_name"], []),
    "dim_customer_details": ("customer_details_id", [], ["customer_id", "region_id"]),
    "dim_orders": (
        "order_id",
        ["product_id"],
        ["customer_id", "product_id", "customer_details_id", "region_id"],
    ),
    "fact_order_sales": (
        "order_sales_id",
        ["product_id"],
        ["order_id", "product_id", "region_id"],
    ),
}
_PARENT_OF = {key: table for table, (key, _, _) in _RULES.items()}


def _validated_table_sql(table: str, parents: str = "") -> str:
    """Return SQL adding three violation flags to a table. ``parents`` prefixes its parent names."""
    key, length_limited_columns, foreign_keys = _RULES[table]
    too_long = [f"length({name}) > 25" for name in length_limited_columns]
    orphan = [
        f"t.{name} IS NOT NULL AND NOT EXISTS "
        f"(FROM {parents}{_PARENT_OF[name]} p WHERE p.{name} = t.{name})"
        for name in foreign_keys
    ]
    return f"""(
        SELECT *, {key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1 AS bad_key,
               ({" OR ".join([*too_long, "false"])}) IS TRUE AS too_long,
               {" OR ".join([*orphan, "false"])} AS orphan
        FROM {table} t
    )"""


PUBLISHED_TABLES = BUILT_TABLES + "".join(f""", published_{table} AS (
        SELECT * EXCLUDE (bad_key, too_long, orphan) FROM {_validated_table_sql(table, "published_")}
        WHERE NOT (bad_key OR too_long OR orphan)
    )""" for table in _RULES)

MIGRATE_WAREHOUSE = PUBLISHED_TABLES + union_all(
    f"""SELECT '{table}' AS table_name, built AS built_rows, built - published AS quarantined_rows,
           published AS published_rows
    FROM (
        SELECT count(*) AS built, (SELECT count(*) FROM published_{table}) AS published
        FROM {table}
    )"""
    for table in _RULES
)

MIGRATE_CLEANED = f"""
WITH respelled AS ({RESPELLED_LINES}), filled AS (
    WITH stg_orders AS (FROM respelled) SELECT * EXCLUDE (was_filled)
    FROM ({LINES_WITH_POSTAL_CODES})
), labelled AS (
    WITH stg_orders AS (FROM respelled)
    FROM stg_customer_labels UNION ALL BY NAME FROM ({FILL_MISSING_LABELS})
)
SELECT * FROM (
    WITH stg_orders AS (FROM filled), stg_customer_labels AS (FROM labelled)
    FROM ({MIGRATE_WAREHOUSE})
)
"""


def _constraints(table: str) -> list[tuple[str, str, str]]:
    """Return a (violation type, column, SQL predicate) tuple for each constraint on a table."""
    key, length_limited_columns, foreign_keys = _RULES[table]
    duplicate_keys = f"(SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"
    parents = {
        name: f"(SELECT {name} FROM published_{_PARENT_OF[name]})"
        for name in foreign_keys
    }
    return [
        ("null_key", key, f"{key} IS NULL"),
        ("repeated_key", key, f"{key} IN {duplicate_keys}"),
        *(
            ("too_long", name, f"length({name}) > 25")
            for name in length_limited_columns
        ),
        *(
            ("orphan", k, f"{k} IS NOT NULL AND {k} NOT IN {keys}")
            for k, keys in parents.items()
        ),
    ]


QUARANTINE_SUMMARY = PUBLISHED_TABLES + union_all(
    f"""SELECT '{table}' AS table_name, '{violation}' AS violation, '{column}' AS column_name,
           count(*) AS row_count
    FROM {table} WHERE {condition} HAVING count(*) > 0"""
    for table in _RULES
    for violation, column, condition in _constraints(table)
)

_VIOLATIONS = union_all(f"""SELECT '{table}' AS table_name, count(*) AS built_rows,
           {count_where("bad_key")} AS bad_key_rows, {count_where("too_long")} AS too_long_rows,
           {count_where("orphan")} AS orphan_rows
    FROM {_validated_table_sql(table)}""" for table in _RULES)
MIGRATE_STRICT = f"""{BUILT_TABLES}
SELECT *, sum(bad_key_rows + too_long_rows + orphan_rows) OVER () = 0 AS published
FROM ({_VIOLATIONS})
"""

REHEARSE_RESTART = f"""
SELECT table_name, if(table_name IN ('dim_orders', 'fact_order_sales'), 2, 1) AS built_in_run,
       published_rows, 0::BIGINT AS orphan_rows
FROM ({MIGRATE_WAREHOUSE})
"""

# Excludes order_sales_id and product_id, whose values are generated by the migration.
LOSSLESS_LINES = f"""
SELECT row_id, order_date, ship_date, ship_mode, customer_id, city, state, postal_code,
       product_name, {round_to_cents("sales")} AS sales, quantity,
       {to_percent("discount")} AS discount_rate_pct, {round_to_cents("profit")} AS profit,
       if(order_id IN {RETURNED_ORDER_IDS}, 'Yes', 'No') AS is_returned
FROM {DISTINCT_LINES}
"""

_DATED_FACTS = "published_fact_order_sales JOIN published_dim_orders USING (order_id)"

REBUILD_FACT_TABLE = f"""{PUBLISHED_TABLES}
SELECT year(order_date)::INTEGER AS order_year, count(*) AS fact_rows,
       {total("sales")} AS sales, {total("profit")} AS profit
FROM {_DATED_FACTS} GROUP BY ALL
"""

_SIZES = PUBLISHED_TABLES + union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS size,
           (SELECT count(*) FROM {table}) AS built,
           {total("sales") if table == "fact_order_sales" else "NULL"} AS sales
    FROM published_{table}""" for table in _RULES
)
REFRESH_WAREHOUSE = f"""
WITH merged AS ({MERGE_ORDER_CHANGES})
SELECT table_name, earlier.size AS rows_before, later.size AS rows_after,
       later.sales::DECIMAL(29, 4) AS sales_after
FROM ({_SIZES}) earlier
JOIN (WITH stg_orders AS (FROM merged) FROM ({_SIZES})) later USING (table_name)
"""

ONBOARD_BRANCHES = f"""
WITH copies AS ({REDELIVERED_FILES}), new_lookups AS (
    FROM ({LOAD_LOOKUP_CSV}) ANTI JOIN copies USING (file_name)
), known_names AS (
    SELECT DISTINCT product_name AS name FROM stg_orders
), all_orders AS (
    FROM stg_orders UNION ALL
    SELECT * EXCLUDE (file_name, line_no) REPLACE (coalesce(
        (SELECT name FROM known_names WHERE name = l.product_name),
        (SELECT min(name) FROM known_names WHERE replace(name, ',', '_') = l.product_name),
        l.product_name
    ) AS product_name)
    FROM ({LOAD_QUOTED_CSV}) l ANTI JOIN copies USING (file_name)
), all_returns AS (
    FROM stg_returns UNION ALL SELECT returned, order_id FROM new_lookups WHERE sheet = 'returns'
), all_people AS (
    FROM stg_people UNION ALL
    SELECT DISTINCT regional_manager, region FROM new_lookups ANTI JOIN stg_people USING (region)
    WHERE region IS NOT NULL
), all_labels AS (
    FROM stg_customer_labels UNION ALL
    SELECT DISTINCT customer_id, first_name, last_name, gender_label
    FROM new_lookups ANTI JOIN stg_customer_labels USING (customer_id)
    WHERE customer_id IS NOT NULL
)
SELECT table_name, earlier.size AS rows_before, later.size AS rows_after,
       later.built - later.size AS quarantined_after, later.sales::DECIMAL(29, 4) AS sales_after
FROM ({_SIZES}) earlier
JOIN (
    WITH stg_orders AS (FROM all_orders), stg_returns AS (FROM all_returns),
         stg_people AS (FROM all_people), stg_customer_labels AS (FROM all_labels)
    FROM ({_SIZES})
) later USING (table_name)
"""

KEEP_PRODUCT_RENAMES = f"""
WITH merged AS ({MERGE_ORDER_CHANGES}), renamed AS (
    SELECT old_name AS source_name, product_name AS new_name, applied_edit_id
    FROM ({APPLY_PRODUCT_EDITS})
    SEMI JOIN ({PUBLISHED_TABLES} FROM published_dim_products) USING (product_id)
), refreshed AS (
    WITH stg_orders AS (FROM merged) FROM ({PUBLISHED_TABLES}
        SELECT product_id, product_name AS source_name, count(order_sales_id) AS fact_rows,
               {total("sales")} AS sales
        FROM published_dim_products LEFT JOIN published_fact_order_sales USING (product_id)
        GROUP BY ALL
    )
)
SELECT product_id, source_name, coalesce(new_name, source_name) AS product_name, applied_edit_id,
       fact_rows, sales
FROM refreshed LEFT JOIN renamed USING (source_name)
"""

MERGE_DUPLICATE_CUSTOMERS = f"""{PUBLISHED_TABLES}, owners AS (
    SELECT customer_id,
           min(customer_id) OVER (PARTITION BY coalesce(master_id, customer_id)) AS survivor
    FROM published_dim_customers LEFT JOIN ({DUPLICATE_CUSTOMER_GROUPS}) USING (customer_id)
), addresses AS (
    SELECT DISTINCT survivor, country, city, state, postal_code, region_id
    FROM published_dim_customer_details JOIN owners USING (customer_id)
), moved AS (
    SELECT survivor, order_id FROM published_dim_orders JOIN owners USING (customer_id)
)
SELECT customer_id, first_name, last_name,
       (SELECT count(*) - 1 FROM owners WHERE survivor = c.customer_id) AS merged_customers,
       (SELECT count(*) FROM addresses WHERE survivor = c.customer_id) AS address_count,
       (SELECT count(*) FROM moved WHERE survivor = c.customer_id) AS order_count,
       (SELECT {total("sales")} FROM moved JOIN published_fact_order_sales USING (order_id)
        WHERE survivor = c.customer_id) AS sales
FROM published_dim_customers c WHERE customer_id IN (SELECT survivor FROM owners)
"""

# Excludes bytes_freed, which depends on the file encoding.
RECLAIMED_TABLES = f"""
SELECT table_name, false AS is_dropped, rows_after AS rows_before, rows_after,
       0::BIGINT AS unused_files
FROM ({REFRESH_WAREHOUSE})
UNION ALL
""" + union_all(
    f"{BUILT_TABLES} SELECT '{table}', true, count(*), 0, 0 FROM {table}"
    for table in ("stg_orders", "stg_returns", "stg_people", "order_returns")
)

_LINE_KEY = (
    "customer_details_id order_date ship_date ship_mode customer_id product_id".split()
)
TRACE_SOURCE_LINES = f"""{PUBLISHED_TABLES}, keyed_lines AS MATERIALIZED (
    SELECT s.* REPLACE (p.product_id AS product_id), customer_details_id
    FROM (SELECT *, row_number() OVER () AS line FROM {DISTINCT_LINES}) s
    LEFT JOIN dim_products p USING (product_name)
    LEFT JOIN dim_customer_details USING (customer_id, postal_code)
), traced AS (
    SELECT l.*, o.order_id AS published_id, order_sales_id,
           count(order_sales_id) OVER (PARTITION BY order_sales_id) AS sharing
    FROM keyed_lines l
    LEFT JOIN published_dim_orders o
        ON {" AND ".join(f"l.{name} IS NOT DISTINCT FROM o.{name}" for name in _LINE_KEY)}
    LEFT JOIN published_fact_order_sales f
        ON f.order_id = if(
            {" AND ".join(f"l.{name} IS NOT NULL" for name in _LINE_KEY)}, o.order_id, NULL
        )
        AND f.sales IS NOT DISTINCT FROM {round_to_cents("l.sales")}
        AND f.quantity IS NOT DISTINCT FROM l.quantity
        AND f.discount_rate_pct IS NOT DISTINCT FROM {to_percent("l.discount")}
        AND f.profit IS NOT DISTINCT FROM {round_to_cents("l.profit")}
)
SELECT row_id, order_id, customer_id, product_name, sales, count(*) AS built_orders,
       count(published_id) AS published_orders, count(order_sales_id) AS fact_rows,
       CASE WHEN published_orders = 0 THEN 'quarantined'
            WHEN fact_rows = 0 THEN 'measures_lost'
            WHEN fact_rows > 1 THEN 'multiplied'
            WHEN max(sharing) > 1 THEN 'merged'
            ELSE 'intact' END AS outcome
FROM traced GROUP BY line, row_id, order_id, customer_id, product_name, sales
"""

REGION_ROW_COUNTS = BUILT_TABLES + union_all(
    f"""SELECT '{table}' AS table_name, region_id, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) DESC, region_id))::INTEGER AS position
    FROM {table} GROUP BY region_id""" for table in ("dim_orders", "fact_order_sales")
)

CHECK_PRIMARY_KEYS = BUILT_TABLES + union_all(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value,
           if({key} IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, (key, _, _) in _RULES.items()
)

CHECK_FOREIGN_KEYS = BUILT_TABLES + union_all(
    f"""SELECT '{table}' AS child_table, '{key}' AS key_column, '{_PARENT_OF[key]}' AS parent_table,
           count(*) - count(c.{key}) AS null_rows, count(c.{key}) AS checked_rows,
           count(c.{key}) - count(p.{key}) AS orphan_rows,
           count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS orphan_keys
    FROM {table} c LEFT JOIN (SELECT DISTINCT {key} FROM {_PARENT_OF[key]}) p ON c.{key} = p.{key}
    """
    for table, (_, _, foreign_keys) in _RULES.items()
    for key in foreign_keys
)

RECONCILE_RETURN_FLAGS = f"""{BUILT_TABLES}
SELECT order_id, o.order_date, o.customer_id, o.product_id, is_returned, returned,
       if(is_returned = returned, 'YES', 'NO') AS checking
FROM order_returns JOIN dim_orders o USING (order_id)
"""

RECONCILE_SALES_TOTALS = f"""{PUBLISHED_TABLES}
SELECT {truncate_to_month("order_date")} AS order_month,
       {count_where("NOT is_fact")} AS source_rows, {count_where("is_fact")} AS fact_rows,
       {total_or_zero("if(is_fact, NULL, sales)")} AS source_sales,
       {total_or_zero("if(is_fact, sales, NULL)")} AS fact_sales,
       (fact_sales - source_sales)::DECIMAL(29, 4) AS sales_difference,
       source_rows = fact_rows AND source_sales = fact_sales AS matches
FROM (
    SELECT order_date, {round_to_cents("sales")} AS sales, false AS is_fact FROM {DISTINCT_LINES}
    UNION ALL
    SELECT order_date, sales, true FROM {_DATED_FACTS}
)
GROUP BY 1
"""
