"""DuckDB reference queries that produce the expected results for the data quality job tests."""

from __future__ import annotations

from tillhouse.functions.sql import (
    DISTINCT_LINES,
    RETURNED_ORDER_IDS,
    first_name,
    last_name,
    count_where,
    union_all,
    total,
)
from tillhouse.quality.cleaning import SPELLED_COLUMNS
from tillhouse.quality.profiling import DEPENDENCIES
from tillhouse.schema import STG_ORDERS

_NAMED_LINES = f"""(
    SELECT *, {first_name("customer_name")} AS first_name, {last_name("customer_name")} AS last_name
    FROM stg_orders
)"""


def domain_counts(table: str, max_lengths: dict[str, int], mandatory: set[str]) -> str:
    return union_all(f"""SELECT '{name}' AS column_name, {max_length} AS max_length,
               {count_where(f"length({name}) > {max_length}")} AS too_long_rows,
               count(*) - count({name}) AS null_rows, max(length({name}))::INTEGER AS longest,
               too_long_rows = 0 AND (null_rows = 0 OR {name not in mandatory}) AS passed
        FROM {table}""" for name, max_length in max_lengths.items())


CHECK_COLUMN_DOMAINS = domain_counts(
    _NAMED_LINES,
    {
        "product_name": 255,
        **dict.fromkeys(("product_id", "ship_mode", "first_name", "last_name"), 25),
        **dict.fromkeys(("customer_id", "segment", "country", "city", "state"), 20),
        **dict.fromkeys(("category", "subcategory"), 20),
        "region": 15,
    },
    mandatory={"product_id", "customer_id"},
)

PROFILE_EXTRACT = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_rows, count(DISTINCT v) AS distinct_values,
           coalesce(max(copies), 0) AS top_rows,
           min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS copies FROM stg_orders)"""
    for name in STG_ORDERS.columns
)

CHECK_DEPENDENCIES = union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
           {determinant}::VARCHAR AS determinant_value, count(*) AS value_count,
           sum(n)::BIGINT AS row_count, (sum(n) - max(n))::BIGINT AS minority_rows
    FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM stg_orders GROUP BY ALL)
    WHERE {determinant} IS NOT NULL GROUP BY {determinant} HAVING count(*) > 1"""
    for determinant, dependent in DEPENDENCIES
)

UNMATCHED_LOOKUP_KEYS = union_all(
    f"""SELECT '{table}' AS lookup_table, {key} AS key_value,
           CASE WHEN used IS NULL THEN 'unused' WHEN listed > 1 THEN 'repeated'
                WHEN listed IS NULL AND {table != "stg_returns"} THEN 'missing' END AS problem,
           coalesce(used, 0) AS order_rows, coalesce(listed, 0) AS lookup_rows
    FROM (SELECT {key}, count(*) AS used FROM stg_orders GROUP BY ALL)
    FULL JOIN (SELECT {key}, count(*) AS listed FROM {table} GROUP BY ALL) USING ({key})
    WHERE key_value IS NOT NULL AND problem IS NOT NULL"""
    for table, key in (
        ("stg_returns", "order_id"),
        ("stg_people", "region"),
        ("stg_customer_labels", "customer_id"),
    )
)

CUSTOMER_NAME_REVIEW = f"""
SELECT DISTINCT customer_id, customer_name, first_name, last_name,
       CASE WHEN last_name IS NULL THEN 'no_last_name'
            WHEN first_name = '' THEN 'no_first_name'
            WHEN last_name LIKE '% %' THEN 'extra_space' END AS issue,
       customer_id IN (
           SELECT customer_id FROM name_corrections
           GROUP BY customer_id HAVING arg_max(last_name IS NOT NULL, correction_id)
       ) AS corrected
FROM {_NAMED_LINES} WHERE customer_id IS NOT NULL AND issue IS NOT NULL
"""

VALIDATE_ORDER_LINES = """
SELECT row_id, order_id, customer_id, product_id, concat_ws(
    ',',
    CASE WHEN row_id IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
         OR product_name IS NULL THEN 'missing_key' END,
    CASE WHEN order_date IS NULL OR ship_date IS NULL OR ship_mode IS NULL OR postal_code IS NULL
         OR region IS NULL THEN 'missing_join_field' END,
    CASE WHEN sales IS NULL OR quantity IS NULL OR discount IS NULL OR profit IS NULL
         THEN 'missing_measure' END,
    CASE WHEN ship_date < order_date THEN 'ships_before_order' END,
    CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN sales < 0 THEN 'negative_sales' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'bad_discount' END
) AS reasons
FROM stg_orders WHERE reasons <> ''
"""

DUPLICATE_LINES = f"""
SELECT order_id, customer_id, product_id, product_name, sales, count(*) AS copies,
       count(DISTINCT row_id) AS row_ids, min(row_id) AS kept_row_id,
       (sum(sales) - sales)::DECIMAL(29, 4) AS surplus_sales
FROM stg_orders GROUP BY {", ".join(STG_ORDERS.columns[1:])} HAVING count(*) > 1
"""

AMBIGUOUS_ADDRESSES = f"""
SELECT customer_id, postal_code, count(DISTINCT [country, city, state, region]) AS address_count,
       count(*) AS line_count, {total("s.sales")} AS sales,
       (sum(s.sales) * (address_count - 1))::DECIMAL(29, 4) AS sales_at_risk
FROM {DISTINCT_LINES} s WHERE customer_id IS NOT NULL AND postal_code IS NOT NULL
GROUP BY customer_id, postal_code HAVING address_count > 1
"""

_SAME_ORDER = "order_date, ship_date, ship_mode, customer_id, product_name, postal_code"
MERGED_SOURCE_ORDERS = f"""
SELECT {_SAME_ORDER}, order_id, count(*) OVER w AS order_count,
       min(order_id) OVER w AS first_order_id, is_returned,
       count(DISTINCT is_returned) OVER w = 2 AS flags_conflict
FROM (
    SELECT DISTINCT {_SAME_ORDER}, order_id, order_id IN {RETURNED_ORDER_IDS} AS is_returned
    FROM stg_orders WHERE order_id IS NOT NULL
)
WINDOW w AS (PARTITION BY {_SAME_ORDER}) QUALIFY order_count > 1
"""

STANDARDIZE_SPELLINGS = union_all(
    f"""SELECT '{name}' AS column_name, spelling, first_value(spelling) OVER w AS standard_spelling,
           row_count, first_value(row_count) OVER w AS standard_rows
    FROM (SELECT {name} AS spelling, count(*) AS row_count FROM stg_orders GROUP BY ALL)
    WINDOW w AS (
        PARTITION BY lower(trim(regexp_replace(spelling, '[ \\t\\xa0]+', ' ', 'g'), ' '))
        ORDER BY row_count DESC, spelling
    )
    QUALIFY spelling <> standard_spelling"""
    for name in SPELLED_COLUMNS
)

_STANDARDS = ", ".join(f"""coalesce(
        (SELECT standard_spelling FROM variants WHERE (column_name, spelling) = ('{name}', {name})),
        {name}
    ) AS {name}""" for name in SPELLED_COLUMNS)
RESPELLED_LINES = f"""
WITH variants AS ({STANDARDIZE_SPELLINGS}) SELECT * REPLACE ({_STANDARDS}) FROM stg_orders
"""

LINES_WITH_POSTAL_CODES = """
SELECT s.* REPLACE (coalesce(s.postal_code, code) AS postal_code),
       s.postal_code IS NULL AND code IS NOT NULL AS was_filled
FROM stg_orders s LEFT JOIN (
    SELECT customer_id, country, state, city, min(postal_code) AS code
    FROM stg_orders GROUP BY ALL HAVING count(DISTINCT postal_code) = 1
) USING (customer_id, country, state, city)
"""

FILL_POSTAL_CODES = f"""
SELECT row_id, order_id, customer_id, state, city, postal_code, was_filled
FROM ({LINES_WITH_POSTAL_CODES})
"""

FILL_MISSING_LABELS = """
WITH unlabelled AS (
    SELECT customer_id, split_part(trim(min(customer_name), ' '), ' ', 1) AS first_name
    FROM stg_orders ANTI JOIN stg_customer_labels USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
), votes AS (
    SELECT lower(first_name) AS name, gender_label AS choice, count(*) AS n,
           max(count(*)) OVER (PARTITION BY lower(first_name)) AS most
    FROM (SELECT DISTINCT * FROM stg_customer_labels) WHERE gender_label IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, first_name,
       if(count(*) FILTER (WHERE n = most) = 1, arg_max(choice, n), 'Unknown') AS gender_label,
       coalesce(max(n), 0) AS top_votes, coalesce(sum(n), 0)::BIGINT AS total_votes
FROM unlabelled LEFT JOIN votes ON lower(first_name) = name GROUP BY customer_id, first_name
"""

_LEAST_REACHED = """
reach AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), least_reached AS (
    SELECT a AS id, min(b) AS leader FROM reach GROUP BY a
)"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT product_id, product_name FROM stg_orders
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
), links AS (
    SELECT DISTINCT x.product_id AS a, y.product_id AS b
    FROM pairs x JOIN pairs y USING (product_name)
), {_LEAST_REACHED}
SELECT product_id, product_name, leader AS group_id,
       count(DISTINCT product_id) OVER (PARTITION BY leader) AS id_count,
       count(DISTINCT product_name) OVER (PARTITION BY leader) AS name_count
FROM pairs JOIN least_reached ON product_id = id
"""

# DuckDB computes edit distance in bytes, so compare substrings around each character instead.
DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE registrations AS (
    SELECT DISTINCT customer_id, postal_code, lower(trim(customer_name, ' ')) AS name
    FROM stg_orders WHERE name <> ''
), links AS (
    SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
    FROM registrations x JOIN registrations y USING (postal_code)
    WHERE a <> b AND abs(length(x.name) - length(y.name)) <= 1 AND list_bool_or([
        left(x.name, i) = left(y.name, i) AND (
            substr(x.name, i + 2) IN (substr(y.name, i + 1), substr(y.name, i + 2))
            OR substr(x.name, i + 1) = substr(y.name, i + 2)
        )
        FOR i IN range(length(x.name) + 1)
    ])
), {_LEAST_REACHED}
SELECT id AS customer_id, leader AS master_id, count(*) OVER (PARTITION BY leader) AS group_size
FROM least_reached
"""
