"""Reference DuckDB SQL for the warehouse tables, used by the tests to verify job output.

The SQL omits the plans' optimisations: it builds orders first and joins lines back to them.
"""

from tillhouse.functions.sql import (
    round_to_cents,
    first_name,
    guid,
    last_name,
    to_percent,
    renumbered,
)

_LINE_KEY = (
    "customer_details_id, order_date, ship_date, ship_mode, customer_id, product_id"
)
_LISTING = "product_id, product_name, category, subcategory"

BUILT_TABLES = f"""
WITH dim_people AS (
    SELECT 100 + row_number() OVER (ORDER BY region, regional_manager) AS region_id,
           region, regional_manager
    FROM stg_people
), ranked_listings AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_id ORDER BY {_LISTING}) AS nth_of_id,
           row_number() OVER (PARTITION BY product_name ORDER BY {_LISTING}) AS nth_of_name
    FROM (SELECT DISTINCT {_LISTING} FROM stg_orders)
), dim_products AS (
    SELECT if(nth_of_id = 1, l.product_id, {renumbered("l.product_id")}) AS product_id,
           category, subcategory, product_name
    FROM ranked_listings l
    WHERE nth_of_name = 1 AND l.product_id IS NOT NULL AND product_name IS NOT NULL
), latest_corrections AS (
    SELECT * FROM name_corrections
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY customer_id)
), dim_customers AS (
    SELECT customer_id,
           if(correction_id IS NULL, {first_name("customer_name")}, fix.first_name) AS first_name,
           if(correction_id IS NULL, {last_name("customer_name")}, fix.last_name) AS last_name,
           gender_label AS gender, segment
    FROM (SELECT DISTINCT customer_id, customer_name, segment FROM stg_orders)
    JOIN stg_customer_labels USING (customer_id)
    LEFT JOIN latest_corrections fix USING (customer_id)
), dim_customer_details AS (
    SELECT 1999 + row_number() OVER (
               ORDER BY customer_id, country, city, state, postal_code, region_id
           ) AS customer_details_id,
           customer_id, country, city, state, postal_code, region_id
    FROM (SELECT DISTINCT customer_id, country, city, state, postal_code, region FROM stg_orders)
    JOIN dim_people USING (region)
), looked_up_lines AS (
    SELECT s.row_id, s.order_id, s.order_date, s.ship_date, s.ship_mode, s.customer_id,
           m.region_id, p.product_id, a.customer_details_id, r.returned,
           s.sales, s.quantity, s.discount, s.profit, a.city AS address_city
    FROM stg_orders s
    LEFT JOIN dim_products p USING (product_name)
    LEFT JOIN dim_customer_details a USING (customer_id, postal_code)
    LEFT JOIN (SELECT DISTINCT * FROM stg_returns) r USING (order_id)
    LEFT JOIN dim_people m USING (region)
), conformed_lines AS (
    SELECT DISTINCT * EXCLUDE (row_id) FROM looked_up_lines
), keyed_orders AS (
    SELECT {guid(*_LINE_KEY.split(", "))} AS order_id, {_LINE_KEY}, region_id
    FROM (SELECT DISTINCT {_LINE_KEY} FROM conformed_lines)
    LEFT JOIN (SELECT customer_details_id, region_id FROM dim_customer_details)
        USING (customer_details_id)
), lines_of_orders AS (
    SELECT o.*, l.returned, l.sales, l.quantity, l.discount, l.profit
    FROM keyed_orders o LEFT JOIN conformed_lines l USING ({_LINE_KEY})
), order_returns AS (
    SELECT order_id, coalesce(returned, 'No') AS returned, order_date, customer_id, product_id
    FROM (
        SELECT DISTINCT order_id, returned, order_date, customer_id, product_id
        FROM lines_of_orders
    )
), dim_orders AS (
    SELECT order_id, order_date, ship_date, ship_mode, customer_id, product_id,
           customer_details_id, region_id, is_returned
    FROM keyed_orders
    JOIN (SELECT order_id, max(returned) AS is_returned FROM order_returns GROUP BY order_id)
        USING (order_id)
), fact_order_sales AS (
    SELECT 4000000 + row_number() OVER () AS order_sales_id, *
    FROM (
        SELECT DISTINCT order_id, product_id, {round_to_cents("sales")} AS sales, quantity,
               {to_percent("discount")} AS discount_rate_pct, {round_to_cents("profit")} AS profit, region_id
        FROM lines_of_orders
    )
)"""

DIM_PEOPLE = f"{BUILT_TABLES} SELECT * FROM dim_people"
DIM_PRODUCTS = f"{BUILT_TABLES} SELECT * FROM dim_products"
DIM_CUSTOMERS = f"{BUILT_TABLES} SELECT * FROM dim_customers"
DIM_CUSTOMER_DETAILS = f"{BUILT_TABLES} SELECT * FROM dim_customer_details"
CONFORMED_LINES = f"{BUILT_TABLES} SELECT * FROM conformed_lines"
ORDERS_RETURN_FLAG = f"{BUILT_TABLES} SELECT order_id, is_returned FROM dim_orders"

REPAIR_PRODUCT_IDS = f"""{BUILT_TABLES}
SELECT l.product_id, product_name, l.category, l.subcategory,
       CASE WHEN l.product_id IS NULL OR product_name IS NULL THEN 'dropped'
            WHEN nth_of_name > 1 THEN 'merged'
            WHEN nth_of_id > 1 THEN 'renumbered'
            ELSE 'kept' END AS action,
       CASE WHEN l.product_id IS NOT NULL THEN p.product_id END AS new_product_id
FROM ranked_listings l LEFT JOIN dim_products p USING (product_name)
"""

DIM_ORDERS = f"""{BUILT_TABLES}
SELECT o.*, country, city, state, postal_code
FROM dim_orders o LEFT JOIN dim_customer_details USING (customer_details_id)
"""

# These two queries omit the surrogate key, which is assigned in arbitrary order.
UNNUMBERED_RETURNS = f"{BUILT_TABLES} SELECT * FROM order_returns"
UNNUMBERED_FACTS = f"""{BUILT_TABLES}
SELECT f.* EXCLUDE (order_sales_id), order_date, customer_id
FROM fact_order_sales f JOIN keyed_orders USING (order_id)
"""
