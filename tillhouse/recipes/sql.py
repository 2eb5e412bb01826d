"""DuckDB reference queries that produce the expected results for the recipe tests."""

from tillhouse.functions.sql import (
    round_to_cents,
    first_name,
    guid,
    last_name,
    to_percent,
    product_number,
    renumbered,
)
from tillhouse.plans.sql import BUILT_TABLES
from tillhouse.quality.sql import domain_counts

_LISTING = "product_id, product_name, category, subcategory"

ALL_ORDER_LINES = "SELECT * FROM stg_orders"
CREATE_DELIVERY_NOTES = """
SELECT order_id, ship_date, postal_code::VARCHAR AS postal_code, quantity::INTEGER AS quantity,
       sales, NULL::VARCHAR AS signed_by
FROM stg_orders
"""
INSERT_RETURN_NOTICES = """
SELECT 30000 + row_number() OVER (ORDER BY order_id, returned) AS return_id, order_id, returned,
       NULL::DECIMAL(19, 4) AS refund
FROM (SELECT DISTINCT * FROM stg_returns)
"""
REBUILD_PRODUCT_LISTINGS = f"SELECT DISTINCT {_LISTING} FROM stg_orders"
LISTINGS_PER_CATEGORY = f"""
SELECT category, count(*) AS listings FROM ({REBUILD_PRODUCT_LISTINGS}) GROUP BY category
"""

LINES_FOR_DISPLAY = f"""
SELECT order_id AS "Order", product_name AS "Product", sales AS "Net Sales",
       {to_percent("discount")} AS "Discount %"
FROM stg_orders
"""
LINES_SHIPPED_BY = "SELECT * FROM stg_orders WHERE ship_mode = 'Express'"
CUSTOMERS_WITHOUT_LAST_NAME = (
    f"{BUILT_TABLES} SELECT * FROM dim_customers WHERE last_name IS NULL"
)
LINE_OUTCOMES = """
SELECT row_id, profit, coalesce(['loss', 'even', 'gain'][sign(profit) + 2], 'unknown') AS outcome
FROM stg_orders
"""
SHARED_PRODUCT_IDS = """
SELECT product_id, count(DISTINCT product_name) AS name_count
FROM stg_orders WHERE product_id IS NOT NULL GROUP BY product_id HAVING name_count > 1
"""
DISTINCT_ADDRESSES = """
SELECT DISTINCT customer_id, country, city, state, postal_code, region FROM stg_orders
"""
LINES_PER_REGION = (
    "SELECT region, count(*) AS line_count FROM stg_orders GROUP BY region"
)
NUMBERED_LISTINGS = f"{BUILT_TABLES} SELECT * FROM ranked_listings"
FIRST_LISTING_PER_NAME = f"""{BUILT_TABLES}
SELECT {_LISTING} FROM ranked_listings WHERE nth_of_name = 1
"""
BUSIEST_CUSTOMERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id) AS position, customer_id,
       count(*) AS line_count
FROM stg_orders GROUP BY customer_id
"""

LINES_WITH_MANAGERS = """
SELECT row_id, region, regional_manager FROM stg_orders JOIN stg_people USING (region)
"""
LINES_WITH_RETURN_FLAGS = """
SELECT row_id, order_id, returned
FROM stg_orders LEFT JOIN (SELECT DISTINCT * FROM stg_returns) USING (order_id)
"""
LINES_WITH_ADDRESSES = f"""{BUILT_TABLES}
SELECT row_id, customer_id, postal_code, customer_details_id, a.city
FROM stg_orders LEFT JOIN dim_customer_details a USING (customer_id, postal_code)
"""
LISTINGS_WITH_FIRST_NAME = f"""
SELECT *, (SELECT min(product_name) FROM stg_orders s WHERE s.product_id = l.product_id)
           AS first_product_name
FROM ({REBUILD_PRODUCT_LISTINGS}) l
"""
LINES_WITH_ALL_KEYS = f"""{BUILT_TABLES}
SELECT row_id, product_id, customer_details_id, returned, region_id FROM looked_up_lines
"""

PRODUCT_ID_PREFIXES = (
    "SELECT row_id, product_id, left(product_id, 7) AS prefix FROM stg_orders"
)
PRODUCT_ID_SUFFIXES = (
    "SELECT row_id, product_id, right(product_id, 8) AS suffix FROM stg_orders"
)
PRODUCT_ID_NUMBERS = f"""
SELECT row_id, product_id, {product_number("product_id")} AS number FROM stg_orders
"""
SPARE_PRODUCT_IDS = f"""
SELECT row_id, product_id, {renumbered("product_id")} AS spare_id FROM stg_orders
"""
FIRST_SPACE_POSITIONS = """
SELECT row_id, customer_name, instr(customer_name, ' ')::INTEGER AS first_space FROM stg_orders
"""
NAME_LENGTHS = """
SELECT row_id, customer_name, length(rtrim(customer_name, ' '))::INTEGER AS name_length
FROM stg_orders
"""
SPLIT_NAMES = f"""
SELECT row_id, customer_name, {first_name("customer_name")} AS first_name,
       {last_name("customer_name")} AS last_name
FROM stg_orders
"""
LINE_COSTS = """
SELECT row_id, sales, (sales - profit)::DECIMAL(29, 4) AS cost,
       ((sales - profit) * 100)::DECIMAL(29, 4) AS cost_in_cents
FROM stg_orders
"""
SALES_IN_CENTS = (
    f"SELECT row_id, sales, {round_to_cents('sales')} AS rounded_sales FROM stg_orders"
)
DISCOUNT_PERCENTAGES = f"""
SELECT row_id, discount, {to_percent("discount")} AS discount_rate_pct FROM stg_orders
"""

RENUMBERED_LINES = """
SELECT 4000000 + row_number() OVER (ORDER BY row_id, order_id, product_id) AS line_id,
       row_id, order_id, product_id
FROM stg_orders
"""
SHIPMENTS_WITH_GUIDS = f"""
SELECT {guid("order_id", "ship_date", "ship_mode", "postal_code")} AS shipment_id, *
FROM (SELECT DISTINCT order_id, ship_date, ship_mode, postal_code FROM stg_orders)
"""
DISCOUNTS_AS_FRACTIONS = """
SELECT row_id, order_id,
       if(s.discount > 1 AND s.discount <= 100, round(s.discount * 0.01, 4), s.discount)
           ::DECIMAL(19, 4) AS discount
FROM stg_orders s
"""
CORRECTED_LABEL_SHEET = f"""{BUILT_TABLES}
SELECT customer_id, fix.first_name, fix.last_name, gender_label
FROM stg_customer_labels JOIN latest_corrections fix USING (customer_id)
UNION ALL
SELECT * FROM stg_customer_labels ANTI JOIN name_corrections USING (customer_id)
"""
RETURNS_COMPLETED_BY_ORDER = """
SELECT coalesce(
           r.returned,
           (SELECT max(o.returned) FROM stg_returns o WHERE o.order_id = r.order_id)
       ) AS returned,
       order_id
FROM stg_returns r
"""
RETURNS_DEFAULTING_TO_NO = (
    "SELECT coalesce(returned, 'No') AS returned, order_id FROM stg_returns"
)
LINES_WITH_EMPTY_REGION_ID = "SELECT *, NULL::BIGINT AS region_id FROM stg_orders"
CHANGES_WITH_TEXT_IDS = (
    "SELECT * REPLACE (row_id::VARCHAR AS row_id) FROM order_changes"
)

UNUSABLE_ROW_IDS = """
SELECT row_id::VARCHAR AS key_value, if(row_id IS NULL, 'null', 'repeated') AS problem,
       count(*) AS row_count
FROM stg_orders GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
"""
UNLABELLED_CUSTOMERS = """
SELECT customer_id, count(*) AS row_count
FROM stg_orders ANTI JOIN stg_customer_labels USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
LABEL_SHEET_DOMAINS = domain_counts(
    "stg_customer_labels",
    {"customer_id": 20, "first_name": 25, "last_name": 25, "gender_label": 25},
    mandatory={"customer_id"},
)
FIRST_NAMES_COMPARED = f"""
SELECT customer_id, ordered_as, first_name, if(ordered_as = first_name, 'YES', 'NO') AS checking
FROM (SELECT DISTINCT customer_id, {first_name("customer_name")} AS ordered_as FROM stg_orders)
JOIN stg_customer_labels USING (customer_id)
"""
