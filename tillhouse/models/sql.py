"""DuckDB reference queries used by tests to verify the exactly computable model outputs."""

from tillhouse.functions.sql import (
    DISTINCT_LINES,
    RETURNED_ORDER_IDS,
    truncate_to_month,
    total_or_zero,
)

FIT_DISCOUNT_MARGIN = f"""
SELECT subcategory, count(*) AS line_count, regr_intercept(y, x) AS intercept,
       if(min(y) = max(y), 0, regr_slope(y, x)) AS slope,
       if(min(y) = max(y), NULL, corr(y, x) ** 2) AS r_squared,
       CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM (
    SELECT subcategory, discount::DOUBLE AS x,
           (profit * 10000)::HUGEINT / (sales * 10000)::HUGEINT AS y
    FROM {DISTINCT_LINES}
    WHERE subcategory IS NOT NULL AND profit IS NOT NULL AND sales > 0 AND discount BETWEEN 0 AND 1
)
GROUP BY subcategory HAVING count(DISTINCT x) > 1
"""

CUSTOMER_HABITS = f"""
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count, {total_or_zero("sales")} AS sales
FROM {DISTINCT_LINES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
"""

LATEST_YEAR_ORDERS = f"""
SELECT order_id, min(s.order_date) AS order_date, order_id IN {RETURNED_ORDER_IDS} AS returned
FROM stg_orders s WHERE order_id IS NOT NULL GROUP BY order_id
QUALIFY year(min(s.order_date)) = year(max(min(s.order_date)) OVER ())
"""

PRODUCTS_TO_CLASSIFY = """
SELECT product_name, min(subcategory) AS known_subcategory
FROM stg_orders WHERE product_name IS NOT NULL
GROUP BY product_name HAVING known_subcategory IS NULL OR length(product_name) % 5 = 0
"""

FORECAST_MONTHS = f"""
WITH lines AS (
    SELECT region, category, {truncate_to_month("order_date")} AS order_month, sales,
           max(order_month) OVER () - INTERVAL 5 MONTH AS test_start
    FROM {DISTINCT_LINES}
    WHERE order_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
), months AS (
    SELECT region, category, ahead, (test_start + to_months(ahead::INTEGER))::DATE AS order_month
    FROM (
        SELECT DISTINCT region, category, test_start, unnest(range(12)) AS ahead
        FROM lines WHERE order_month < test_start
    )
)
SELECT region, category, order_month,
       CASE WHEN ahead < 6 THEN {total_or_zero("sales")} END AS actual_sales
FROM months LEFT JOIN lines USING (region, category, order_month)
GROUP BY region, category, order_month, ahead
"""
