"""DuckDB reference queries that the tests use to validate the report jobs."""

from tillhouse.functions.sql import (
    DISTINCT_LINES,
    RETURNED_ORDER_IDS,
    truncate_to_month,
    to_percent,
    safe_divide,
    count_where,
    union_all,
    total,
    total_or_zero,
)
from tillhouse.migration.sql import PUBLISHED_TABLES

_STAR = f"""{PUBLISHED_TABLES}, star AS (
    SELECT order_date, ship_date, ship_mode, is_returned, o.customer_id,
           first_name, last_name, gender, segment, country, city, state, postal_code,
           region, regional_manager, f.product_id, category, subcategory, product_name,
           sales, quantity, discount_rate_pct, profit
    FROM published_fact_order_sales f
    LEFT JOIN published_dim_orders o ON o.order_id = f.order_id
    LEFT JOIN published_dim_customers c ON c.customer_id = o.customer_id
    LEFT JOIN published_dim_customer_details a ON a.customer_details_id = o.customer_details_id
    LEFT JOIN published_dim_products p ON p.product_id = f.product_id
    LEFT JOIN published_dim_people m ON m.region_id = f.region_id
)"""

_AMOUNTS = f"""{total("s.sales")} AS sales, {total("s.profit")} AS profit,
    sum(s.quantity)::BIGINT AS quantity"""
_COUNTS = "count(*) AS line_count, count(DISTINCT customer_id) AS customer_count"
_RETURNED = "count(*) FILTER (WHERE is_returned = 'Yes') AS returned_lines"
_MARGIN = f"{safe_divide('sum(s.profit)', 'sum(s.sales)')} AS margin"
_RATES = f"{_MARGIN}, avg(discount_rate_pct) AS mean_discount_pct"
_YEAR = "year(order_date)::INTEGER AS order_year"

# Excludes order_sales_id, which is assigned in arbitrary order.
UNNUMBERED_STAR = f"{_STAR} SELECT * FROM star"

SALES_SUMMARY = f"""{_STAR}
SELECT {_COUNTS}, count(DISTINCT product_id) AS product_count, {_RETURNED}, {_AMOUNTS}, {_RATES}
FROM star s
"""

SALES_SLICE = f"""{_STAR}
SELECT region, category, {_COUNTS}, {_RETURNED}, {_AMOUNTS}, {_RATES}
FROM star s WHERE segment IN ('Trade', 'Institution') AND year(order_date) IN (2023, 2024)
GROUP BY region, category
"""

SALES_TREND = _STAR + union_all(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', order_date)::DATE AS period_start,
           count(*) AS line_count, {_AMOUNTS}
    FROM star s WHERE order_date IS NOT NULL GROUP BY period_start"""
    for grain in ("month", "quarter", "year")
)

PRODUCT_PERFORMANCE = _STAR + union_all(
    f"""SELECT '{ranking}' AS ranking,
           (row_number() OVER (ORDER BY sum({score}) DESC, product_id))::INTEGER AS position,
           product_id, product_name, category, {_AMOUNTS}
    FROM star s WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category
    HAVING count({score}) > 0 ORDER BY 2 LIMIT 10"""
    for ranking, score in {
        "top_sales": "s.sales",
        "top_profit": "s.profit",
        "top_quantity": "s.quantity",
        "bottom_profit": "-s.profit",
    }.items()
)

_PANEL_LABELS = {
    "month": "strftime(order_date, '%Y-%m')",
    **{
        name: name
        for name in ("region", "segment", "category", "subcategory", "ship_mode")
    },
}
_PANEL_FIGURES = f"{_COUNTS}, {_RETURNED}, {_AMOUNTS} FROM star s"
DASHBOARD_REFRESH = _STAR + union_all(
    [
        f"SELECT 'total' AS panel, 'All' AS label, {_PANEL_FIGURES}",
        *(
            f"SELECT '{panel}', {label}, {_PANEL_FIGURES} GROUP BY 2"
            for panel, label in _PANEL_LABELS.items()
        ),
        f"""SELECT 'top_products', product_name, {_PANEL_FIGURES} WHERE product_name IS NOT NULL
        GROUP BY product_name ORDER BY sum(s.sales) DESC, product_name LIMIT 10""",
    ]
)

SALES_CUBE = f"""
SELECT grouping(order_year, region, segment, category)::INTEGER AS rolled_up,
       order_year, region, segment, category, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       {total("sales")} AS sales, {total("profit")} AS profit
FROM (SELECT *, {_YEAR} FROM {DISTINCT_LINES})
GROUP BY CUBE (order_year, region, segment, category) HAVING count(*) > 0
"""

_QUARTERS = ", ".join(
    f"{total_or_zero(f'if(quarter(order_date) = {q}, sales, 0)')} AS q{q}_sales"
    for q in range(1, 5)
)
SALES_PIVOT = f"""
SELECT *, {safe_divide("year_sales", "sum(year_sales) OVER w")} AS category_share
FROM (
    SELECT {_YEAR}, category, subcategory, {_QUARTERS}, {total_or_zero("sales")} AS year_sales
    FROM {DISTINCT_LINES} WHERE order_date IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY order_year, category)
"""

SALES_GROWTH = f"""
WITH lines AS (
    SELECT category, {truncate_to_month("order_date")} AS order_month, sales FROM {DISTINCT_LINES}
    WHERE order_date IS NOT NULL AND category IS NOT NULL
), calendar AS (
    SELECT category, unnest(
        (SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM lines)
    )::DATE AS order_month
    FROM (SELECT DISTINCT category FROM lines)
), months AS (
    SELECT category, order_month, {total_or_zero("sales")} AS sales
    FROM calendar LEFT JOIN lines USING (category, order_month) GROUP BY ALL
)
SELECT m.*, (sum(m.sales) OVER since_january)::DECIMAL(29, 4) AS year_to_date,
       {safe_divide("m.sales - a.sales", "a.sales")} AS month_growth,
       {safe_divide("m.sales - b.sales", "b.sales")} AS year_growth
FROM months m
LEFT JOIN months a ON a.category = m.category AND a.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category = m.category AND b.order_month = m.order_month - INTERVAL 1 YEAR
WINDOW since_january AS (PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month)
"""

ROLLING_DAILY_SALES = f"""
SELECT d.state, d.order_date,
       {total_or_zero("if(s.order_date = d.order_date, s.sales, 0)")} AS sales,
       {total_or_zero("if(s.order_date > d.order_date - 7, s.sales, 0)")} AS sales_7d,
       {total_or_zero("s.sales")} AS sales_28d, count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT state, order_date FROM stg_orders) d
JOIN {DISTINCT_LINES} s
    ON s.state = d.state AND s.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY d.state, d.order_date
"""

CUSTOMER_COHORTS = f"""
WITH lines AS (
    SELECT *, date_trunc('quarter', min(order_date) OVER w)::DATE AS cohort_quarter
    FROM {DISTINCT_LINES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id)
), sizes AS (
    SELECT cohort_quarter, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_quarter, date_diff('quarter', cohort_quarter, order_date)::INTEGER AS quarters_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, {total_or_zero("sales")} AS sales
FROM lines JOIN sizes USING (cohort_quarter) GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_REGION = f"""
SELECT order_year, region, category,
       (row_number() OVER (w ORDER BY sales DESC, product_name))::INTEGER AS position,
       product_name, line_count, sales, {safe_divide("sales", "sum(sales) OVER w")} AS share
FROM (
    SELECT {_YEAR}, region, category, product_name, count(*) AS line_count,
           {total("sales")} AS sales
    FROM {DISTINCT_LINES} s WHERE s.sales IS NOT NULL GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (PARTITION BY order_year, region, category) QUALIFY "position" <= 5
"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_name, row_number() OVER w AS position, sales,
       (sum(sales) OVER w)::DECIMAL(29, 4) AS cumulative_sales,
       {safe_divide("sum(sales) OVER w", "sum(sales) OVER ()")} AS cumulative_share,
       CASE WHEN (cumulative_sales - sales) * 5 < sum(sales) OVER () * 4 THEN 'A'
            WHEN (cumulative_sales - sales) * 20 < sum(sales) OVER () * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_name, {total("sales")} AS sales FROM {DISTINCT_LINES} GROUP BY ALL)
WHERE product_name IS NOT NULL AND sales > 0 WINDOW w AS (ORDER BY sales DESC, product_name)
"""

DISCOUNT_PROFITABILITY = f"""
SELECT subcategory, {to_percent("discount")} AS discount_rate_pct, count(*) AS line_count,
       {count_where("s.profit < 0")} AS loss_lines, {_AMOUNTS}, {_MARGIN}
FROM {DISTINCT_LINES} s GROUP BY 1, 2
"""

RETURN_RATES = f"""
SELECT category, subcategory, count(*) AS line_count, {count_where("back")} AS returned_lines,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (WHERE back) AS returned_orders,
       {safe_divide("returned_orders", "order_count")} AS return_rate,
       {total_or_zero("if(back, sales, 0)")} AS returned_sales,
       {total_or_zero("if(back, 0, sales)")} AS net_sales
FROM (SELECT *, order_id IN {RETURNED_ORDER_IDS} AS back FROM {DISTINCT_LINES}) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS orders
    FROM (SELECT DISTINCT order_id, product_name FROM stg_orders) WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.orders, b.orders HAVING count(*) >= 2
"""

MANAGER_SCORECARD = f"""
WITH regions AS (
    SELECT {_YEAR}, region, {total_or_zero("sales")} AS sales, {total_or_zero("profit")} AS profit,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM {DISTINCT_LINES} WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY ALL
)
SELECT order_year, region, regional_manager, sales, profit, order_count, customer_count,
       (SELECT {safe_divide("r.sales", "sum(o.sales)")} FROM regions o WHERE o.order_year = r.order_year)
           AS sales_share,
       (SELECT 1 + count(*) FROM regions o WHERE o.order_year = r.order_year AND o.profit > r.profit
       )::INTEGER AS profit_rank
FROM regions r
LEFT JOIN (SELECT DISTINCT * FROM stg_people WHERE regional_manager IS NOT NULL) USING (region)
"""

GEOGRAPHY_ROLLUP = f"""
WITH places AS (
    SELECT (3 - grouping(region) - grouping(state) - grouping(city))::INTEGER AS depth,
           region, state, city, count(*) AS line_count,
           {total_or_zero("sales")} AS sales, {total_or_zero("profit")} AS profit
    FROM {DISTINCT_LINES} GROUP BY ROLLUP (region, state, city) HAVING count(*) > 0
)
SELECT c.*, {safe_divide("c.sales", "p.sales")} AS parent_share
FROM places c LEFT JOIN places p ON p.depth = c.depth - 1
    AND p.region IS NOT DISTINCT FROM if(c.depth > 1, c.region, NULL)
    AND p.state IS NOT DISTINCT FROM if(c.depth > 2, c.state, NULL)
"""

SHIPPING_TIMES = """
SELECT ship_mode, region, count(wait) AS valid_count, count(*) - count(wait) AS invalid_count,
       avg(wait) AS mean_days, list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(9 * count(wait) + 9) // 10] AS p90_days, max(wait) AS max_days
FROM (
    SELECT DISTINCT order_id, order_date, ship_date, ship_mode, region,
           if(ship_date >= order_date, ship_date - order_date, NULL)::INTEGER AS wait
    FROM stg_orders WHERE order_id IS NOT NULL
)
GROUP BY ship_mode, region
"""

APPROX_FREQUENT_PRODUCTS = """
SELECT product_name, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM stg_orders WHERE product_name IS NOT NULL
GROUP BY product_name QUALIFY estimated_lines * 200 >= total_lines
"""

# Exact distinct counts, used to validate the sketch estimates.
EXACT_CUSTOMER_COUNTS = union_all(
    f"""SELECT region, '{grain}' AS grain, {start}::DATE AS period_start, count(*) AS line_count,
           count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
    FROM stg_orders WHERE order_date IS NOT NULL GROUP BY region, period_start"""
    for grain, start in {
        "month": "date_trunc('month', order_date)",
        "year": "date_trunc('year', order_date)",
        "all": "NULL",
    }.items()
)
