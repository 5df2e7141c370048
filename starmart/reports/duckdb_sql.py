"""Independent DuckDB SQL implementations of the exact reports, used as a reference in tests."""

_MONTH = "strftime(order_date, '%Y-%m')"
_WITH_CUSTOMERS = "fact_orders JOIN dim_customers USING (customer_id)"
_WITH_PRODUCTS = "fact_orders JOIN dim_products USING (product_id)"


def _growth(current: str, previous: str) -> str:
    change = f"(({current} - {previous}) * 10000)::HUGEINT"
    base = f"({previous} * 10000)::HUGEINT"
    tenths = f"(2000 * abs({change}) + abs({base})) // nullif(2 * abs({base}), 0)"
    return f"(sign({change}) * sign({base}) * ({tenths}))::DOUBLE / 10"


OVERVIEW_METRICS = """
SELECT sum(revenue)::DOUBLE AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS customers, avg(revenue)::DOUBLE AS avg_order_value
FROM fact_orders
"""

MONTHLY_REVENUE = f"""
WITH months AS (SELECT {_MONTH} AS month, sum(revenue) AS amount FROM fact_orders GROUP BY ALL)
SELECT month, amount::DOUBLE AS revenue,
       (sum(amount) OVER (ORDER BY month NULLS FIRST))::DOUBLE AS cumulative_revenue
FROM months ORDER BY month NULLS FIRST
"""

REVENUE_GROWTH = f"""
WITH months AS (SELECT {_MONTH} AS month, sum(revenue) AS amount FROM fact_orders GROUP BY ALL),
steps AS (SELECT *, lag(amount) OVER (ORDER BY month NULLS FIRST) AS earlier FROM months)
SELECT month, amount::DOUBLE AS revenue, earlier::DOUBLE AS prev_revenue,
       {_growth("amount", "earlier")} AS growth_pct
FROM steps ORDER BY month NULLS FIRST
"""

TOP_PRODUCTS = f"""
SELECT product_name, category, sum(quantity)::BIGINT AS units_sold, sum(revenue)::DOUBLE AS revenue
FROM {_WITH_PRODUCTS} GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 10
"""

REVENUE_BY_REGION = f"""
SELECT region, count(DISTINCT order_id) AS orders, sum(revenue)::DOUBLE AS revenue
FROM {_WITH_CUSTOMERS} GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
"""

REVENUE_BY_CATEGORY = f"""
SELECT category, sum(revenue)::DOUBLE AS revenue
FROM {_WITH_PRODUCTS} GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""

TOP_CUSTOMERS = f"""
SELECT customer_name, region, sum(revenue)::DOUBLE AS total_spend,
       rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS spend_rank
FROM {_WITH_CUSTOMERS} GROUP BY 1, 2 ORDER BY 4, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 10
"""

REGION_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT region, {_MONTH} AS month, sum(revenue) AS amount
    FROM {_WITH_CUSTOMERS} WHERE order_date IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, sum(amount) OVER history AS so_far, lag(amount) OVER history AS earlier
    FROM months WINDOW history AS (PARTITION BY region ORDER BY month)
)
SELECT region, month, amount::DOUBLE AS revenue, so_far::DOUBLE AS cumulative_revenue,
       earlier::DOUBLE AS prev_revenue, {_growth("amount", "earlier")} AS growth_pct
FROM steps
"""

CATEGORY_QUARTER_PIVOT = f"""
WITH years AS (
    SELECT category, year(order_date) AS order_year,
           coalesce(sum(revenue) FILTER (quarter(order_date) = 1), 0)::DOUBLE AS q1,
           coalesce(sum(revenue) FILTER (quarter(order_date) = 2), 0)::DOUBLE AS q2,
           coalesce(sum(revenue) FILTER (quarter(order_date) = 3), 0)::DOUBLE AS q3,
           coalesce(sum(revenue) FILTER (quarter(order_date) = 4), 0)::DOUBLE AS q4,
           coalesce(sum(revenue), 0) AS amount
    FROM {_WITH_PRODUCTS} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT y.* EXCLUDE (amount), y.amount::DOUBLE AS revenue, p.amount::DOUBLE AS prior_revenue,
       {_growth("y.amount", "p.amount")} AS growth_pct
FROM years y
LEFT JOIN years p ON p.category IS NOT DISTINCT FROM y.category AND p.order_year = y.order_year - 1
"""

DAILY_SALES_TREND = """
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_orders
)
SELECT day AS order_date, count(*) FILTER (o.order_date = day) AS orders,
       coalesce(sum(o.revenue) FILTER (o.order_date = day), 0)::DOUBLE AS revenue,
       coalesce(sum(o.revenue) FILTER (o.order_date > day - 7), 0)::DOUBLE / 7 AS avg_revenue_7d,
       count(DISTINCT customer_id) AS active_customers_28d
FROM calendar LEFT JOIN fact_orders o ON o.order_date BETWEEN day - 27 AND day
GROUP BY day
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH sales AS (
    SELECT region, order_date, sum(revenue) AS amount FROM {_WITH_CUSTOMERS}
    WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT region,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE, 0
    FROM sales GROUP BY region
),
days AS (
    SELECT region, order_date, sum(amount)::DOUBLE AS revenue
    FROM (FROM sales UNION ALL FROM calendar) GROUP BY ALL
),
spans AS (
    SELECT *, list(revenue) OVER (
        PARTITION BY region ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM days
)
SELECT region, order_date, revenue, list_avg(earlier) AS baseline,
       (revenue - baseline) / nullif(list_stddev_samp(earlier), 0) AS z_score
FROM spans WHERE len(earlier) = 28 AND list_min(earlier) < list_max(earlier) AND abs(z_score) > 3
"""

SALES_CUBE = f"""
SELECT grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, month, region, category, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units_sold,
       sum(revenue)::DOUBLE AS revenue
FROM (SELECT *, {_MONTH} AS month FROM fact_orders)
LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
GROUP BY CUBE (month, region, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_REGION_MONTH = f"""
WITH sales AS (
    SELECT region, {_MONTH} AS month, product_name, category,
           sum(quantity)::BIGINT AS units_sold, sum(revenue) AS amount
    FROM {_WITH_CUSTOMERS} JOIN dim_products USING (product_id)
    WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue,
       rank() OVER (PARTITION BY region, month ORDER BY amount DESC) AS revenue_rank
FROM sales QUALIFY revenue_rank <= 3
"""

ORDER_VALUE_PERCENTILES = f"""
SELECT region, count(*) AS orders,
       quantile_cont(revenue::DOUBLE, 0.25) AS p25, quantile_cont(revenue::DOUBLE, 0.5) AS p50,
       quantile_cont(revenue::DOUBLE, 0.9) AS p90, quantile_cont(revenue::DOUBLE, 0.99) AS p99
FROM {_WITH_CUSTOMERS} WHERE revenue IS NOT NULL GROUP BY region
"""
