"""Independent DuckDB SQL reference queries, which tests compare with the product queries."""

_SALES = """
sales AS (
    SELECT *, date_trunc('month', order_date) AS first_day
    FROM fact_orders JOIN dim_products USING (product_id) WHERE product_name IS NOT NULL
)"""

PRODUCT_PRICE_HISTORY = f"""
WITH {_SALES},
days AS (
    SELECT product_name, category, order_date AS valid_from,
           arg_max(unit_price, order_id) AS unit_price
    FROM sales WHERE order_date IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL
),
changes AS (
    FROM days QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_name, category ORDER BY valid_from)
)
SELECT product_name, category, row_number() OVER history AS version, unit_price, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY product_name, category ORDER BY valid_from)
"""

CATEGORY_PRICE_INDEX = f"""
WITH {_SALES},
months AS (
    SELECT category, product_name, first_day, sum(quantity)::DOUBLE AS q,
           sum(revenue)::DOUBLE / sum(quantity) AS p
    FROM sales WHERE order_date IS NOT NULL AND quantity > 0 AND revenue > 0 GROUP BY ALL
)
SELECT b.category, strftime(b.first_day, '%Y-%m') AS month, count(*) AS matched_products,
       sum(b.p * a.q) / sum(a.p * a.q) AS price_index,
       sum(b.p * b.q) / sum(b.p * a.q) AS volume_index
FROM months a JOIN months b
  ON a.product_name = b.product_name AND a.category IS NOT DISTINCT FROM b.category
 AND b.first_day = a.first_day + INTERVAL 1 MONTH
GROUP BY ALL
"""

PRICE_ELASTICITY = f"""
WITH {_SALES},
observed AS (
    SELECT category, product_name, first_day, ln(sum(quantity)) AS y,
           ln(sum(quantity * unit_price::DOUBLE) / sum(quantity)) AS x
    FROM sales
    WHERE order_date IS NOT NULL AND category IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY ALL
),
centred AS (
    SELECT category, product_name, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM observed WINDOW own AS (PARTITION BY category, product_name)
)
SELECT category, count(DISTINCT product_name) AS products, count(*) AS observations,
       CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY category
"""

PRODUCT_PAIRS = f"""
WITH {_SALES},
contents AS (
    SELECT DISTINCT customer_id, order_date, product_name FROM sales
    WHERE quantity > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS n FROM contents)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets,
       a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM contents) / (a.n * b.n)
           AS lift
FROM counted a JOIN counted b USING (customer_id, order_date)
WHERE a.product_name < b.product_name GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_SALES},
owned AS (
    SELECT DISTINCT customer_id, product_name FROM sales
    WHERE quantity > 0 AND customer_id IS NOT NULL
),
everyone AS (
    SELECT count(DISTINCT customer_id) AS n, greatest(10, ceil(n / 100)) AS enough FROM owned
),
common AS MATERIALIZED (
    FROM owned QUALIFY count(*) OVER (PARTITION BY product_name) >= (SELECT enough FROM everyone)
),
owners (products, customer_id) AS (
    SELECT [product_name], customer_id FROM common
    UNION ALL
    SELECT products || [product_name], customer_id FROM owners JOIN common USING (customer_id)
    WHERE product_name > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_name) >= (SELECT enough FROM everyone)
)
SELECT products, len(products) AS set_size, count(*) AS customers,
       count(*) / (SELECT n FROM everyone) AS support
FROM owners GROUP BY products
"""
