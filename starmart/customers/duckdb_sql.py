"""What the customer queries return, stated independently in DuckDB SQL. Tests compare the two."""

_ACTIVE_MONTHS_CTE = """
active AS (
    SELECT customer_id, date_trunc('month', order_date) AS first_day, sum(revenue) AS amount
    FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM active
),
starts AS (SELECT customer_id, min(first_day) AS cohort FROM active GROUP BY ALL),
states AS (
    SELECT s.customer_id, cohort, c.first_day, amount, a.customer_id IS NOT NULL AS is_active
    FROM starts s JOIN calendar c ON c.first_day >= cohort
    LEFT JOIN active a ON a.customer_id = s.customer_id AND a.first_day = c.first_day
)"""

RANK_ALL_CUSTOMERS = """
SELECT customer_name, region, sum(revenue)::DOUBLE AS total_spend,
       rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS spend_rank,
       rank() OVER (PARTITION BY region ORDER BY sum(revenue) DESC NULLS LAST) AS region_rank
FROM fact_orders JOIN dim_customers USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_PARETO = """
WITH spend AS (
    SELECT customer_id, sum(revenue) AS amount FROM fact_orders
    WHERE customer_id IS NOT NULL GROUP BY ALL HAVING amount > 0
),
running AS (
    SELECT *, row_number() OVER best AS position, sum(amount) OVER best AS so_far,
           sum(amount) OVER () AS whole
    FROM spend WINDOW best AS (ORDER BY amount DESC, customer_id)
)
SELECT customer_id, amount::DOUBLE AS total_spend, position,
       so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running
"""

CUSTOMER_RFM = """
WITH measures AS (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
           count(*) AS orders, sum(revenue) AS amount, count(*) OVER () AS customers
    FROM fact_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, amount::DOUBLE AS total_spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // customers AS r_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // customers AS f_score,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // customers AS m_score
FROM measures
"""

CUSTOMER_ORDER_HISTORY = """
SELECT order_id, customer_id, row_number() OVER history AS order_no,
       order_date - lag(order_date) OVER history AS days_since_prev,
       coalesce(sum(revenue) OVER history, 0) AS running_spend
FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

COHORT_RETENTION = f"""
WITH {_ACTIVE_MONTHS_CTE}
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, first_day) AS months_since, count(*) AS cohort_size,
       count(*) FILTER (is_active) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM states GROUP BY cohort, first_day
"""

CUSTOMER_GROWTH_ACCOUNTING = f"""
WITH {_ACTIVE_MONTHS_CTE},
moves AS (
    SELECT *, lag(is_active) OVER (PARTITION BY customer_id ORDER BY first_day) AS was_active
    FROM states
)
SELECT strftime(first_day, '%Y-%m') AS month, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (first_day = cohort) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active) AS returning_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM moves GROUP BY first_day
"""

SIMILAR_CUSTOMER_NAMES = """
WITH folded AS (
    SELECT customer_id, region, lower(trim(customer_name, ' ')) AS name
    FROM dim_customers WHERE name <> '' AND region IS NOT NULL
),
shortened AS (
    SELECT customer_id, region, name, place, name[:place - 1] || name[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM folded)
),
pairs (a, b, distance) AS (
    SELECT x.customer_id, y.customer_id, 0 FROM folded x JOIN folded y USING (region, name)
    UNION ALL
    SELECT x.customer_id, y.customer_id, 1
    FROM shortened x JOIN shortened y USING (region, place, rest) WHERE x.name <> y.name
    UNION ALL
    SELECT x.customer_id, y.customer_id, 1
    FROM shortened x JOIN folded y ON x.region = y.region AND x.rest = y.name
)
SELECT DISTINCT least(a, b) AS customer_id_a, greatest(a, b) AS customer_id_b,
       distance::BIGINT AS distance
FROM pairs WHERE a <> b
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE near AS MATERIALIZED ({SIMILAR_CUSTOMER_NAMES}),
links (a, b) AS (
    SELECT unnest([customer_id_a, customer_id_b]), unnest([customer_id_b, customer_id_a]) FROM near
),
reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = other
),
labels AS (SELECT customer_id, min(other) AS cluster_id FROM reach GROUP BY ALL),
spend AS (SELECT customer_id, sum(revenue) AS amount FROM fact_orders GROUP BY ALL)
SELECT customer_id, cluster_id, count(*) OVER members AS cluster_size,
       coalesce(sum(amount) OVER members, 0)::DOUBLE AS cluster_spend
FROM labels LEFT JOIN spend USING (customer_id) WINDOW members AS (PARTITION BY cluster_id)
"""
