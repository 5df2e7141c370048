"""Independent DuckDB SQL implementations of the quality checks, used as a reference in tests."""

from starmart.etl.duckdb_sql import ETL_CTES, clean_region_sql, present, try_cast_sql
from starmart.schemas import SALES_COLUMNS

_CONTENT_COLUMNS = SALES_COLUMNS[1:]
_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in _CONTENT_COLUMNS
)

QUARANTINE_REJECTS = f"""
WITH {ETL_CTES}
SELECT r.source_seq, r.order_id, r.order_date, r.unit_price,
       CASE WHEN t.order_id IS NULL THEN 'missing_id'
            WHEN p.order_id IS NULL THEN 'bad_id'
            WHEN t.unit_price IS NULL THEN 'missing_price'
            WHEN p.unit_price IS NULL THEN 'bad_price'
            WHEN t.order_date IS NULL THEN 'missing_date'
            WHEN p.order_date IS NULL THEN 'bad_date'
            ELSE 'duplicate' END AS reason,
       CASE WHEN reason = 'duplicate' THEN kept.source_seq END AS kept_seq
FROM raw_sales r
JOIN present t ON t.source_seq = r.source_seq
JOIN parsed p ON p.source_seq = r.source_seq
LEFT JOIN clean kept ON kept.order_id = p.order_id
WHERE kept.source_seq IS DISTINCT FROM r.source_seq
"""

DUPLICATE_CONFLICTS = f"""
WITH {ETL_CTES}
SELECT order_id, count(*) AS copies, count(DISTINCT ({", ".join(_CONTENT_COLUMNS)})) AS versions,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing,
       first(revenue ORDER BY source_seq) AS first_revenue,
       last(revenue ORDER BY source_seq) AS last_revenue
FROM valid GROUP BY order_id HAVING count(*) > 1
"""

RAW_COLUMN_PROFILE = f"""
WITH {ETL_CTES},
counts AS (
    SELECT column_name, text, count(*) AS n
    FROM present UNPIVOT (text FOR column_name IN ({", ".join(SALES_COLUMNS)})) GROUP BY ALL
)
SELECT column_name,
       ((SELECT count(*) FROM raw_sales) - coalesce(sum(n), 0))::BIGINT AS missing_rows,
       coalesce(sum(n), 0)::BIGINT AS present_rows,
       coalesce(sum(n) FILTER (CASE column_name
           WHEN 'order_id' THEN {try_cast_sql("order_id", "text")} IS NULL
           WHEN 'order_date' THEN {try_cast_sql("order_date", "text")} IS NULL
           WHEN 'unit_price' THEN {try_cast_sql("unit_price", "text")} IS NULL
           WHEN 'quantity' THEN {try_cast_sql("quantity", "text")} IS NULL
       END), 0)::BIGINT AS invalid_rows,
       count(text) AS distinct_values, max(length(text)) AS max_length,
       first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_rows
FROM (SELECT unnest({list(SALES_COLUMNS)}) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
"""

REGION_SPELLINGS = f"""
WITH spellings AS (SELECT region AS raw_region, count(*) AS raw_rows FROM raw_sales GROUP BY ALL),
cleaned AS (SELECT *, {clean_region_sql(present("raw_region"))} AS region FROM spellings)
SELECT raw_region, region, raw_rows,
       (sum(raw_rows) OVER (PARTITION BY region))::BIGINT AS region_rows
FROM cleaned
"""

REPAIR_IMPACT = f"""
WITH {ETL_CTES},
repaired AS (
    SELECT c.revenue, list_distinct([
        CASE WHEN t.order_id <> c.order_id::VARCHAR THEN 'id_reformatted' END,
        CASE WHEN t.region <> c.region THEN 'region_respelled' END,
        CASE WHEN t.quantity IS NULL THEN 'quantity_missing'
             WHEN {try_cast_sql("quantity", "t.quantity")} IS NULL THEN 'quantity_invalid'
             WHEN TRY_CAST(t.quantity AS DOUBLE) <> c.quantity THEN 'quantity_truncated' END
    ]) AS repairs
    FROM clean c JOIN present t USING (source_seq)
)
SELECT repair, count(*) AS orders, sum(r.revenue)::DOUBLE AS revenue,
       sum(r.revenue)::DOUBLE / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM clean) AS revenue_share
FROM repaired r, unnest(if(len(repairs) = 0, ['none'], repairs)) AS kinds (repair) GROUP BY repair
"""

ARRIVAL_COMPLETENESS = f"""
WITH {ETL_CTES},
delays AS (
    SELECT strftime(order_date, '%Y-%m') AS month, revenue,
           greatest(date_diff('month', order_date, received_at::DATE), 0) AS months_late,
           cume_dist() OVER (PARTITION BY month ORDER BY months_late) AS completeness
    FROM clean
)
SELECT month, months_late, count(*) AS orders, sum(revenue)::DOUBLE AS revenue, completeness
FROM delays GROUP BY ALL
"""

CHECK_PRIMARY_KEYS = """
WITH offered (table_name, key_value, is_stored) AS (
    SELECT 'customers', customer_id, customer_id IN (SELECT customer_id FROM dim_customers)
    FROM staged_customers
    UNION ALL
    SELECT 'products', product_id, product_id IN (SELECT product_id FROM dim_products)
    FROM staged_products
    UNION ALL
    SELECT 'orders', order_id, order_id IN (SELECT order_id FROM fact_orders) FROM staged_orders
)
SELECT table_name, key_value, count(*) AS staged_rows,
       CASE WHEN key_value IS NULL THEN 'null_key'
            WHEN bool_or(is_stored) THEN 'already_stored'
            WHEN count(*) > 1 THEN 'repeated' END AS problem
FROM offered GROUP BY table_name, key_value HAVING problem IS NOT NULL
"""

CHECK_FOREIGN_KEYS = """
SELECT order_id, key_column, key_value,
       if(key_value IS NULL, 'null_key', 'unknown_key') AS problem, revenue
FROM (
    SELECT order_id, 'customer_id' AS key_column, customer_id AS key_value, revenue
    FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT order_id, 'product_id', product_id, revenue
    FROM fact_orders ANTI JOIN dim_products USING (product_id)
)
"""

AUDIT_DIMENSIONS = """
WITH members (table_name, surrogate_id, is_incomplete, is_used, first_id) AS (
    SELECT 'customers', customer_id, customer_name IS NULL OR region IS NULL,
           customer_id IN (SELECT customer_id FROM fact_orders),
           min(customer_id) OVER (PARTITION BY customer_name, region)
    FROM dim_customers
    UNION ALL
    SELECT 'products', product_id, product_name IS NULL OR category IS NULL OR unit_price IS NULL,
           product_id IN (SELECT product_id FROM fact_orders),
           min(product_id) OVER (PARTITION BY product_name, category, unit_price)
    FROM dim_products
)
SELECT table_name, surrogate_id, 'repeated' AS problem, first_id AS same_as
FROM members WHERE first_id < surrogate_id
UNION ALL SELECT table_name, surrogate_id, 'incomplete', NULL FROM members WHERE is_incomplete
UNION ALL SELECT table_name, surrogate_id, 'unused', NULL FROM members WHERE is_used IS NOT TRUE
"""

AUDIT_REVENUE = """
SELECT order_id, product_id, revenue, unit_price::DECIMAL(38, 4) * quantity AS expected_revenue,
       revenue - expected_revenue AS difference
FROM fact_orders JOIN dim_products USING (product_id)
WHERE revenue IS DISTINCT FROM expected_revenue
"""

ORDER_ID_GAPS = """
SELECT order_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - order_id - 1 AS missing_ids,
       order_date AS date_before, date_after
FROM (
    SELECT *, lead(order_id) OVER ids AS next_id, lead(order_date) OVER ids AS date_after
    FROM fact_orders WINDOW ids AS (ORDER BY order_id)
)
WHERE next_id - 1 > order_id
"""

RECONCILE_REPORTS = """
WITH covered (report, orders, revenue) AS (
    SELECT unnest(['overview_metrics', 'monthly_revenue']), count(*), sum(revenue) FROM fact_orders
    UNION ALL
    SELECT 'revenue_by_region', count(*), sum(revenue)
    FROM fact_orders JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'revenue_by_category', count(*), sum(revenue)
    FROM fact_orders JOIN dim_products USING (product_id)
)
SELECT report, orders AS covered_orders, coalesce(revenue, 0) AS reported_revenue,
       (SELECT count(*) FROM fact_orders) - orders AS missing_orders,
       (SELECT coalesce(sum(revenue), 0) FROM fact_orders) - reported_revenue AS missing_revenue,
       orders = (SELECT count(*) FROM fact_orders) AS balanced
FROM covered
"""
