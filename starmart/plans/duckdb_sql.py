"""Independent DuckDB SQL reference queries, which tests compare with the jobs' dry runs."""

from starmart.etl.duckdb_sql import CLEAN_COLUMN_LIST, ETL_CTES
from starmart.reports import duckdb_sql as reports

_ORDER = "order_id, customer_id, product_id, quantity, revenue, order_date"

_MERGED_DIMENSIONS = f"""{ETL_CTES},
all_customers AS (
    SELECT *, false AS is_new FROM dim_customers
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM dim_customers)
               + row_number() OVER (ORDER BY n.customer_id),
           customer_name, region, true
    FROM new_customers n ANTI JOIN dim_customers s
      ON (n.customer_name, n.region) IS NOT DISTINCT FROM (s.customer_name, s.region)
),
all_products AS (
    SELECT *, false AS is_new FROM dim_products
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM dim_products)
               + row_number() OVER (ORDER BY n.product_id),
           product_name, category, unit_price, true
    FROM new_products n ANTI JOIN dim_products s
      ON (n.product_name, n.category, n.unit_price)
         IS NOT DISTINCT FROM (s.product_name, s.category, s.unit_price)
)"""


def _long_form(
    report_name: str, sql: str, labels: str, order_by: str, *measures: str
) -> str:
    values = ", ".join(f"{measure}::DOUBLE" for measure in measures)
    return f"""
    SELECT '{report_name}', position, {labels}, unnest({list(measures)}), unnest([{values}])
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS position FROM ({sql}))"""


APPEND_NEW_ORDERS = f"""
SELECT {_ORDER} FROM fact_orders
UNION ALL
SELECT {_ORDER} FROM staged_orders ANTI JOIN fact_orders USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage_seq) = 1
"""

UPSERT_ORDERS = f"""
WITH merged AS (
    SELECT {_ORDER} FROM (FROM fact_orders UNION ALL BY NAME FROM staged_orders)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage_seq DESC NULLS LAST) = 1
)
SELECT m.*, CASE WHEN s.order_id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN fact_orders s ON s.order_id = m.order_id
"""

RESTATED_MONTHS = f"""
WITH states AS (
    SELECT order_date, revenue, false AS is_after FROM fact_orders
    UNION ALL
    SELECT order_date, revenue, true FROM ({UPSERT_ORDERS})
)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) FILTER (NOT is_after) AS orders_before,
       coalesce(sum(revenue) FILTER (NOT is_after), 0) AS revenue_before,
       count(*) FILTER (is_after) AS orders_after,
       coalesce(sum(revenue) FILTER (is_after), 0) AS revenue_after,
       orders_before <> orders_after OR revenue_before <> revenue_after AS changed
FROM states GROUP BY 1
"""

MERGE_DIMENSIONS = f"""
WITH {_MERGED_DIMENSIONS}
SELECT 'products' AS table_name, product_id AS surrogate_id, product_name AS name,
       category AS label, unit_price, is_new
FROM all_products
UNION ALL
SELECT 'customers', customer_id, customer_name, region, NULL, is_new FROM all_customers
"""

INCREMENTAL_LOAD = f"""
WITH {_MERGED_DIMENSIONS}
SELECT {_ORDER}, false AS is_new FROM fact_orders
UNION ALL
SELECT order_id, min(customer_id), min(product_id), quantity, revenue, order_date, true
FROM (FROM clean ANTI JOIN fact_orders USING (order_id)) s
JOIN all_customers c ON (s.customer_name, s.region) IS NOT DISTINCT FROM (c.customer_name, c.region)
JOIN all_products p
  ON (s.product_name, s.category, s.unit_price)
     IS NOT DISTINCT FROM (p.product_name, p.category, p.unit_price)
GROUP BY order_id, quantity, revenue, order_date
"""

CONSOLIDATE_DIMENSIONS = """
WITH members (table_name, id, surrogate_id) AS (
    SELECT 'customers', customer_id, min(customer_id) OVER (PARTITION BY customer_name, region)
    FROM dim_customers
    UNION ALL
    SELECT 'products', product_id,
           min(product_id) OVER (PARTITION BY product_name, category, unit_price)
    FROM dim_products
),
sales (table_name, id, order_id, revenue) AS (
    SELECT unnest(['customers', 'products']), unnest([customer_id, product_id]), order_id, revenue
    FROM fact_orders
)
SELECT table_name, surrogate_id, count(DISTINCT id) - 1 AS merged_rows, count(order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue
FROM members LEFT JOIN sales USING (table_name, id) GROUP BY table_name, surrogate_id
"""

_DIFFERENCES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in CLEAN_COLUMN_LIST.split(", ")[1:]
)

REFRESH_CHANGE_LOG = f"""
WITH {ETL_CTES},
compared AS (
    SELECT order_id,
           CASE WHEN o.order_id IS NULL THEN 'added'
                WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           if(change = 'changed', concat_ws(',', {_DIFFERENCES}), NULL) AS differing,
           o.revenue AS old_revenue, n.revenue AS new_revenue
    FROM (FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
          LEFT JOIN dim_products USING (product_id)) o
    FULL JOIN clean n USING (order_id)
)
FROM compared WHERE differing IS DISTINCT FROM ''
"""

REFRESH_KEY_MAP = f"""
WITH {ETL_CTES}
SELECT o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       coalesce(o.customer_name, n.customer_name) AS customer_name,
       coalesce(o.region, n.region) AS region,
       CASE WHEN o.customer_id IS NULL THEN 'added'
            WHEN n.customer_id IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM dim_customers o FULL JOIN new_customers n
  ON (o.customer_name, o.region) IS NOT DISTINCT FROM (n.customer_name, n.region)
"""

FLAT_ORDER_EXPORT = f"""
SELECT {CLEAN_COLUMN_LIST}, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month
FROM fact_orders
LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
"""

_BUNDLE_PARTS = (
    _long_form(
        "overview_metrics",
        reports.OVERVIEW_METRICS,
        "NULL, NULL",
        "total_orders",
        *("total_revenue", "total_orders", "customers", "avg_order_value"),
    ),
    _long_form(
        "monthly_revenue",
        reports.MONTHLY_REVENUE,
        "month, NULL",
        "month NULLS FIRST",
        *("revenue", "cumulative_revenue"),
    ),
    _long_form(
        "revenue_growth",
        reports.REVENUE_GROWTH,
        "month, NULL",
        "month NULLS FIRST",
        *("revenue", "prev_revenue", "growth_pct"),
    ),
    _long_form(
        "top_products",
        reports.TOP_PRODUCTS,
        "product_name, category",
        "revenue DESC, product_name NULLS FIRST, category NULLS FIRST",
        *("units_sold", "revenue"),
    ),
    _long_form(
        "revenue_by_region",
        reports.REVENUE_BY_REGION,
        "region, NULL",
        "revenue DESC, region NULLS FIRST",
        *("orders", "revenue"),
    ),
    _long_form(
        "revenue_by_category",
        reports.REVENUE_BY_CATEGORY,
        "category, NULL",
        "revenue DESC, category NULLS FIRST",
        "revenue",
    ),
    _long_form(
        "top_customers",
        reports.TOP_CUSTOMERS,
        "customer_name, region",
        "spend_rank, customer_name NULLS FIRST, region NULLS FIRST",
        *("total_spend", "spend_rank"),
    ),
)

REPORT_BUNDLE = f"""
SELECT * FROM ({" UNION ALL ".join(_BUNDLE_PARTS)})
    AS bundle (report, position, label, sublabel, measure, value)
"""
