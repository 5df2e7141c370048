"""What the ETL queries return, stated independently in DuckDB SQL. The tests compare the two."""

from starmart.functions.text import MISSING_TOKENS
from starmart.schemas import SALES_COLUMNS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TRIM_PATTERN = r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$"


def present(text: str) -> str:
    """SQL for a text, with null in place of a missing value."""
    return f"CASE WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN {text} END"


def try_cast_sql(column: str, text: str) -> str:
    """SQL for the value of a text from one of the typed columns; null if it is invalid."""
    digits = f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN trim({text}, ' ') END"
    number = f"TRY_CAST({digits} AS DECIMAL(38, 18))"
    return {
        "order_id": f"TRY_CAST(CASE WHEN {number} % 1 = 0 THEN {number} END AS BIGINT)",
        "quantity": f"TRY_CAST(trunc({number}) AS BIGINT)",
        "unit_price": f"TRY_CAST(round({number}, 4) AS DECIMAL(18, 4))",
        "order_date": (
            rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001' "
            f"THEN TRY_CAST({text} AS DATE) END"
        ),
    }[column]


def clean_region_sql(text: str) -> str:
    """SQL for the standard spelling of a region."""
    runs = rf"regexp_extract_all(regexp_replace({text}, '{_TRIM_PATTERN}', '', 'g'), '\pL+|\PL+')"
    recased = f"[upper(run[1]) || lower(run[2:]) FOR run IN {runs}]"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string({recased}, ''), '') END"


def build_etl_ctes(source: str) -> str:
    """Common table expressions from raw records in ``source`` up to the ``resolved`` orders."""
    texts = ", ".join(f"{present(name)} AS {name}" for name in SALES_COLUMNS)
    values = ", ".join(
        f"{try_cast_sql(name, name)} AS {name}"
        for name in ("order_id", "order_date", "unit_price", "quantity")
    )
    return f"""
    present AS (SELECT * REPLACE ({texts}) FROM {source}),
    parsed AS (SELECT * REPLACE ({values}, {clean_region_sql("region")} AS region) FROM present),
    valid AS (
        SELECT * REPLACE (coalesce(quantity, 1) AS quantity),
               TRY_CAST(unit_price::DECIMAL(38, 4) * coalesce(quantity, 1) AS DECIMAL(28, 4))
                   AS revenue
        FROM parsed
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
    ),
    clean AS (FROM valid QUALIFY source_seq = min(source_seq) OVER (PARTITION BY order_id)),
    new_customers AS (
        SELECT row_number() OVER (ORDER BY min(source_seq)) AS customer_id, customer_name, region
        FROM clean GROUP BY customer_name, region
    ),
    new_products AS (
        SELECT row_number() OVER (ORDER BY min(source_seq)) AS product_id,
               product_name, category, unit_price
        FROM clean GROUP BY product_name, category, unit_price
    ),
    resolved AS (
        SELECT s.*, c.customer_id, p.product_id
        FROM clean s
        JOIN new_customers c
          ON (s.customer_name, s.region) IS NOT DISTINCT FROM (c.customer_name, c.region)
        JOIN new_products p
          ON (s.product_name, s.category, s.unit_price)
             IS NOT DISTINCT FROM (p.product_name, p.category, p.unit_price)
    )"""


def _select_raw_and_cleaned(column: str, value: str) -> str:
    return (
        f"SELECT source_seq, {column} AS raw_text, {value} AS {column} FROM raw_sales"
    )


ETL_CTES = build_etl_ctes("raw_sales")
CLEAN_COLUMN_LIST = ", ".join((*SALES_COLUMNS, "revenue"))

CLEAN_SALES = f"WITH {ETL_CTES} SELECT {CLEAN_COLUMN_LIST}, source_seq FROM clean"

CUSTOMER_DIMENSION = f"WITH {ETL_CTES} SELECT * FROM new_customers"

PRODUCT_DIMENSION = f"WITH {ETL_CTES} SELECT * FROM new_products"

ORDER_FACT = f"""
WITH {ETL_CTES}
SELECT order_id, customer_id, product_id, quantity, revenue, order_date FROM resolved
"""

_DATE_FORMATS = (
    ("yyyy-MM-dd", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ("yyyy-MM-dd HH:mm:ss", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    ("dd/MM/yyyy", r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
    ("yyyyMMdd", r"\d{8}", "%Y%m%d"),
    ("yyyy-M-d", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
)
_DATE_CANDIDATES_SQL = " UNION ALL ".join(
    f"""SELECT source_seq, {rank} AS rank, '{name}' AS name,
               try_strptime(order_date, '{pattern}')::DATE AS day
        FROM raw_sales WHERE regexp_full_match(order_date, '{shape}') AND year(day) >= 1"""
    for rank, (name, shape, pattern) in enumerate(_DATE_FORMATS)
)

PARSE_MIXED_DATES = f"""
WITH fits AS (FROM ({_DATE_CANDIDATES_SQL}) QUALIFY rank = min(rank) OVER (PARTITION BY source_seq))
SELECT source_seq, name AS matched_format, day AS order_date, strftime(day, '%Y-%m') AS month
FROM raw_sales LEFT JOIN fits USING (source_seq)
"""

FILL_PRICES_AS_OF = f"""
WITH {ETL_CTES}
SELECT r.source_seq, r.order_id, d.unit_price AS filled_price, d.order_date AS donor_date,
       d.source_seq AS donor_seq
FROM parsed r
LEFT JOIN valid d
  ON d.product_name = r.product_name AND d.order_date <= r.order_date AND d.unit_price > 0
WHERE r.order_id IS NOT NULL AND r.order_date IS NOT NULL AND r.unit_price IS NULL
QUALIFY row_number()
    OVER (PARTITION BY r.source_seq ORDER BY d.order_date DESC, d.source_seq DESC) = 1
"""

CSV_MULTILINE_ROUND_TRIP = (
    f"WITH {ETL_CTES} SELECT * EXCLUDE (received_at) FROM present"
)

CLEAN_REGION = _select_raw_and_cleaned("region", clean_region_sql(present("region")))

CLEAN_QUANTITY = _select_raw_and_cleaned(
    "quantity", f"coalesce({try_cast_sql('quantity', 'quantity')}, 1)"
)

CLEAN_PRICE = _select_raw_and_cleaned(
    "unit_price", try_cast_sql("unit_price", "unit_price")
)

CLEAN_DATE = _select_raw_and_cleaned(
    "order_date", try_cast_sql("order_date", "order_date")
)

DROP_INCOMPLETE = f"WITH {ETL_CTES} SELECT * EXCLUDE (received_at, revenue) FROM valid"

DEDUP_KEEP_FIRST = f"WITH {ETL_CTES} SELECT order_id, source_seq FROM clean"

DERIVE_REVENUE = f"""
WITH {ETL_CTES} SELECT order_id, unit_price, quantity, source_seq, revenue FROM clean
"""

LOOKUP_CUSTOMER_KEY = f"""
WITH {ETL_CTES} SELECT order_id, customer_name, region, source_seq, customer_id FROM resolved
"""

LOOKUP_PRODUCT_KEY = f"""
WITH {ETL_CTES}
SELECT order_id, product_name, category, unit_price, source_seq, product_id FROM resolved
"""

NORMALISE = f"""
WITH {ETL_CTES}
SELECT 'orders' AS table_name, count(*) AS table_rows, min(order_id) AS first_key,
       max(order_id) AS last_key
FROM resolved
UNION ALL SELECT 'customers', count(*), min(customer_id), max(customer_id) FROM new_customers
UNION ALL SELECT 'products', count(*), min(product_id), max(product_id) FROM new_products
"""
