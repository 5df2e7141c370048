"""Test that results stay correct when shuffle output is lost and stages are retried."""

import pytest

from starmart.customers import duckdb_sql as customers_sql
from starmart.customers.queries import customer_order_history
from starmart.etl import duckdb_sql as etl_sql
from starmart.etl.queries import order_fact
from tests.comparison import assert_matches_sql


@pytest.mark.usefixtures("as_if_large", "unreliable_executor")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(order_fact, etl_sql.ORDER_FACT, id="surrogate keys"),
        pytest.param(
            customer_order_history, customers_sql.CUSTOMER_ORDER_HISTORY, id="totals"
        ),
    ],
)
def test_row_numbering_is_stable_across_stage_retries(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)
