"""Test each query against its DuckDB reference SQL, where available."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from starmart.customers.duckdb_sql import SIMILAR_CUSTOMER_NAMES
from starmart.customers.identity import find_similar_names
from starmart.named_queries import load_named_queries
from starmart.sources.tables import Tables
from tests.comparison import assert_matches_sql
from tests.settings import LARGE_INPUT_CONF, NON_DEFAULT_CONF, session_settings

SETTINGS_BY_INPUT = {
    "sample_tables": {},
    "odd_tables": LARGE_INPUT_CONF | NON_DEFAULT_CONF,
    "empty_tables": {},
}
ORDERED_QUERIES = {
    "monthly_revenue",
    "revenue_growth",
    "top_products",
    "revenue_by_region",
    "revenue_by_category",
    "top_customers",
}


def find_queries_with_sql():
    for name, query in load_named_queries().items():
        module = query.__module__.rpartition(".")[0] + ".duckdb_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            yield name, (query, sql)


QUERIES = dict(find_queries_with_sql())


@pytest.fixture(scope="module", params=SETTINGS_BY_INPUT)
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons for one dataset concurrently, since small jobs are mostly idle."""
    tables_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name):
        query, sql = QUERIES[name]
        assert_matches_sql(
            query(spark, tables_dir), tables_dir, sql, ordered=name in ORDERED_QUERIES
        )

    with session_settings(spark, SETTINGS_BY_INPUT[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_duplicate_names_are_paired_across_tiles(spark, odd_tables):
    pairs_df = find_similar_names(Tables(spark, odd_tables).customers, rows_per_tile=1)
    assert_matches_sql(pairs_df, odd_tables, SIMILAR_CUSTOMER_NAMES)
