"""Test sketches, sampling and iterative ranking against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from starmart.etl.duckdb_sql import present
from starmart.products.queries import product_journey_rank
from starmart.quality.queries import approx_hot_customer_names
from starmart.reports import estimates, queries
from starmart.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql

SALES_JOIN_SQL = "fact_orders JOIN dim_products USING (product_id)"


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def folder(request) -> str:
    if request.param == "odd_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def many_partial_sketches(monkeypatch):
    monkeypatch.setattr("starmart.operators.sketches._TASKS_PER_MERGE", 2)


def run_exact_query(folder, sql):
    return run_sql(folder, sql)[1]


def test_distinct_customers(spark, folder):
    sql = f"""
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM {SALES_JOIN_SQL},
             unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) p (period)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
    """
    expected = {
        (category, period): (
            order_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )
        for category, period, order_count, customer_count in run_exact_query(
            folder, sql
        )
    }
    rows = queries.approx_distinct_customers(spark, folder).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_category_overlap(spark, folder):
    sql = f"""
        SELECT category, list(customer_id) FROM {SALES_JOIN_SQL}
        WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
    """
    buyers = {category: set(ids) for category, ids in run_exact_query(folder, sql)}
    rows = queries.approx_category_overlap(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(a, b) for a in buyers for b in buyers if a < b]
    )
    for a, b, est_union, est_overlap in rows:
        union = len(buyers[a] | buyers[b])
        overlap = len(buyers[a] & buyers[b])
        assert (est_union, est_overlap) == pytest.approx(
            (union, overlap), abs=max(2, 0.05 * union)
        )
        assert 0 <= est_overlap <= est_union


def test_order_value_quantiles(spark, folder):
    sql = """
        SELECT period, list(revenue::DOUBLE ORDER BY revenue)
        FROM fact_orders, unnest([strftime(order_date, '%Y-%m'), 'all']) AS periods (period)
        WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
    """
    values = dict(run_exact_query(folder, sql))
    rows = queries.approx_order_value_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(period, len(v)) for period, v in values.items()]
    )
    for period, order_count, *quantiles in rows:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            lo_rank = bisect_left(values[period], value)
            hi_rank = bisect_right(values[period], value)
            assert lo_rank < hi_rank
            assert (
                lo_rank <= (q + 0.002) * order_count + 1
                and hi_rank >= (q - 0.002) * order_count - 1
            )


def test_hot_customer_names(spark, folder):
    sql = f"SELECT {present('customer_name')} AS name, count(*) FROM raw_sales WHERE name NOTNULL"
    counts = dict(run_exact_query(folder, f"{sql} GROUP BY ALL"))
    tolerance = sum(counts.values()) / 1000
    rows = approx_hot_customer_names(spark, folder).collect()
    assert [row.position for row in rows] == list(range(1, min(20, len(counts)) + 1))
    top_counts = [counts.pop(row.customer_name) for row in rows]
    assert [row.approx_rows for row in rows] == pytest.approx(top_counts, abs=tolerance)
    assert all(count <= min(top_counts) + 2 * tolerance for count in counts.values())


def test_stratified_sample_has_expected_size_and_is_unbiased(spark, folder):
    sql = """
        SELECT strftime(order_date, '%Y-%m'), region, list(order_id ORDER BY order_id)
        FROM fact_orders LEFT JOIN dim_customers USING (customer_id) GROUP BY ALL
    """
    strata = {row[:2]: row[2] for row in run_exact_query(folder, sql)}
    percentile_ranks = defaultdict(list)
    for row in (
        queries.stratified_order_sample(spark, folder).orderBy("order_id").collect()
    ):
        ids, ranks = strata[row[:2]], percentile_ranks[row[:2]]
        ranks.append((ids.index(row.order_id) + 0.5) / len(ids))
        assert (row.pick_no, row.stratum_orders) == (len(ranks), len(ids))
        assert row.weight == len(ids) / math.ceil(len(ids) / 100)
    sizes = {stratum: len(set(ranks)) for stratum, ranks in percentile_ranks.items()}
    assert sizes == {
        stratum: math.ceil(len(ids) / 100) for stratum, ids in strata.items()
    }
    bias = sum(rank - 0.5 for ranks in percentile_ranks.values() for rank in ranks)
    assert abs(bias) <= 1.5 * math.sqrt(sum(sizes.values()))


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_tables):
    tables = Tables(spark, odd_tables)

    def sample_order_ids(orders_df, seed):
        sample_df = estimates.order_sample(
            orders_df, tables.customers, one_in=10, seed=seed
        )
        return {row.order_id for row in sample_df.collect()}

    baseline_ids = sample_order_ids(tables.orders, seed=1)
    assert sample_order_ids(tables.orders.repartition(3), seed=1) == baseline_ids
    assert sample_order_ids(tables.orders, seed=2) != baseline_ids


def test_journey_rank_matches_exact_pagerank(spark, folder):
    sql = f"""
        SELECT lag(product_name) OVER (PARTITION BY customer_id ORDER BY order_date, order_id),
               product_name
        FROM {SALES_JOIN_SQL} WHERE customer_id NOTNULL AND order_date NOTNULL AND product_name NOTNULL
    """
    transitions = run_exact_query(folder, sql)
    index = {name: i for i, name in enumerate({name for _, name in transitions})}
    weights = np.zeros((len(index), len(index)))
    for src, dst in transitions:
        if src not in (None, dst):
            weights[index[src], index[dst]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    weights /= weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(np.eye(len(index)) - 0.85 * weights.T, np.ones(len(index)))
    scores /= scores.sum()
    assert_same_rows(product_journey_rank(spark, folder).collect(), zip(index, scores))
