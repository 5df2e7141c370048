"""Tests for physical plan properties that affect scalability but are not visible in small results."""

import re

import pytest

from starmart.customers import queries as customers
from starmart.etl import queries as etl
from starmart.etl import step_queries
from starmart.quality import queries as quality
from starmart.reports import queries as reports


@pytest.fixture
def plan_of(spark, odd_tables, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(query) -> str:
        query(spark, odd_tables).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.monthly_revenue, {"order_date", "revenue"}),
        (reports.overview_metrics, {"customer_id", "revenue"}),
        (reports.revenue_by_region, {"customer_id", "revenue", "region"}),
        (reports.revenue_by_category, {"product_id", "revenue", "category"}),
    ],
)
def test_reports_prune_unused_columns(plan_of, query, columns):
    assert get_scanned_columns(plan_of(query)) == columns


def test_null_filters_are_pushed_down(plan_of):
    pushed_filters = "PushedFilters: [IsNotNull(customer_id), IsNotNull(order_date)]"
    assert pushed_filters in plan_of(customers.cohort_retention)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [reports.top_customers, reports.top_products, reports.sales_cube]
)
def test_large_dimensions_join_after_aggregation_without_broadcast(plan_of, query):
    plan = plan_of(query)
    assert "Broadcast" not in plan
    assert "partial_sum(revenue" in plan[plan.index("Join") :]


def test_cleaning_parses_once_and_deduplicates_before_single_shuffle(plan_of):
    post_shuffle, pre_shuffle = plan_of(etl.clean_sales).split("Exchange")
    assert "partial_min_by" in pre_shuffle and "Filter " not in pre_shuffle
    assert "Python" not in post_shuffle + pre_shuffle


def test_dropping_invalid_records_does_not_parse_them_twice(plan_of):
    assert "Filter " not in plan_of(step_queries.drop_incomplete)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (quality.duplicate_conflicts, "raw_sales"),
        (quality.reconcile_reports, "fact_orders"),
    ],
)
def test_quality_checks_do_not_rescan_source_table(plan_of, query, table):
    assert table not in plan_of(query)


def test_foreign_key_check_broadcasts_only_invalid_keys(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    joins = re.findall(r"(\w+Join) .*, Inner", plan_of(quality.check_foreign_keys))
    assert joins == ["BroadcastHashJoin"] * 2


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_customers)
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(reports.top_products_by_region_month)
    )


def test_order_history_windows_are_partitioned_by_slice(plan_of):
    windows = re.findall(r"Window \[.*", plan_of(customers.customer_order_history))
    assert windows and all("_slice" in window for window in windows)
