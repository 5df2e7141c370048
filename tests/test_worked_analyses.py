"""Analyses of five orders, worked out by hand. The shop is made up for the test."""

from datetime import datetime

import pytest

from starmart.customers.lifecycle import (
    compute_cohort_retention,
    compute_growth_accounting,
)
from starmart.customers.value import compute_rfm_scores
from starmart.products.prices import category_price_index
from starmart.quality.integrity import dimension_problems
from starmart.quality.raw_feed import arrival_completeness, repair_impact
from starmart.reports.breakdowns import sales_cube
from starmart.schemas import RAW_SALES
from tests.comparison import assert_same_rows
from tests.frames import make_df, make_star


@pytest.fixture(scope="module")
def star(spark):
    customers = [
        (1, "Ana", "North"),
        (2, "Bo", None),
        (3, "Cy", "North"),
        (4, "Ana", "North"),
    ]
    products = [
        (1, "Pen", "Office", 2),
        (2, "Pen", "Office", 3),
        (3, "Ink", "Office", 10),
    ]
    orders = [
        (1, 1, 1, 10, 20, "2024-01-10"),
        (2, 2, 3, 1, 10, "2024-01-20"),
        (3, 1, 2, 4, 12, "2024-02-10"),
        (4, 3, 3, 2, 20, "2024-02-29"),
        (5, 2, 3, -1, -10, "2024-03-01"),
    ]
    return make_star(spark, customers, products, orders)


@pytest.fixture(scope="module")
def feed(spark):
    records = [
        (1, "1", "North", "2"),
        (1, "02", "north", None),
        (1, "3", "North", "2.5"),
        (3, "4", "North", "two"),
        (4, "1", "north", "9"),
    ]
    rows = [
        (
            seq,
            datetime(2024, month, 9),
            order_id,
            "2024-01-05",
            "Ana",
            region,
            "Pen",
            None,
            "10",
            quantity,
        )
        for seq, (month, order_id, region, quantity) in enumerate(records)
    ]
    return make_df(spark, rows, RAW_SALES)


def test_cohort_retention(star):
    assert_same_rows(
        compute_cohort_retention(star.orders).collect(),
        [
            ("2024-01", 0, 2, 2, 1.0, 30.0),
            ("2024-01", 1, 2, 1, 0.5, 12.0),
            ("2024-01", 2, 2, 1, 0.5, -10.0),
            ("2024-02", 0, 1, 1, 1.0, 20.0),
            ("2024-02", 1, 1, 0, 0.0, 0.0),
        ],
    )


def test_growth_accounting(star):
    expected = [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 2, 1, 1, 0, 1),
        ("2024-03", 1, 0, 0, 1, 2),
    ]
    assert_same_rows(compute_growth_accounting(star.orders).collect(), expected)


def test_rfm_scores(star):
    expected = [
        (1, 20, 2, 32.0, 1, 2, 4),
        (2, 0, 2, 0.0, 4, 2, 1),
        (3, 1, 1, 20.0, 2, 1, 2),
    ]
    assert_same_rows(compute_rfm_scores(star.orders).collect(), expected)


def test_cube_counts_distinct_customers_and_distinguishes_nulls_from_totals(star):
    region_totals = sales_cube(star).filter("all_months AND all_categories")
    assert_same_rows(
        region_totals.drop(
            "all_months", "all_categories", "month", "category"
        ).collect(),
        [
            (True, None, 5, 3, 16, 52),
            (False, "North", 3, 2, 16, 52),
            (False, None, 2, 1, 0, 0),
        ],
    )


def test_price_index_is_weighted_by_previous_month_quantities(star):
    expected = [("Office", "2024-02", 2, (3 * 10 + 10) / 30, 32 / (3 * 10 + 10))]
    assert_same_rows(
        category_price_index(star.orders, star.products).collect(), expected
    )


def test_dimension_problems(star):
    expected = [(2, "incomplete", None), (4, "unused", None), (4, "repeated", 1)]
    assert_same_rows(
        dimension_problems(star).collect(), [("customers", *row) for row in expected]
    )


def test_repair_impact(feed):
    low_impact_repairs = (
        "id_reformatted",
        "region_respelled",
        "quantity_missing",
        "quantity_invalid",
    )
    expected = [(repair, 1, 10.0, 1 / 6) for repair in low_impact_repairs]
    expected += [(repair, 1, 20.0, 1 / 3) for repair in ("none", "quantity_truncated")]
    assert_same_rows(repair_impact(feed).collect(), expected)


def test_arrival_completeness(feed):
    expected = [("2024-01", 0, 3, 50.0, 0.75), ("2024-01", 2, 1, 10.0, 1.0)]
    assert_same_rows(arrival_completeness(feed).collect(), expected)
