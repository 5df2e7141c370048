"""Tests for model accuracy on held-out data, data leakage, and sparse or empty inputs."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.models import queries
from starmart.models.categories import predict_categories
from starmart.models.forecast import forecast_revenue
from starmart.models.queries import (
    HISTORY_START,
    LAST_HALF_YEAR_START,
    LAST_QUARTER_START,
    QUARTER_DAYS,
)
from starmart.models.recommendations import recommend_products
from starmart.models.repeat_purchase import score_repeat_purchases
from starmart.models.segments import segment_customers
from starmart.schemas import ORDERS, PRODUCTS, RAW_RECORDS
from starmart.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql
from tests.frames import make_df


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.revenue_forecast,
        queries.repeat_purchase_scores,
        queries.product_recommendations,
        queries.category_prediction,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


class TestSegments:
    def test_segments_are_compact_and_ordered_by_spend(self, spark, sample_tables):
        rows = np.array(queries.customer_segments(spark, sample_tables).collect())
        log_features = np.log1p(rows[:, 1:4].clip(min=0))
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        segments = rows[:, 4].astype(int) - 1
        assert set(segments) == set(range(5))
        assert np.all(np.diff([rows[segments == s, 3].mean() for s in range(5)]) > 0)
        centroids = np.array([points[segments == s].mean(axis=0) for s in range(5)])
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()

    @pytest.mark.parametrize("kinds", [1, 3, 5])
    def test_rare_customer_profiles_get_their_own_segments(self, spark, kinds):
        spends = [-5] * 500 + [10, 11, 1_000, 1_001][: kinds - 1]
        orders = [(n, n, 1, 1, spend, "2023-01-01") for n, spend in enumerate(spends)]
        segments_df = segment_customers(make_df(spark, orders, ORDERS)).select(
            "segment", "total_spend"
        )
        assert_same_rows(
            segments_df.distinct().collect(), enumerate(sorted(set(spends)), 1)
        )


class TestForecast:
    @staticmethod
    def forecast(orders_df, products_df):
        forecast_df = forecast_revenue(
            orders_df, products_df, HISTORY_START, LAST_QUARTER_START, QUARTER_DAYS
        )
        return forecast_df.drop("actual").collect()

    def test_outperforms_recent_mean_baseline(self, spark, sample_tables):
        sql = """
            SELECT category, order_date, sum(revenue)::DOUBLE
            FROM fact_orders JOIN dim_products USING (product_id)
            WHERE category NOTNULL AND revenue NOTNULL AND order_date >= '2023-07-01' GROUP BY ALL
        """
        daily_revenue = {row[:2]: row[2] for row in run_sql(sample_tables, sql)[1]}
        baselines = Counter()
        for (category, day), revenue in daily_revenue.items():
            baselines[category] += (
                revenue / QUARTER_DAYS if day < LAST_QUARTER_START else 0
            )
        rows = queries.revenue_forecast(spark, sample_tables).collect()
        assert len(rows) == len(baselines) * QUARTER_DAYS
        assert_same_rows(
            [row[:4] for row in rows],
            [
                (*row[:2], daily_revenue.get(row[:2], 0.0), baselines[row.category])
                for row in rows
            ],
        )
        actual, baseline, forecast = np.array([row[2:] for row in rows]).T
        assert np.linalg.norm(forecast - actual) < np.linalg.norm(baseline - actual)

    def test_ignores_orders_after_cutoff(self, spark, odd_tables):
        _, products_df, orders_df = Tables(spark, odd_tables).star
        history_df = orders_df.filter(F.col("order_date") < LAST_QUARTER_START)
        assert_same_rows(
            self.forecast(orders_df, products_df),
            self.forecast(history_df, products_df),
        )

    @pytest.mark.parametrize(
        ("revenue", "day"), [(-5, "2022-01-01"), (5, "2021-01-01"), (5, "2023-09-30")]
    )
    def test_single_order_gives_bounded_forecast(self, spark, revenue, day):
        orders_df = make_df(spark, [(1, 1, 1, 1, revenue, day)], ORDERS)
        rows = self.forecast(
            orders_df, make_df(spark, [(1, "Pen", "Office", 5)], PRODUCTS)
        )
        assert len(rows) == QUARTER_DAYS and all(abs(row.forecast) <= 5 for row in rows)


class TestRepeatPurchase:
    def test_scores_meet_auc_and_brier_thresholds(self, spark, sample_tables):
        scores_df = queries.repeat_purchase_scores(spark, sample_tables)
        _, probabilities, labels = np.array(scores_df.collect()).T
        comparisons = np.sign(
            probabilities[labels == 1][:, None] - probabilities[labels == 0]
        )
        assert (comparisons.mean() + 1) / 2 >= 0.8
        assert ((probabilities - labels) ** 2).mean() <= 0.85 * labels.var()

    def test_orders_after_cutoff_affect_labels_but_not_scores(self, spark, odd_tables):
        orders_df = Tables(spark, odd_tables).orders
        cutoff = date(2023, 6, 6)
        scores_df = score_repeat_purchases(orders_df, cutoff, 4)
        history_scores_df = score_repeat_purchases(
            orders_df.filter(F.col("order_date") < cutoff), cutoff, 4
        )
        assert_same_rows(
            *(
                df.drop("ordered_again").collect()
                for df in (scores_df, history_scores_df)
            )
        )
        sql = """
            SELECT customer_id, bool_or(order_date BETWEEN '2023-06-06' AND '2023-06-09')
            FROM fact_orders WHERE customer_id NOTNULL
            GROUP BY ALL HAVING min(order_date) < '2023-06-06'
        """
        assert_same_rows(
            scores_df.drop("probability").collect(), run_sql(odd_tables, sql)[1]
        )

    def test_probability_defaults_to_half_without_history(self, spark):
        orders_df = make_df(spark, [(1, 1, 1, 1, 5, "2023-09-30")], ORDERS)
        scores_df = score_repeat_purchases(orders_df, LAST_QUARTER_START, QUARTER_DAYS)
        assert_same_rows(scores_df.collect(), [(1, 0.5, False)])


class TestRecommendations:
    @staticmethod
    def purchases(tables_dir):
        sql = f"""
            SELECT DISTINCT customer_id, product_name, order_date >= '{LAST_HALF_YEAR_START}'
            FROM fact_orders JOIN dim_products USING (product_id)
            WHERE customer_id NOTNULL AND order_date NOTNULL AND product_name NOTNULL
        """
        history, holdout = defaultdict(set), set()
        for customer, name, is_holdout in run_sql(tables_dir, sql)[1]:
            if is_holdout:
                holdout.add((customer, name))
            else:
                history[customer].add(name)
        return history, holdout

    def test_outperforms_popularity_baseline(self, spark, sample_tables):
        history, holdout = self.purchases(sample_tables)
        buyer_counts = Counter(name for names in history.values() for name in names)
        best_sellers = sorted(
            buyer_counts, key=lambda name: (-buyer_counts[name], name)
        )
        baseline = {
            (customer, name)
            for customer, names in history.items()
            for name in islice((name for name in best_sellers if name not in names), 10)
        }
        rows = queries.product_recommendations(spark, sample_tables).collect()
        recommended = {(row.customer_id, row.product_name) for row in rows}
        assert len(rows) == len(recommended) == len(baseline)
        assert len(recommended & holdout) >= 1.3 * len(baseline & holdout)

    def test_candidate_pruning_matches_full_ranking(
        self, spark, odd_tables, monkeypatch
    ):
        monkeypatch.setattr("starmart.models.recommendations._PLACES_PER_RUN", 3)
        _, products_df, orders_df = Tables(spark, odd_tables).star
        history, _ = self.purchases(odd_tables)
        catalogue = set().union(*history.values())
        full_ranking = recommend_products(
            orders_df, products_df, LAST_HALF_YEAR_START, limit=99
        ).collect()
        assert_same_rows(
            [(row.customer_id, row.product_name) for row in full_ranking],
            [
                (customer, name)
                for customer, names in history.items()
                for name in catalogue - names
            ],
        )
        assert all(math.isfinite(row.score) for row in full_ranking)
        top_df = recommend_products(
            orders_df, products_df, LAST_HALF_YEAR_START, limit=1
        )
        assert_same_rows(
            top_df.collect(), [row for row in full_ranking if row.position == 1]
        )

    def test_ignores_orders_after_cutoff(self, spark, odd_tables):
        _, products_df, orders_df = Tables(spark, odd_tables).star
        inputs = (
            orders_df,
            orders_df.filter(F.col("order_date") < LAST_HALF_YEAR_START),
        )
        recommendations = (
            recommend_products(df, products_df, LAST_HALF_YEAR_START) for df in inputs
        )
        assert_same_rows(*(df.collect() for df in recommendations))


class TestCategories:
    def test_holdout_accuracy_meets_threshold(self, spark, sample_tables):
        predictions_df = queries.category_prediction(spark, sample_tables)
        rows = predictions_df.filter(
            "held_out AND known_category IS NOT NULL"
        ).collect()
        assert (
            np.mean([row.predicted_category == row.known_category for row in rows])
            >= 0.8
        )

    def test_held_out_names_are_excluded_from_training(self, spark):
        products = [
            ("Red Pen", "b"),
            ("Red Pen", "a"),
            ("Red Pen", "NA"),
            ("Red Pen", None),
        ]
        products += [
            ("Red Mug", "c"),
            ("A MUG", "held"),
            ("pen?", None),
            ("!!", None),
            ("N/A", "d"),
        ]
        records = [
            (0, None, None, None, None, *product, None, None) for product in products
        ]
        predictions_df = predict_categories(make_df(spark, records, RAW_RECORDS))
        actual = {row.product_name: row[1:] for row in predictions_df.collect()}
        assert actual.pop("!!") in {(None, False, "a"), (None, False, "c")}
        assert actual == {
            "Red Pen": ("a", False, "a"),
            "Red Mug": ("c", False, "c"),
            "A MUG": ("held", True, "c"),
            "pen?": (None, False, "a"),
        }
