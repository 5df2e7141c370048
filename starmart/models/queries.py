"""Named queries that run the models against a directory of tables.

The default dates backtest on the second half of 2023, for a store whose history starts in 2021.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.models import (
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from starmart.sources.tables import Tables

HISTORY_START = date(2021, 1, 1)
LAST_HALF_YEAR_START = date(2023, 7, 1)
LAST_QUARTER_START = date(2023, 10, 1)
QUARTER_DAYS = 92


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.segment_customers(Tables(spark, data_dir).orders)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = LAST_QUARTER_START
) -> DataFrame:
    """Return forecast and actual daily revenue per category for one quarter."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_revenue(
        tables.orders, tables.products, HISTORY_START, start, QUARTER_DAYS
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, start: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict each customer's probability of ordering again within a quarter."""
    return repeat_purchase.score_repeat_purchases(
        Tables(spark, data_dir).orders, start, QUARTER_DAYS
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    tables = Tables(spark, data_dir)
    return recommendations.recommend_products(tables.orders, tables.products, before)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each product in the raw sales feed from its name alone."""
    return categories.predict_categories(Tables(spark, data_dir).raw_sales)
