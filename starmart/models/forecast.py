"""A top-down forecast of daily revenue per category.

Daily revenue per category is noisy, but all categories share the same calendar effects. Trend,
month and weekday effects are therefore fitted on total revenue, then scaled to each category's
recent level.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import sum_or_zero
from starmart.functions.nulls import not_null
from starmart.reports.attributes import with_product
from starmart.sources.scratch import materialise

_LEVEL_WINDOW_DAYS = 365
_SHRINKAGE = 1e-3


def forecast_revenue(
    orders: DataFrame,
    products: DataFrame,
    history_start: date,
    start: date,
    horizon_days: int,
) -> DataFrame:
    """Return actual, baseline and forecast revenue per category and day.

    The forecast covers ``horizon_days`` days from ``start`` and is trained only on orders from
    ``history_start`` to the day before ``start``. The baseline is the category's mean daily revenue
    over the preceding ``horizon_days`` days.
    """
    order_date = F.col("order_date")
    end = start + timedelta(horizon_days - 1)
    daily_revenue = materialise(
        with_product(
            orders.filter(order_date.between(history_start, end)), products, "category"
        )
        .filter(not_null("category", "revenue"))
        .groupBy("category", order_date)
        .agg(F.sum("revenue").alias("revenue"))
    )
    history = daily_revenue.filter(order_date < start)
    factors = _fit_calendar_factors(history, history_start, start, end)

    def sum_trailing_revenue(days: int) -> Column:
        return sum_or_zero(
            F.when(order_date >= start - timedelta(days), F.col("revenue"))
        ).cast("double")

    recent_factors = factors.filter(
        order_date.between(start - timedelta(_LEVEL_WINDOW_DAYS), start - timedelta(1))
    )
    levels = history.groupBy("category").agg(
        (sum_trailing_revenue(horizon_days) / horizon_days).alias("baseline"),
        (
            sum_trailing_revenue(_LEVEL_WINDOW_DAYS)
            / recent_factors.agg(F.sum("factor")).first()[0]
        ).alias("level"),
    )
    return (
        levels.withColumn("order_date", _explode_date_range(start, end))
        .join(F.broadcast(factors), "order_date")
        .join(daily_revenue, ["category", "order_date"], "left")
        .select(
            "category",
            "order_date",
            F.coalesce("revenue", F.lit(0)).cast("double").alias("actual"),
            "baseline",
            (F.col("level") * F.col("factor")).alias("forecast"),
        )
    )


def _fit_calendar_factors(
    history: DataFrame, history_start: date, start: date, end: date
) -> DataFrame:
    """Fit a log-linear model and return each day's ``factor``: expected revenue over the mean."""
    dates = _explode_date_range(history_start, end).alias("order_date")
    calendar = history.sparkSession.range(1, numPartitions=1).select(dates)
    clipped_revenue = F.greatest(F.sum("revenue").cast("double"), F.lit(0.0))
    daily_totals = history.groupBy("order_date").agg(clipped_revenue.alias("takings"))
    total_revenue = daily_totals.agg(F.sum("takings")).first()[0]
    if not total_revenue:
        return calendar.withColumn("factor", F.lit(1.0))

    features = F.array(
        F.datediff("order_date", F.lit(start)) / 365,
        *((F.month("order_date") == month).cast("double") for month in range(1, 13)),
        *((F.weekday("order_date") == weekday).cast("double") for weekday in range(7)),
    )
    calendar = calendar.withColumn("features", array_to_vector(features))
    mean_revenue = total_revenue / (start - history_start).days
    training = materialise(
        calendar.filter(F.col("order_date") < start)
        .join(daily_totals, "order_date", "left")
        .withColumn("label", F.coalesce("takings", F.lit(0.0)) / mean_revenue)
    )
    model = GeneralizedLinearRegression(
        family="poisson", regParam=_SHRINKAGE, tol=1e-4, predictionCol="factor"
    ).fit(training)
    return model.transform(calendar).select("order_date", "factor")


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end)))
