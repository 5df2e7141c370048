"""Revenue time series. All window functions run over data pre-aggregated by day, month or year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, format_month_index
from starmart.functions.money import cast_to_doubles, growth_pct, sum_or_zero
from starmart.functions.nulls import not_null
from starmart.operators.series import fill_gaps
from starmart.reports.attributes import with_product, with_region

_QUARTERS = {"q1": 1, "q2": 2, "q3": 3, "q4": 4}
_AVERAGE_DAYS = 7
_ACTIVE_DAYS = 28


def region_monthly_growth(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue, its running total and its growth for each region and month with orders."""
    monthly = (
        with_region(orders.filter(not_null("order_date")), customers)
        .groupBy("region", month_index("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    region_window = Window.partitionBy("region").orderBy("month")
    return (
        monthly.withColumn("cumulative_revenue", F.sum("revenue").over(region_window))
        .withColumn("prev_revenue", F.lag("revenue").over(region_window))
        .withColumn("growth_pct", growth_pct(F.col("revenue"), F.col("prev_revenue")))
        .withColumn("month", format_month_index(F.col("month")))
        .withColumns(cast_to_doubles("revenue", "cumulative_revenue", "prev_revenue"))
    )


def category_quarter_pivot(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pivot revenue by quarter for each category and calendar year, with year-over-year growth."""
    quarter_aggs = (
        sum_or_zero(F.when(F.col("quarter") == quarter, F.col("revenue"))).alias(name)
        for name, quarter in _QUARTERS.items()
    )
    yearly = (
        with_product(orders.filter(not_null("order_date")), products, "category")
        .groupBy(
            "category",
            F.year("order_date").cast("long").alias("order_year"),
            F.quarter("order_date").alias("quarter"),
        )
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("category", "order_year")
        .agg(*quarter_aggs, sum_or_zero("revenue").alias("revenue"))
    )
    prior_year_window = (
        Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    )
    return (
        yearly.withColumn("prior_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("growth_pct", growth_pct(F.col("revenue"), F.col("prior_revenue")))
        .withColumns(cast_to_doubles(*_QUARTERS, "revenue", "prior_revenue"))
    )


def daily_sales_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with a 7-day moving average and 28-day active customers."""
    dated = orders.filter(not_null("order_date"))
    sales = dated.groupBy("order_date").agg(
        F.count("*").alias("orders"), sum_or_zero("revenue").alias("revenue")
    )
    daily = fill_gaps(sales, "order_date").join(
        _activity_changes(dated), "order_date", "left"
    )
    date_window = Window.orderBy("order_date")
    rolling_revenue = F.sum("revenue").over(
        date_window.rowsBetween(1 - _AVERAGE_DAYS, 0)
    )
    return daily.select(
        "order_date",
        "orders",
        F.col("revenue").cast("double"),
        (rolling_revenue.cast("double") / _AVERAGE_DAYS).alias("avg_revenue_7d"),
        F.coalesce(F.sum("change").over(date_window), F.lit(0)).alias(
            "active_customers_28d"
        ),
    )


def daily_revenue_anomalies(
    orders: DataFrame,
    customers: DataFrame,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Return days when the absolute z-score of a region's revenue exceeds ``threshold``.

    The baseline is the mean of the preceding ``baseline_days``; days without orders count as 0.
    """
    sales = (
        with_region(orders.filter(not_null("order_date", "revenue")), customers)
        .groupBy("region", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    lookback = (
        Window.partitionBy("region")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    daily = fill_gaps(sales, "order_date", group=["region"]).withColumns(
        {
            "known_days": F.count("*").over(lookback),
            "baseline": F.sum("revenue").over(lookback).cast("double") / baseline_days,
            "deviation": F.stddev_samp("revenue").over(lookback),
        }
    )
    z_score = F.try_divide(F.col("revenue") - F.col("baseline"), F.col("deviation"))
    return (
        daily.withColumns(cast_to_doubles("revenue"))
        .filter((F.col("known_days") == baseline_days) & (F.abs(z_score) > threshold))
        .select("region", "order_date", "revenue", "baseline", z_score.alias("z_score"))
    )


def _activity_changes(orders: DataFrame) -> DataFrame:
    """Return the daily net change in the number of active customers.

    Each order date starts an interval that ends after ``_ACTIVE_DAYS`` or at the customer's next
    order date, whichever comes first. Emitting +1 at the start and -1 at the end avoids exploding
    each interval into one row per day.
    """
    day = F.col("order_date")
    next_order_date = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    intervals = (
        orders.select("customer_id", day)
        .filter(not_null("customer_id"))
        .distinct()
        .withColumn("end", F.least(F.date_add(day, _ACTIVE_DAYS), next_order_date))
    )
    deltas = intervals.select(F.stack(F.lit(2), day, F.lit(1), F.col("end"), F.lit(-1)))
    return (
        deltas.toDF("order_date", "change")
        .groupBy(day)
        .agg(F.sum("change").alias("change"))
    )
