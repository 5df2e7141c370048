"""Price history, price indices and elasticity. Products are identified by name and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, format_month_index
from starmart.functions.nulls import not_null
from starmart.reports.attributes import with_product

_PRODUCT_KEYS = ("product_name", "category")
# A category's prices are treated as constant below this sum of squared log-price deviations.
_MIN_PRICE_SPREAD = 1e-9


def price_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history over ``[valid_from, valid_to)`` intervals.

    The daily price comes from the day's last order. Windows run over one row per product and day.
    """
    daily_prices = (
        with_product(orders, products, *_PRODUCT_KEYS, "unit_price")
        .filter(not_null("order_date", "product_name", "unit_price"))
        .groupBy(*_PRODUCT_KEYS, F.col("order_date").alias("valid_from"))
        .agg(F.max_by("unit_price", "order_id").alias("unit_price"))
    )
    window = Window.partitionBy(*_PRODUCT_KEYS).orderBy("valid_from")
    price_changes = daily_prices.withColumn(
        "price_before", F.lag("unit_price").over(window)
    ).filter(~F.col("unit_price").eqNullSafe(F.col("price_before")))
    return price_changes.select(
        *_PRODUCT_KEYS,
        F.row_number().over(window).cast("long").alias("version"),
        "unit_price",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def category_price_index(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-over-month Laspeyres price and Paasche volume indices per category.

    The indices cover only products sold in both months. Multiplying them gives the revenue ratio
    for those products.
    """
    monthly = (
        _dated_sales(orders.filter(F.col("revenue") > 0), products)
        .groupBy(*_PRODUCT_KEYS, "month")
        .agg(
            F.sum("units").alias("q1"), (F.sum("revenue") / F.sum("units")).alias("p1")
        )
    )
    window = Window.partitionBy(*_PRODUCT_KEYS).orderBy("month")
    lag_cols = {"month_before": "month", "p0": "p1", "q0": "q1"}
    p0, q0, p1, q1 = map(F.col, ("p0", "q0", "p1", "q1"))
    return (
        monthly.withColumns(
            {name: F.lag(source).over(window) for name, source in lag_cols.items()}
        )
        .filter(F.col("month_before") == F.col("month") - 1)
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("matched_products"),
            (F.sum(p1 * q0) / F.sum(p0 * q0)).alias("price_index"),
            (F.sum(p1 * q1) / F.sum(p1 * q0)).alias("volume_index"),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def price_elasticity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate price elasticity per category by regressing log monthly units on log price.

    Product fixed effects prevent cheap best sellers from being mistaken for a price effect.
    """
    mean_price = F.sum(F.col("units") * F.col("unit_price")) / F.sum("units")
    observations = (
        _dated_sales(orders, products)
        .filter(F.col("category").isNotNull() & (F.col("unit_price") > 0))
        .groupBy(*_PRODUCT_KEYS, "month")
        .agg(F.log(F.sum("units")).alias("y"), F.log(mean_price).alias("x"))
    )
    moments = observations.groupBy(*_PRODUCT_KEYS).agg(
        F.count("*").alias("months"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_sxx("y", "x").alias("xx"),
    )
    return moments.groupBy("category").agg(
        F.count("*").alias("products"),
        F.sum("months").alias("observations"),
        F.when(F.sum("xx") >= _MIN_PRICE_SPREAD, F.sum("xy") / F.sum("xx")).alias(
            "elasticity"
        ),
    )


def _dated_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Select dated orders of named products, excluding returns, and add ``month`` and ``units``."""
    return (
        with_product(
            orders.filter(F.col("quantity") > 0), products, *_PRODUCT_KEYS, "unit_price"
        )
        .filter(not_null("order_date", "product_name"))
        .withColumn("month", month_index("order_date"))
        .withColumn("units", F.col("quantity").cast("double"))
    )
