"""The revenue reports as named queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import breakdowns, estimates, headline, totals, trends
from starmart.reports.headline import DEFAULT_LIMIT
from starmart.sources.scratch import scratch_folder
from starmart.sources.table_set import TableSet
from starmart.sources.tables import Tables


def overview_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue, order count, customer count and average order value."""
    return headline.overview_metrics(totals.by_customer(Tables(spark, folder).orders))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per month with a running total."""
    return headline.monthly_revenue(totals.by_month(Tables(spark, folder).orders))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month revenue growth in percent."""
    return headline.revenue_growth(totals.by_month(Tables(spark, folder).orders))


def top_products(
    spark: SparkSession, folder: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the best-selling products by revenue."""
    tables = Tables(spark, folder)
    return headline.top_products(
        totals.by_product(tables.orders), tables.products, limit
    )


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue per customer region."""
    tables = Tables(spark, folder)
    return headline.revenue_by_region(
        totals.by_customer(tables.orders), tables.customers
    )


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product category."""
    tables = Tables(spark, folder)
    return headline.revenue_by_category(
        totals.by_product(tables.orders), tables.products
    )


def top_customers(
    spark: SparkSession, folder: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the highest-spending customers with their rank."""
    tables = Tables(spark, folder)
    return headline.top_customers(
        totals.by_customer(tables.orders), tables.customers, limit
    )


def region_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, running total and growth for each region."""
    tables = Tables(spark, folder)
    return trends.region_monthly_growth(tables.orders, tables.customers)


def category_quarter_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return category revenue pivoted by quarter, with year-over-year growth."""
    tables = Tables(spark, folder)
    return trends.category_quarter_pivot(tables.orders, tables.products)


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily series with moving average revenue and rolling active customers."""
    return trends.daily_sales_trend(Tables(spark, folder).orders)


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return days when a region's revenue is an outlier relative to its previous four weeks."""
    tables = Tables(spark, folder)
    return trends.daily_revenue_anomalies(tables.orders, tables.customers)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every combination of month, region and category."""
    return breakdowns.sales_cube(Tables(spark, folder).star)


def top_products_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products per region and month."""
    return breakdowns.top_products_by_region_month(Tables(spark, folder).star)


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact percentiles of order value per region."""
    tables = Tables(spark, folder)
    return breakdowns.order_value_percentiles(tables.orders, tables.customers)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per category by month, year and overall from stored sketches."""
    tables = Tables(spark, folder)
    output = TableSet(spark, scratch_folder(spark))
    sketches = estimates.store_customer_sketches(tables.orders, tables.products, output)
    return estimates.distinct_customers(sketches)


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the customer overlap for each pair of categories."""
    tables = Tables(spark, folder)
    return estimates.category_overlap(tables.orders, tables.products)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles per month and overall."""
    return estimates.order_value_quantiles(Tables(spark, folder).orders)


def stratified_order_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted 1% sample of orders, stratified by month and region."""
    tables = Tables(spark, folder)
    return estimates.order_sample(tables.orders, tables.customers, seed=seed)
