"""The seven headline reports.

Each takes an aggregate from :mod:`~starmart.reports.totals`, so several reports can share one scan
of the orders. Windows here are unpartitioned, but only run over monthly totals or after a limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import cast_to_doubles, growth_pct
from starmart.operators.ordered import with_rank
from starmart.reports import totals
from starmart.schemas import Star
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialise

DEFAULT_LIMIT = 10


def all_reports(star: Star, limit: int = DEFAULT_LIMIT) -> dict[str, DataFrame]:
    """Build all seven reports, keyed by name, from three column-pruned scans of the orders."""
    month_totals, customer_totals, product_totals = run_in_parallel(
        star.orders.sparkSession,
        lambda aggregate: materialise(aggregate(star.orders)),
        (totals.by_month, totals.by_customer, totals.by_product),
    )
    return {
        "overview_metrics": overview_metrics(customer_totals),
        "monthly_revenue": monthly_revenue(month_totals),
        "revenue_growth": revenue_growth(month_totals),
        "top_products": top_products(product_totals, star.products, limit),
        "revenue_by_region": revenue_by_region(customer_totals, star.customers),
        "revenue_by_category": revenue_by_category(product_totals, star.products),
        "top_customers": top_customers(customer_totals, star.customers, limit),
    }


def overview_metrics(customer_totals: DataFrame) -> DataFrame:
    """Return one row with total revenue, orders, distinct customers and mean non-null revenue."""
    total_revenue = F.sum("revenue").cast("double")
    return customer_totals.agg(
        total_revenue.alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.count("customer_id").alias("customers"),
        F.try_divide(total_revenue, F.sum("valued_orders")).alias("avg_order_value"),
    )


def monthly_revenue(month_totals: DataFrame) -> DataFrame:
    """Return revenue and all-time cumulative revenue for each month with orders."""
    cumulative = F.sum("revenue").over(Window.orderBy("month"))
    return (
        month_totals.select("month", "revenue", cumulative.alias("cumulative_revenue"))
        .withColumns(cast_to_doubles("revenue", "cumulative_revenue"))
        .orderBy("month")
    )


def revenue_growth(month_totals: DataFrame) -> DataFrame:
    """Return each month's percentage growth over the most recent prior month with orders."""
    prev_revenue = F.lag("revenue").over(Window.orderBy("month"))
    return (
        month_totals.select("month", "revenue", prev_revenue.alias("prev_revenue"))
        .withColumn("growth_pct", growth_pct(F.col("revenue"), F.col("prev_revenue")))
        .withColumns(cast_to_doubles("revenue", "prev_revenue"))
        .orderBy("month")
    )


def top_products(
    product_totals: DataFrame, products: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top products by revenue, summed across prices. A negative limit returns all."""
    sales = (
        product_totals.join(products, "product_id")
        .groupBy("product_name", "category")
        .agg(*totals.sums("units_sold", "revenue"))
        .orderBy(*_descending_order("revenue", "product_name", "category"))
    )
    return (sales if limit < 0 else sales.limit(limit)).withColumns(
        cast_to_doubles("revenue")
    )


def revenue_by_region(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count and revenue per customer region, highest revenue first."""
    regions = totals.by_region(customer_totals, customers)
    return regions.orderBy(*_descending_order("revenue", "region")).withColumns(
        cast_to_doubles("revenue")
    )


def revenue_by_category(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per product category, highest first."""
    return (
        totals.by_category(product_totals, products)
        .select("category", "revenue")
        .orderBy(*_descending_order("revenue", "category"))
        .withColumns(cast_to_doubles("revenue"))
    )


def top_customers(
    customer_totals: DataFrame, customers: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top customers by spend with their rank (1, 1, 3). A negative limit returns all."""
    spend = totals.spend_by_name(customer_totals, customers)
    sort_cols = _descending_order("total_spend", "customer_name", "region")
    if limit < 0:
        ranked = with_rank(
            materialise(spend), "total_spend", "spend_rank", descending=True
        )
    else:
        # Ranking after the limit is safe because the top N rows include every higher spender.
        rank = F.rank().over(Window.orderBy(sort_cols[0])).cast("long")
        ranked = spend.orderBy(*sort_cols).limit(limit).withColumn("spend_rank", rank)
    return ranked.orderBy(*sort_cols).withColumns(cast_to_doubles("total_spend"))


def _descending_order(metric_col: str, *tie_breakers: str) -> list[Column]:
    return [F.desc_nulls_last(metric_col), *map(F.asc_nulls_first, tie_breakers)]
