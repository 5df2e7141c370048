"""Sales breakdowns by month, region and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, format_month_index
from starmart.functions.money import cast_to_doubles
from starmart.functions.nulls import not_null
from starmart.operators.percentiles import exact_percentiles
from starmart.reports.attributes import with_product, with_region
from starmart.reports.totals import orders_and_revenue, sums
from starmart.schemas import Star

ORDER_VALUE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def sales_cube(star: Star) -> DataFrame:
    """Build a cube of orders, distinct customers, units and revenue by month, region and category.

    The ``all_`` flags distinguish subtotals from null dimension values. Each customer has one region,
    so distinct counts are additive across regions; only month and category need a per-customer rollup.
    """
    additive_measures = sums("orders", "units_sold", "revenue")
    group_keys = ("all_months", "all_categories", "month", "category")
    base_totals = (
        with_product(star.orders, star.products, "category", how="left")
        .groupBy("customer_id", month_index("order_date").alias("month"), "category")
        .agg(*orders_and_revenue(), F.sum("quantity").alias("units_sold"))
    )
    customer_keys = ["customer_id", "region"]
    grouping_sets = (["month", "category"], ["month"], ["category"], [])
    per_customer = (
        base_totals.join(star.customers.select(*customer_keys), "customer_id", "left")
        .groupingSets(
            [customer_keys + keys for keys in grouping_sets],
            *customer_keys,
            "month",
            "category"
        )
        .agg(
            _is_total("month", "all_months"),
            _is_total("category", "all_categories"),
            *additive_measures
        )
    )
    cube = (
        per_customer.groupBy(*group_keys, "region")
        .agg(F.count("customer_id").alias("customers"), *additive_measures)
        .groupingSets([[*group_keys, "region"], group_keys], *group_keys, "region")
        .agg(_is_total("region", "all_regions"), *sums("customers"), *additive_measures)
    )
    return cube.select(
        "all_months",
        "all_regions",
        "all_categories",
        format_month_index(F.col("month")).alias("month"),
        "region",
        "category",
        "orders",
        "customers",
        "units_sold",
        F.col("revenue").cast("double"),
    )


def top_products_by_region_month(star: Star, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue for each region and month, including ties."""
    valid_orders = star.orders.filter(not_null("order_date", "revenue"))
    sales = (
        with_product(
            with_region(valid_orders, star.customers),
            star.products,
            "product_name",
            "category",
        )
        .groupBy(
            "region",
            month_index("order_date").alias("month"),
            "product_name",
            "category",
        )
        .agg(F.sum("quantity").alias("units_sold"), F.sum("revenue").alias("revenue"))
    )
    # Spark also applies the rank limit before the shuffle, so no task processes an entire region.
    rank = F.rank().over(
        Window.partitionBy("region", "month").orderBy(F.desc("revenue"))
    )
    return (
        sales.withColumn("revenue_rank", rank)
        .filter(F.col("revenue_rank") <= top_n)
        .withColumn("revenue_rank", F.col("revenue_rank").cast("long"))
        .withColumn("month", format_month_index(F.col("month")))
        .withColumns(cast_to_doubles("revenue"))
    )


def order_value_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact order value percentiles for each region."""
    orders_with_region = with_region(orders, customers)
    percentiles = exact_percentiles(
        orders_with_region, ["region"], "revenue", ORDER_VALUE_PERCENTILES
    )
    return percentiles.withColumnRenamed("values", "orders")


def _is_total(column: str, flag_name: str) -> Column:
    return (F.grouping(column) == 1).alias(flag_name)
