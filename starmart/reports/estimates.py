"""Approximate reports built on sketches and samples to avoid shuffling the whole fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, format_month_index
from starmart.functions.nulls import not_null
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import number_rows, scan_in_order
from starmart.operators.sampling import stratified_sample
from starmart.operators.sketches import partial_sketches
from starmart.reports.attributes import with_product, with_region
from starmart.sources.table_set import Changes, TableSet

SKETCH_TABLE = "customer_sketches"
# HyperLogLog with 2^15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15
# A KLL sketch of this size has a normalised rank error below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HLL sketch of customers per category and month."""
    sales = with_product(
        orders.filter(not_null("customer_id", "order_date")), products, "category"
    )
    sales_with_month = sales.withColumn("month", month_index("order_date"))
    sketches = _sketch_customers(sales_with_month, "category", "month")
    return sketches.withColumn("month", format_month_index(F.col("month")))


def store_customer_sketches(
    orders: DataFrame, products: DataFrame, output: TableSet
) -> DataFrame:
    """Overwrite the ``customer_sketches`` table in ``output`` and read it back."""
    changes = Changes(replace={SKETCH_TABLE: customer_sketches(orders, products)})
    return output.save(changes).read(SKETCH_TABLE)


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per category by month, year and ``all``."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def category_overlap(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of categories.

    Builds one sketch per category and merges them pairwise, avoiding a self-join on customers.
    """
    sales = with_product(orders, products, "category").filter(
        not_null("customer_id", "category")
    )
    sketches = _sketch_customers(sales, "category").drop("orders")
    numbered = number_rows(sketches, ["category"], "place")
    sketches_a = numbered.toDF("category_a", "sketch_a", "place_a")
    sketches_b = numbered.filter(F.col("place") > 1).select(
        F.col("category").alias("category_b"),
        F.col("sketch").alias("sketch_b"),
        F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place_a"),
    )
    size_a = F.hll_sketch_estimate("sketch_a")
    size_b = F.hll_sketch_estimate("sketch_b")
    union_estimate = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    union_size = F.least(F.greatest(union_estimate, size_a, size_b), size_a + size_b)
    return lookup_join(sketches_b, sketches_a, ["place_a"]).select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        (size_a + size_b - union_size).alias("approx_both"),
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value for each month and for ``all``."""
    valid_orders = orders.filter(not_null("order_date", "revenue"))
    orders_with_month = valid_orders.withColumn("month", month_index("order_date"))
    sketch = F.kll_sketch_agg_double(
        F.col("revenue").cast("double"), QUANTILE_SKETCH_SIZE
    )
    periods = (
        partial_sketches(orders_with_month, ["month"], sketch.alias("sketch"))
        .withColumn(
            "period",
            F.explode(F.array(format_month_index(F.col("month")), F.lit("all"))),
        )
        .groupBy("period")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)).alias(name)
        for name, fraction in ORDER_VALUE_QUANTILES.items()
    )
    return periods.select(
        "period", F.kll_sketch_get_n_double("sketch").alias("orders"), *quantiles
    )


def order_sample(
    orders: DataFrame, customers: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` orders, stratified by month and region, with sampling weights."""
    strata = ["month", "region"]
    orders_with_strata = with_region(orders, customers, "left").select(
        month_index("order_date").alias("month"), "region", "order_id", "revenue"
    )
    sample = stratified_sample(orders_with_strata, strata, "order_id", one_in, seed)
    return scan_in_order(
        sample, ["order_id"], group=strata, totals={"pick_no": F.lit(1)}
    ).select(
        format_month_index(F.col("month")).alias("month"),
        "region",
        "pick_no",
        "order_id",
        "revenue",
        F.col("stratum_rows").alias("stratum_orders"),
        (F.col("stratum_rows") / F.col("drawn_rows")).alias("weight"),
    )


def _sketch_customers(orders: DataFrame, *keys: str) -> DataFrame:
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    return (
        partial_sketches(orders, keys, F.count("*").alias("orders"), sketch)
        .groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), F.hll_union_agg("sketch").alias("sketch"))
    )
