"""Customer lifecycle metrics: order history, cohort retention and growth accounting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, format_month_index
from starmart.functions.money import sum_or_zero
from starmart.functions.nulls import not_null
from starmart.operators.ordered import scan_in_order
from starmart.operators.series import fill_gaps
from starmart.schemas import MONEY_TOTAL


def build_order_history(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and running spend."""
    valid_orders = orders.filter(not_null("customer_id", "order_date"))
    history = scan_in_order(
        valid_orders.select("order_id", "customer_id", "order_date", "revenue"),
        ["order_date", "order_id"],
        group=["customer_id"],
        totals={"order_no": F.lit(1), "running_spend": F.coalesce("revenue", F.lit(0))},
        previous={"previous_date": "order_date"},
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_no",
        F.datediff("order_date", "previous_date").cast("long").alias("days_since_prev"),
        F.col("running_spend").cast(MONEY_TOTAL),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    cohorts = (
        _aggregate_monthly_activity(orders)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    last_month = F.max("month").over(Window.partitionBy())
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return (
        fill_gaps(cohorts, "month", group=["cohort"], through=last_month)
        .withColumn("cohort_size", cohort_size)
        .select(
            format_month_index(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).cast("long").alias("months_since"),
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            F.col("revenue").cast("double"),
        )
    )


def compute_growth_accounting(orders: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and newly lapsed customers per month."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    months_since_prev = F.col("pause")
    monthly_counts = (
        _aggregate_monthly_activity(orders)
        .withColumn("pause", F.col("month") - F.lag("month").over(customer_window))
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(months_since_prev.isNull()).alias("new_customers"),
            F.count_if(months_since_prev == 1).alias("retained_customers"),
            F.count_if(months_since_prev > 1).alias("returning_customers"),
        )
    )
    prev_active_count = F.lag("active_customers", default=0).over(
        Window.orderBy("month")
    )
    return (
        fill_gaps(monthly_counts, "month")
        .withColumn("lapsed_customers", prev_active_count - F.col("retained_customers"))
        .withColumn("month", format_month_index(F.col("month")))
    )


def _aggregate_monthly_activity(orders: DataFrame) -> DataFrame:
    """Sum revenue per customer and month, keeping window partitions small despite skew."""
    return (
        orders.filter(not_null("customer_id", "order_date"))
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
