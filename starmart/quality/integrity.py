"""Integrity checks for the keys, amounts and report totals of a star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.etl.star import DIMENSIONS, Dimension
from starmart.functions.dates import month_index
from starmart.functions.money import sum_or_zero
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.keys import validate_keys
from starmart.operators.ordered import scan_in_order
from starmart.reports import totals
from starmart.schemas import MONEY_TOTAL, PRIMARY_KEYS, Star
from starmart.sources.scratch import materialise


def primary_key_problems(staged: Star, stored: Star) -> DataFrame:
    """Return the primary key violations that would block a staged batch; empty if it is valid."""
    return union_all(
        validate_keys(df, stored.by_name()[name], PRIMARY_KEYS[name])
        .filter(F.col("problem").isNotNull())
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in staged.by_name().items()
    )


def foreign_key_problems(star: Star) -> DataFrame:
    """Return one row per order and foreign key that is null or missing from its dimension.

    Only distinct keys are joined to each dimension. Orders are then joined to the small set of
    invalid keys, which avoids shuffling the fact table.
    """

    def find_violations(key: str, dimension: DataFrame) -> DataFrame:
        invalid_keys = (
            star.orders.select(key).distinct().join(dimension, key, "left_anti")
        )
        return lookup_join(
            star.orders, materialise(invalid_keys), [key], nulls_match=True
        ).select(
            "order_id",
            F.lit(key).alias("key_column"),
            F.col(key).alias("key_value"),
            F.when(F.col(key).isNull(), "null_key")
            .otherwise("unknown_key")
            .alias("problem"),
            "revenue",
        )

    return find_violations("customer_id", star.customers).union(
        find_violations("product_id", star.products)
    )


def dimension_problems(star: Star) -> DataFrame:
    """Audit the dimension tables, returning one row per member and ``problem``.

    A member is ``incomplete`` if an attribute is null, ``unused`` if no order references it, and
    ``repeated`` if a member with a smaller key, reported as ``same_as``, has the same attributes.
    """

    def audit_dimension(name: str, dimension: Dimension) -> DataFrame:
        key = dimension.key
        attributes = dimension.attributes
        members = star.by_name()[name]
        deduplicated = dimension.without_repeats(members).withColumnRenamed(
            key, "same_as"
        )
        referenced_keys = (
            star.orders.select(key).distinct().withColumn("is_used", F.lit(True))
        )
        problems = F.array(
            F.when(
                F.array_contains(F.array(*map(F.isnull, attributes)), True),
                "incomplete",
            ),
            F.when(F.isnull("is_used"), "unused"),
            F.when(F.col("same_as") < F.col(key), "repeated"),
        )
        return (
            lookup_join(members, deduplicated, attributes, nulls_match=True)
            .join(referenced_keys, key, "left")
            .withColumn("problem", F.explode(F.array_compact(problems)))
            .select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("surrogate_id"),
                "problem",
                F.when(F.col("problem") == "repeated", F.col("same_as")).alias(
                    "same_as"
                ),
            )
        )

    return union_all(
        audit_dimension(name, dimension) for name, dimension in DIMENSIONS.items()
    )


def revenue_mismatches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return orders whose stored revenue is not exactly the product's unit price times quantity."""
    revenue = F.col("revenue")
    expected = F.col("expected_revenue")
    return (
        lookup_join(orders, products.select("product_id", "unit_price"), ["product_id"])
        .withColumn(
            "expected_revenue",
            (F.col("unit_price") * F.col("quantity")).cast(MONEY_TOTAL),
        )
        .filter(~revenue.eqNullSafe(expected))
        .withColumn("difference", (revenue - expected).cast(MONEY_TOTAL))
        .select("order_id", "product_id", "revenue", "expected_revenue", "difference")
    )


def order_id_gaps(orders: DataFrame) -> DataFrame:
    """Return each gap in the order ID sequence, with the dates of the orders on either side."""
    with_previous = scan_in_order(
        orders.select("order_id", "order_date"),
        ["order_id"],
        previous={"id_before": "order_id", "date_before": "order_date"},
    )
    gap_start = F.col("id_before") + 1
    gap_end = F.col("order_id") - 1
    return with_previous.filter(gap_start < F.col("order_id")).select(
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        F.try_subtract("order_id", gap_start).alias("missing_ids"),
        "date_before",
        F.col("order_date").alias("date_after"),
    )


def reconcile_reports(star: Star) -> DataFrame:
    """Reconcile the exact totals behind each report against the fact table.

    The region and category reports drop orders with unmatched foreign keys; this quantifies the loss.
    """
    keys = ("month", "customer_id", "product_id")
    orders_with_month = star.orders.withColumn("month", month_index("order_date"))
    grouping_flags = (F.grouping(key).alias(f"all_{key}") for key in keys)
    grouped = orders_with_month.groupingSets([[key] for key in keys], *keys)
    aggregated = materialise(grouped.agg(*grouping_flags, *totals.orders_and_revenue()))
    by_month, by_customer, by_product = (
        aggregated.filter(f"all_{key} = 0") for key in keys
    )
    reports = {
        "overview_metrics": by_customer,
        "monthly_revenue": by_month,
        "revenue_by_region": totals.by_region(by_customer, star.customers),
        "revenue_by_category": totals.by_category(by_product, star.products),
    }
    report_totals = union_all(
        df.agg(
            F.lit(name).alias("report"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("covered_orders"),
            sum_or_zero("revenue").alias("reported_revenue"),
        )
        for name, df in reports.items()
    )
    report_struct = F.struct(*report_totals.columns)
    fact_totals = F.max(F.when(F.col("report") == "overview_metrics", report_struct))
    comparison = report_totals.agg(
        F.collect_list(report_struct).alias("lines"), fact_totals.alias("whole")
    )
    missing_orders = F.col("whole.covered_orders") - F.col("covered_orders")
    missing_revenue = F.col("whole.reported_revenue") - F.col("reported_revenue")
    return comparison.select("whole", F.inline("lines")).select(
        *report_totals.columns,
        missing_orders.alias("missing_orders"),
        missing_revenue.cast(MONEY_TOTAL).alias("missing_revenue"),
        ((missing_orders == 0) & (missing_revenue == 0)).alias("balanced"),
    )
