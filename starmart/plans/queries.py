"""Dry runs of the jobs, exposed as named queries over a folder of tables.

Each query runs the real job on a scratch store seeded from the folder's star schema tables and
returns the job's output. The source folder is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.etl.queries import customer_dimension
from starmart.operators.joins import union_all
from starmart.plans import incremental, publish, refresh
from starmart.reports import totals
from starmart.schemas import PRIMARY_KEYS
from starmart.sources.scratch import scratch_folder
from starmart.sources.table_set import TableSet
from starmart.sources.tables import Tables


def append_new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders after appending the new staged orders."""
    tables = Tables(spark, folder)
    snapshots = incremental.append_new_orders(
        tables.staged_orders, tables.scratch_store("orders")
    )
    return snapshots.after.read("orders")


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders after upserting the staged orders, with the ``action`` applied to each."""
    tables = Tables(spark, folder)
    snapshot = incremental.upsert_orders(
        tables.staged_orders, tables.scratch_store("orders")
    )
    actions = snapshot.read(incremental.UPSERT_LOG)
    return (
        snapshot.read("orders")
        .join(actions, "order_id", "left")
        .fillna({"action": "unchanged"})
    )


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly summary before and after upserting the staged orders."""
    tables = Tables(spark, folder)
    return incremental.restate_months(
        tables.staged_orders, tables.scratch_store("orders")
    )


def merge_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return both dimensions after inserting the feed's new customers and products."""
    tables = Tables(spark, folder)
    store = tables.scratch_store("customers", "products")
    snapshots = incremental.merge_dimensions(tables.raw_sales, store)

    def read_dim(name: str) -> DataFrame:
        df = snapshots.flag_new(name)
        column_mapping = dict(zip(df.columns, ("surrogate_id", "name", "label")))
        return df.withColumnsRenamed(column_mapping).select(
            F.lit(name).alias("table_name"), "*"
        )

    return read_dim("products").unionByName(
        read_dim("customers"), allowMissingColumns=True
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders after incrementally loading the feed into the existing star schema."""
    tables = Tables(spark, folder)
    return incremental.incremental_load(
        tables.raw_sales, tables.scratch_store()
    ).flag_new("orders")


def consolidate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated customers and products with their order totals."""
    snapshot = incremental.consolidate_dimensions(Tables(spark, folder).scratch_store())
    join_keys = ["table_name", "surrogate_id"]
    duplicate_counts = (
        snapshot.read(incremental.CONSOLIDATION_LOG).groupBy(*join_keys).count()
    )

    def get_member_totals(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        sales = snapshot.read("orders").groupBy(key).agg(*totals.orders_and_revenue())
        df = snapshot.read(name).select(key).join(sales, key, "left")
        return df.withColumnRenamed(key, "surrogate_id").withColumn(
            "table_name", F.lit(name)
        )

    return (
        union_all(map(get_member_totals, ("customers", "products")))
        .join(duplicate_counts, join_keys, "left")
        .select(
            *join_keys,
            F.coalesce("count", F.lit(0)).alias("merged_rows"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("revenue", F.lit(0)).alias("revenue"),
        )
    )


def refresh_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that a full refresh from the feed would add, remove or change."""
    tables = Tables(spark, folder)
    return refresh.change_log(tables.raw_sales, tables.scratch_store())


def refresh_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map existing customer ids to the ids that a full refresh from the feed would assign."""
    old_dim = Tables(spark, folder).customers
    new_dim = customer_dimension(spark, folder)
    output = TableSet(spark, scratch_folder(spark))
    return publish.publish_key_map(old_dim, new_dim, output).read(publish.KEY_MAP)


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all seven reports and read them back as one long-format table."""
    store = Tables(spark, folder).scratch_store()
    reports = publish.publish_reports(spark, store.folder, scratch_folder(spark))
    return publish.stack_reports(reports)


def flat_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the denormalised orders, partitioned by month, and read them back."""
    return publish.export_flat_orders(Tables(spark, folder).star, scratch_folder(spark))
