"""Report tables maintained incrementally from streams. Late-arriving rows are never dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.etl.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    is_valid,
    parse_sales,
    get_valid_sales,
)
from starmart.etl.star import CUSTOMER
from starmart.functions.nulls import not_null
from starmart.operators.dedup import keep_last
from starmart.operators.joins import join_on, lookup_join
from starmart.operators.keys import prune_to_batch_keys
from starmart.reports import totals
from starmart.reports.attributes import with_product
from starmart.schemas import MONEY_TOTAL, STAGED_ORDERS
from starmart.sources.scratch import materialise
from starmart.sources.table_set import Changes, Snapshot, TableSet
from starmart.streaming import runner

_TOTALS = "orders bigint, revenue decimal(38,4)"
_MONTHLY_REVENUE = f"month string, {_TOTALS}, cumulative_revenue decimal(38,4)"
_REGION_REVENUE = f"region string, {_TOTALS}, valued_orders bigint"
_SLIDING_REVENUE = f"category string, window_start date, window_end date, {_TOTALS}"
_LEADERBOARD = (
    "region string, customer_name string, total_spend decimal(38,4), spend_rank bigint"
)
_SPEND_LOG = (
    StructType()
    .add("region", "string")
    .add("customer_name", "string")
    .add("total_spend", MONEY_TOTAL)
    .add("version", "long")
)


def start_monthly_revenue(
    feed: DataFrame,
    output: TableSet,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``monthly_revenue`` from a raw feed, counting each order once."""
    name = "monthly_revenue"

    def build_changes(orders: DataFrame, snapshot: Snapshot) -> Changes:
        monthly_totals = runner.accumulate(
            snapshot.read(name), totals.by_month(orders), ["month"]
        )
        cumulative = F.sum("revenue").over(Window.orderBy("month"))
        return Changes(
            replace={name: monthly_totals.withColumn("cumulative_revenue", cumulative)}
        )

    unique_orders = _deduplicate_orders(get_valid_sales(feed, rules))
    schemas = {name: StructType.fromDDL(_MONTHLY_REVENUE)}
    return runner.start(
        name,
        unique_orders,
        output,
        schemas,
        build_changes,
        output_mode="update",
        interval=interval,
    )


def start_top_customers(
    orders: DataFrame,
    customers: DataFrame,
    output: TableSet,
    limit: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``leaderboard`` with the top ``limit`` customers by spend in each region.

    Each batch appends its customers' updated totals to ``spend_log`` and ranks them against the
    leaderboard. A region is recomputed from the log only if returns reduce a top customer's total.
    """
    name = "leaderboard"

    def build_changes(spend: DataFrame, snapshot: Snapshot) -> Changes:
        enriched = spend.join(
            prune_to_batch_keys(customers, spend, "customer_id"), "customer_id"
        )
        updates = materialise(
            enriched.withColumn("version", F.lit(snapshot.version)).to(_SPEND_LOG)
        )
        new_totals = updates.select(
            *CUSTOMER.attributes, F.col("total_spend").alias("new_spend")
        )
        top_customers = snapshot.read(name)
        matched = join_on(
            new_totals, top_customers, CUSTOMER.attributes, nulls_match=True
        )
        stale_regions = materialise(
            matched.filter("new_spend < total_spend").select("region").distinct()
        )

        prior_totals = top_customers.drop("spend_rank").withColumn("version", F.lit(-1))
        if not stale_regions.isEmpty():
            log = lookup_join(
                snapshot.read("spend_log"), stale_regions, ["region"], nulls_match=True
            )
            prior_totals = prior_totals.unionByName(log)
        leaderboard = _leaderboard(prior_totals.unionByName(updates), limit)
        return Changes(replace={name: leaderboard}, append={"spend_log": updates})

    # Map the few duplicate customers (same name and region) to their lowest ID.
    canonical = CUSTOMER.without_repeats(customers).withColumnRenamed(
        "customer_id", "first_id"
    )
    id_mapping = lookup_join(
        customers, canonical, CUSTOMER.attributes, nulls_match=True
    )
    aliases = materialise(
        id_mapping.filter("customer_id != first_id").select("customer_id", "first_id")
    )
    spend = (
        orders.filter(not_null("revenue"))
        .join(aliases, "customer_id", "left")
        .groupBy(F.coalesce("first_id", "customer_id").alias("customer_id"))
        .agg(F.sum("revenue").alias("total_spend"))
    )
    schemas = {name: StructType.fromDDL(_LEADERBOARD), "spend_log": _SPEND_LOG}
    return runner.start(
        name,
        spend,
        output,
        schemas,
        build_changes,
        output_mode="update",
        interval=interval,
    )


def start_corrected_region_revenue(
    changes: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    output: TableSet,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``region_revenue`` by applying staged ``changes`` as upserts over static ``orders``.

    The ``versions`` table logs every applied change. A change newer than the order's current
    version retracts that version from its region's totals and adds the new one.
    """
    name = "region_revenue"

    def build_changes(batch: DataFrame, snapshot: Snapshot) -> Changes:
        history = orders.unionByName(
            snapshot.read("versions"), allowMissingColumns=True
        )
        upserts = materialise(_effective_changes(materialise(batch), history))
        additions = upserts.select(
            "stage_seq", "customer_id", "revenue", F.lit(1).alias("sign")
        )
        retractions = upserts.filter(not_null("old")).select(
            "old.*", F.lit(-1).alias("sign")
        )
        deltas = _region_totals(additions.unionByName(retractions), customers)
        report = (
            runner.accumulate(snapshot.read(name), deltas, ["region"])
            .filter(F.col("orders") > 0)
            .withColumn("revenue", F.when(F.col("valued_orders") > 0, F.col("revenue")))
        )
        return Changes(replace={name: report}, append={"versions": upserts})

    if name not in output.snapshot().tables:
        initial_totals = _region_totals(orders.withColumn("sign", F.lit(1)), customers)
        output.save(Changes(replace={name: initial_totals}))
    schemas = {name: StructType.fromDDL(_REGION_REVENUE), "versions": STAGED_ORDERS}
    return runner.start(
        name, changes, output, schemas, build_changes, interval=interval
    )


def start_sliding_category_revenue(
    orders: DataFrame,
    products: DataFrame,
    output: TableSet,
    days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``sliding_revenue`` with category totals over sliding windows of ``days`` days.

    Each batch is pre-aggregated by day, so only daily totals are exploded into their windows.
    """
    name = "sliding_revenue"

    def build_changes(batch: DataFrame, snapshot: Snapshot) -> Changes:
        window_starts = F.sequence(F.date_sub("order_date", days - 1), "order_date")
        deltas = (
            with_product(batch.filter(not_null("order_date")), products, "category")
            .groupBy("category", "order_date")
            .agg(*totals.orders_and_revenue())
            .select(
                "category",
                F.explode(window_starts).alias("window_start"),
                "orders",
                "revenue",
            )
            .withColumn("window_end", F.date_add("window_start", days - 1))
        )
        keys = ["category", "window_start", "window_end"]
        return Changes(
            replace={name: runner.accumulate(snapshot.read(name), deltas, keys)}
        )

    schemas = {name: StructType.fromDDL(_SLIDING_REVENUE)}
    return runner.start(name, orders, output, schemas, build_changes, interval=interval)


def start_feed_quality(
    feed: DataFrame,
    output: TableSet,
    rules: CleaningRules = DEFAULT_RULES,
    late_after_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_quality``: invalid, defaulted, late and future-dated rows per arrival day."""
    name = "feed_quality"
    delay_days = F.datediff("received_day", "order_date")

    def count_valid_if(condition: Column) -> Column:
        return F.count_if(is_valid() & condition)

    daily_metrics = (
        parse_sales(feed, rules)
        .withColumn("received_day", F.col("received_at").cast("date"))
        .groupBy("received_day")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_valid()).alias("invalid_records"),
            count_valid_if(F.col("quantity").isNull()).alias("defaulted_records"),
            count_valid_if(delay_days > late_after_days).alias("late_records"),
            count_valid_if(delay_days < 0).alias("future_records"),
        )
    )
    return runner.start(
        name,
        daily_metrics,
        output,
        {name: daily_metrics.schema},
        lambda report, _: Changes(replace={name: report}),
        output_mode="complete",
        interval=interval,
    )


def _leaderboard(spend_log: DataFrame, limit: int) -> DataFrame:
    """Rank customers per region by latest spend. Spark also applies the limit before shuffling."""
    region_window = Window.partitionBy("region")
    row_number = F.row_number().over(
        region_window.orderBy(F.desc("total_spend"), "customer_name")
    )
    rank = F.rank().over(region_window.orderBy(F.desc("total_spend"))).cast("long")
    return (
        spend_log.groupBy("region", "customer_name")
        .agg(F.max_by("total_spend", "version").alias("total_spend"))
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .select("region", "customer_name", "total_spend", rank.alias("spend_rank"))
    )


def _deduplicate_orders(sales: DataFrame) -> DataFrame:
    """Emit each order's date and revenue once, using the lowest ``source_seq`` in its first batch.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and send all rows for a hot
    key to one task. This aggregation instead tracks each ID's first and last batch, and in update
    mode emits an ID only when the two match. There is no watermark because duplicates can arrive
    arbitrarily late; the state grows by one small row per order.
    """
    return (
        sales.withColumn("batch_time", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            F.min_by("order_date", "source_seq").alias("order_date"),
            F.min_by("revenue", "source_seq").alias("revenue"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("order_date", "revenue")
    )


def _effective_changes(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return each order's latest version in the batch, if newer than the ``old`` one in ``history``.

    Base orders have no ``stage_seq``, so any staged version supersedes them.
    """
    latest = keep_last(batch.filter(not_null("order_id")), "order_id", "stage_seq")
    old_version = F.max(F.struct("stage_seq", "customer_id", "revenue")).alias("old")
    current = (
        prune_to_batch_keys(history, batch, "order_id")
        .groupBy("order_id")
        .agg(old_version)
    )
    old_seq = F.col("old.stage_seq")
    joined = join_on(latest, current, ["order_id"], "left")
    return joined.filter(old_seq.isNull() | (F.col("stage_seq") > old_seq))


def _region_totals(signed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    sign, revenue = F.col("sign"), F.col("revenue")
    customer_totals = signed_orders.groupBy("customer_id").agg(
        F.sum(sign).alias("orders"),
        F.sum(F.when(sign > 0, revenue).otherwise(-revenue)).alias("revenue"),
        F.sum(F.when(revenue.isNotNull(), sign)).alias("valued_orders"),
    )
    enriched = customer_totals.join(customers, "customer_id")
    return enriched.groupBy("region").agg(
        *totals.sums("orders", "revenue", "valued_orders")
    )
