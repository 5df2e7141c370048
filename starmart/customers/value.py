"""Customer spend rankings, Pareto analysis and RFM scores.

All customer rankings are distributed to avoid a single-partition bottleneck.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import cast_to_doubles
from starmart.functions.nulls import not_null
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import scan_in_order, value_ranks, with_rank
from starmart.reports import totals
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialise

# ABC cutoffs on cumulative spend percentage, excluding the current customer. The rest are class C.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
RFM_LEVELS = 5


def rank_all_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's total spend with its overall and regional rank."""
    spend = materialise(totals.spend_by_name(totals.by_customer(orders), customers))
    rank_groups = {"spend_rank": [], "region_rank": ["region"]}

    def compute_ranks(rank_column: str) -> DataFrame:
        ranks = value_ranks(
            spend,
            "total_spend",
            rank_column,
            group=rank_groups[rank_column],
            descending=True,
        )
        return ranks.drop("ties")

    ranked = spend
    for group_keys, ranks in zip(
        rank_groups.values(),
        run_in_parallel(spend.sparkSession, compute_ranks, rank_groups),
    ):
        ranked = lookup_join(
            ranked, ranks, [*group_keys, "total_spend"], nulls_match=True
        )
    return ranked.withColumns(cast_to_doubles("total_spend"))


def compute_pareto(orders: DataFrame) -> DataFrame:
    """Rank customers with positive spend, highest first, adding cumulative share and ABC class."""
    spend = materialise(
        totals.by_customer(orders.filter(not_null("customer_id")))
        .select("customer_id", F.col("revenue").alias("total_spend"))
        .filter(F.col("total_spend") > 0)
    )
    grand_total = F.lit(spend.agg(F.sum("total_spend")).first()[0])
    running_totals = scan_in_order(
        spend,
        [F.desc("total_spend"), "customer_id"],
        totals={"position": F.lit(1), "cumulative": F.col("total_spend")},
    )
    scaled_preceding_spend = (F.col("cumulative") - F.col("total_spend")) * 100
    abc_class = (
        F.when(scaled_preceding_spend < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_spend < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return running_totals.select(
        "customer_id",
        F.col("total_spend").cast("double"),
        "position",
        (F.col("cumulative").cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and exact total spend per customer.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    customer_totals = materialise(
        orders.filter(not_null("customer_id", "order_date", "revenue"))
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            *totals.orders_and_revenue()
        )
    )
    latest_day = customer_totals.agg(F.max("last_day")).first()[0]
    return customer_totals.select(
        "customer_id",
        (F.lit(latest_day) - F.col("last_day")).cast("long").alias("recency_days"),
        "orders",
        F.col("revenue").alias("total_spend"),
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute RFM scores from 1 to 5, based on the share of customers with a worse value.

    Unlike ``ntile``, this gives tied values the same score.
    """
    metrics = compute_rfm_metrics(orders)
    num_customers = F.lit(max(metrics.count(), 1))

    def compute_score(num_ranked_below: Column) -> Column:
        return F.call_function("div", num_ranked_below * RFM_LEVELS, num_customers) + 1

    def build_score_lookup(
        metric: str, worst_first_order: Column, score_column: str
    ) -> DataFrame:
        # An unpartitioned window is safe here: the date range bounds recency cardinality, and n
        # orders yield at most sqrt(2n) distinct order counts. Spend has no such bound.
        num_ranked_below = F.sum("count").over(
            Window.orderBy(worst_first_order)
        ) - F.col("count")
        return (
            metrics.groupBy(metric)
            .count()
            .select(metric, compute_score(num_ranked_below).alias(score_column))
        )

    scored = with_rank(metrics, "total_spend", "spend_rank")
    for score_lookup in (
        build_score_lookup("recency_days", F.desc("recency_days"), "r_score"),
        build_score_lookup("orders", F.asc("orders"), "f_score"),
    ):
        scored = scored.join(F.broadcast(score_lookup), score_lookup.columns[0])
    m_score = compute_score(F.col("spend_rank") - 1).alias("m_score")
    scored = scored.select(*metrics.columns, "r_score", "f_score", m_score)
    return scored.withColumns(cast_to_doubles("total_spend"))
