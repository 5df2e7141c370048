"""Customer analytics exposed as named queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.customers import identity, lifecycle, value
from starmart.sources.tables import Tables


def rank_all_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by spend, overall and within each region."""
    tables = Tables(spark, folder)
    return value.rank_all_customers(tables.orders, tables.customers)


def customer_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's cumulative revenue share and ABC class."""
    return value.compute_pareto(Tables(spark, folder).orders)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.compute_rfm_scores(Tables(spark, folder).orders)


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders with sequence numbers and running spend."""
    return lifecycle.build_order_history(Tables(spark, folder).orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first order month."""
    return lifecycle.compute_cohort_retention(Tables(spark, folder).orders)


def customer_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return lifecycle.compute_growth_accounting(Tables(spark, folder).orders)


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer pairs in the same region whose names are within edit distance 1."""
    return identity.find_similar_names(Tables(spark, folder).customers)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to identity clusters and compute each cluster's total spend."""
    tables = Tables(spark, folder)
    return identity.build_identity_clusters(tables.customers, tables.orders)
