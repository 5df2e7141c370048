"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.customers.value import compute_rfm_metrics
from starmart.functions.money import cast_to_doubles
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialise

_RFM_COLUMNS = ("recency_days", "orders", "total_spend")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, num_restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from 1 by ascending mean spend.

    The metrics are log-transformed and standardised so that outliers do not form their own
    clusters. k-means can converge to a poor local optimum, so the model with the lowest training
    cost across ``num_restarts`` runs is used.
    """
    customers = compute_rfm_metrics(orders).withColumns(cast_to_doubles("total_spend"))
    log_metrics = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(F.array(F.avg(metric), F.stddev_pop(metric)) for metric in log_metrics)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(1).cast("long"))

    scaled = (
        (metric - mean) / stddev if stddev else F.lit(0.0)
        for metric, (mean, stddev) in zip(log_metrics, stats)
    )
    features_df = materialise(
        customers.withColumn("features", array_to_vector(F.array(*scaled)))
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, maxIter=50, tol=0.01, initSteps=3, seed=seed + restart
        )
        return estimator.fit(features_df)

    models = run_in_parallel(orders.sparkSession, fit_kmeans, range(num_restarts))
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    segment_id = (
        F.row_number().over(Window.orderBy("mean_spend", "prediction")).cast("long")
    )
    segment_lookup = (
        predictions.groupBy("prediction")
        .agg(F.avg("total_spend").alias("mean_spend"))
        .select("prediction", segment_id.alias("segment"))
    )
    return predictions.join(F.broadcast(segment_lookup), "prediction").select(
        *customers.columns, "segment"
    )
